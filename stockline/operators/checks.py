"""Data-quality rules over a dataset, reported as rows.

Every rule returns its violations as ``(rule, tableName, columnName, rowKey,
detail)``, all strings, so rules union into one report. The rules are driven
by the spec (keys and foreign keys) except the allocation rules C5 to C10.
``assert_valid`` turns a non-empty report into an error.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.functions.columns import is_open
from stockline.spec import DATASET_TABLES, FOREIGN_KEYS, TABLES

Dataset = Mapping[str, DataFrame]

VIOLATION_COLUMNS = ["rule", "tableName", "columnName", "rowKey", "detail"]
VIOLATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in VIOLATION_COLUMNS])

LINE_QUANTITIES = ["requestedQty", "allocatedQty", "shortageQty"]

RULES = ("C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "C9", "C10")


class ValidationError(ValueError):
    """A dataset broke at least one data rule."""


def _violations(df: DataFrame, rule: str, table: str, column, key, detail) -> DataFrame:
    def as_col(v):
        return v if not isinstance(v, str) else F.lit(v)

    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(table).alias("tableName"),
        as_col(column).cast("string").alias("columnName"),
        key.cast("string").alias("rowKey"),
        detail.cast("string").alias("detail"),
    )


def _require_integral(df: DataFrame, table: str, columns: list[str]) -> None:
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if not isinstance(types.get(c), (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            raise ValidationError(f"{table}.{c} must be an integer column, is {types.get(c)}")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_duplicate_keys(ds: Dataset, tables=DATASET_TABLES) -> DataFrame:
    """C1: key values found in two or more rows of a table."""
    parts = []
    for name in tables:
        key = TABLES[name].key
        counts = ds[name].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        repeated = counts.where(F.col("__n") > 1)
        parts.append(
            _violations(repeated, "C1", name, key, F.col(key), F.concat(F.lit("rows: "), F.col("__n").cast("string")))
        )
    return _union(parts)


@dataclass(frozen=True)
class RowRule:
    """A rule decided by one row alone: a predicate and a detail, for one column."""

    rule: str
    column: str
    violated: Column
    detail: Column


def _row_rules(name: str) -> list[RowRule]:
    """The row-local rules of one table, in rule order."""
    spec = TABLES[name]
    key = F.col(spec.key)
    rules = [
        RowRule("C2", spec.key, key.isNull() | (key == ""), F.when(key.isNull(), "null key").otherwise("empty key"))
    ]
    rules += [RowRule("C3", c, F.col(c).isNull(), F.lit("null value")) for c in spec.column_names]
    if name == "inventory":
        q = F.col("onHandQty")
        rules.append(RowRule("C5", "onHandQty", q < 0, F.concat(F.lit("onHandQty "), q.cast("string"))))
    if name == "order_lines":
        r, a, sh = F.col("requestedQty"), F.col("allocatedQty"), F.col("shortageQty")
        rules += [RowRule("C7", c, F.col(c) < 0, F.concat(F.lit("negative: "), F.col(c).cast("string"))) for c in LINE_QUANTITIES]
        rules.append(RowRule("C8", "allocatedQty", a > r, F.format_string("allocated %d > requested %d", a, r)))
        considered = r.isNotNull() & a.isNotNull() & sh.isNotNull() & (a <= r)
        rules.append(
            RowRule("C9", "shortageQty", considered & (sh != r - a), F.format_string("stored %d, expected %d", sh, r - a))
        )
    return rules


def row_violations(ds: Dataset, rules: set[str], tables=DATASET_TABLES) -> DataFrame:
    """Violations of the chosen row-local rules, in a single scan per table.

    Each row yields an array of the rules it breaks, which is exploded; a
    table is read once however many rules apply to it.
    """
    parts = []
    for name in tables:
        df = ds[name]
        chosen = [r for r in _row_rules(name) if r.rule in rules]
        if not chosen:
            continue
        if any(r.rule in ("C5", "C7") for r in chosen):
            _require_integral(df, name, ["onHandQty"] if name == "inventory" else LINE_QUANTITIES)
        found = F.array_compact(
            F.array(*[F.when(r.violated, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column).alias("columnName"), r.detail.cast("string").alias("detail"))) for r in chosen])
        )
        exploded = df.select(F.col(TABLES[name].key).cast("string").alias("rowKey"), F.explode(found).alias("__v"))
        parts.append(
            exploded.select(
                F.col("__v.rule").alias("rule"),
                F.lit(name).alias("tableName"),
                F.col("__v.columnName").alias("columnName"),
                "rowKey",
                F.col("__v.detail").alias("detail"),
            )
        )
    return _union(parts)


def check_blank_keys(ds: Dataset, tables=DATASET_TABLES) -> DataFrame:
    """C2: rows whose key is null or empty; a key of spaces is not blank."""
    return row_violations(ds, {"C2"}, tables)


def check_nulls(ds: Dataset, tables=DATASET_TABLES) -> DataFrame:
    """C3: every null value, one row per row and column, found in one scan per table."""
    return row_violations(ds, {"C3"}, tables)


def check_orphans(ds: Dataset, foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """C4: child rows whose non-null reference matches no parent key exactly."""
    parts = []
    for fk in foreign_keys:
        child_key = TABLES[fk.child].key
        parents = ds[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).where(F.col(fk.column).isNotNull())
        orphans = ds[fk.child].where(F.col(fk.column).isNotNull()).join(parents, fk.column, "left_anti")
        detail = F.concat(F.lit(f"no {fk.parent}.{fk.parent_key} = "), F.col(fk.column))
        parts.append(_violations(orphans, "C4", fk.child, fk.column, F.col(child_key), detail))
    return _union(parts)


def check_stock_quantity(ds: Dataset) -> DataFrame:
    """C5: stock rows with a negative on-hand quantity; the column must be integral."""
    return row_violations(ds, {"C5"}, ["inventory"])


def check_single_stock_row(ds: Dataset) -> DataFrame:
    """C6: products with two or more stock rows, even in different warehouses."""
    counts = ds["inventory"].where(F.col("productId").isNotNull()).groupBy("productId").agg(F.count(F.lit(1)).alias("__n"))
    bad = counts.where(F.col("__n") > 1)
    return _violations(bad, "C6", "inventory", "productId", F.col("productId"), F.concat(F.lit("stock rows: "), F.col("__n").cast("string")))


def check_line_quantities(ds: Dataset) -> DataFrame:
    """C7: negative line quantities, one row per line and column; the columns must be integral."""
    return row_violations(ds, {"C7"}, ["order_lines"])


def check_over_allocation(ds: Dataset) -> DataFrame:
    """C8: lines allocated more than requested."""
    return row_violations(ds, {"C8"}, ["order_lines"])


def check_shortage_identity(ds: Dataset) -> DataFrame:
    """C9: stored shortage differing from requested minus allocated.

    Over-allocated lines are left to C8, so that fault is reported once.
    """
    return row_violations(ds, {"C9"}, ["order_lines"])


def open_allocation_by_product(ds: Dataset) -> DataFrame:
    """Allocated units per product over lines of open orders (set membership)."""
    open_ids = ds["sales_orders"].where(is_open("status")).select("orderId").distinct()
    return (
        ds["order_lines"]
        .where(F.col("productId").isNotNull())
        .join(open_ids, "orderId", "left_semi")
        .groupBy("productId")
        .agg(F.coalesce(F.sum("allocatedQty"), F.lit(0)).cast("bigint").alias("allocated"))
    )


def check_stock_coverage(ds: Dataset) -> DataFrame:
    """C10: products whose open allocations exceed their summed stock (none counts as 0)."""
    stock = (
        ds["inventory"]
        .where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(F.coalesce(F.sum("onHandQty"), F.lit(0)).cast("bigint").alias("stock"))
    )
    j = open_allocation_by_product(ds).join(stock, "productId", "left").withColumn(
        "stock", F.coalesce("stock", F.lit(0).cast("bigint"))
    )
    bad = j.where(F.col("allocated") > F.col("stock"))
    detail = F.format_string("open allocation %d > stock %d", F.col("allocated"), F.col("stock"))
    return _violations(bad, "C10", "inventory", "onHandQty", F.col("productId"), detail)


CHECKS = {
    "C1": check_duplicate_keys,
    "C2": check_blank_keys,
    "C3": check_nulls,
    "C4": check_orphans,
    "C5": check_stock_quantity,
    "C6": check_single_stock_row,
    "C7": check_line_quantities,
    "C8": check_over_allocation,
    "C9": check_shortage_identity,
    "C10": check_stock_coverage,
}


ROW_RULES = {"C2", "C3", "C5", "C7", "C8", "C9"}


def validate_dataset(ds: Dataset) -> DataFrame:
    """All ten rules in one report; nothing is removed.

    The row-local rules share one scan per table; the key, reference and
    stock rules aggregate or join.
    """
    parts = [row_violations(ds, ROW_RULES)]
    parts += [check(ds) for rule, check in CHECKS.items() if rule not in ROW_RULES]
    return _union(parts)


def violation_summary(report: DataFrame) -> DataFrame:
    """Violations per rule and table; ``passed`` is false on every row."""
    return report.groupBy("rule", "tableName").agg(
        F.count(F.lit(1)).alias("violations"), F.lit(False).alias("passed")
    )


def assert_valid(report: DataFrame) -> None:
    """Strict form: fail when the report has any row."""
    if not report.isEmpty():
        summary = violation_summary(report).orderBy("rule", "tableName").collect()
        text = ", ".join(f"{r.rule}/{r.tableName}: {r.violations}" for r in summary)
        raise ValidationError(f"dataset violates data rules: {text}")


def id_near_duplicates(ds: Dataset, foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Child values that miss their parent only by case or surrounding spaces and tabs.

    Nothing is repaired: the result lists the value, each parent key it would
    match once normalised, and how many child rows hold it.
    """
    refs = [fk for fk in foreign_keys if fk.child != "inventory"]

    def norm(c):
        return F.lower(F.expr(f"btrim({c}, ' \\t')")) if isinstance(c, str) else c

    parts = []
    for fk in refs:
        child = ds[fk.child].where(F.col(fk.column).isNotNull()).groupBy(F.col(fk.column).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        parents = ds[fk.parent].where(F.col(fk.parent_key).isNotNull()).select(F.col(fk.parent_key).alias("candidate")).distinct()
        unmatched = child.join(parents, child["value"] == parents["candidate"], "left_anti")
        near = unmatched.withColumn("__n", norm("value")).join(
            parents.withColumn("__n", norm("candidate")), "__n"
        )
        parts.append(
            near.select(
                F.lit(fk.child).alias("tableName"), F.lit(fk.column).alias("columnName"), "value", "candidate", "rows"
            )
        )
    return _union(parts)
