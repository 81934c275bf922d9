"""Comparing results: multisets, ordered lists and before/after reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.operators.joins import global_rank


def _row_hashes(cols: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row. A hash skips nulls, so where they stand is hashed too."""
    row = [*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]]
    return [F.xxhash64(*row), F.xxhash64(F.lit("second"), *row)]


def _differing_parts(signed: DataFrame, cols: list[str]) -> DataFrame:
    """The ``__part`` of rows, by hash, in which the hashes of both sides don't cancel out."""
    halves = {}
    for i, name in enumerate(("__first", "__second")):
        # Halves of 32 bits can be summed without an overflow.
        halves[f"__low{i}"] = F.col(name).bitwiseAND(F.lit(2**32 - 1))
        halves[f"__high{i}"] = F.shiftright(name, 32)
    sums = signed.groupBy("__part").agg(F.sum("__s").alias("__rows"), *[F.sum(F.col("__s") * half).alias(name) for name, half in halves.items()])
    return sums.where(" OR ".join(f"{name} != 0" for name in ("__rows", *halves))).select("__part")


def multiset_diff(actual: DataFrame, expected: DataFrame, parts: int = 1024) -> DataFrame:
    """Rows whose number of copies differs, by signed counts.

    ``side`` is ``missing`` when expected holds more copies, ``extra`` when
    actual does; ``copies`` is the absolute difference. Grouping treats
    nulls as equal, so null values compare equal.

    Rows fall into ``parts`` by a hash, and only those of parts whose summed
    128-bit row hashes differ are moved and counted. Equal tables thus cost one
    scan of each and no shuffle of rows; that differing rows cancel out in
    all sums is as good as impossible.
    """
    cols = expected.columns
    if sorted(actual.columns) != sorted(cols):
        raise ValueError(f"column sets differ: {actual.columns} vs {cols}")
    both = actual.select(*cols, F.lit(1).alias("__s")).unionByName(expected.select(*cols, F.lit(-1).alias("__s")))
    first, second = _row_hashes(cols)
    signed = both.withColumns({"__first": first, "__second": second}).withColumn("__part", F.pmod("__first", F.lit(parts)))
    differing = F.broadcast(_differing_parts(signed, cols))
    d = signed.join(differing, "__part", "left_semi").groupBy(*cols).agg(F.sum("__s").alias("__d")).where(F.col("__d") != 0)
    return d.select(
        F.when(F.col("__d") > 0, "extra").otherwise("missing").alias("side"),
        *cols,
        F.abs("__d").cast("bigint").alias("copies"),
    )


def multiset_match_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows present in both (with multiplicity), only left and only right, and agreement."""
    cols = left.columns
    signed = left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r")).unionByName(
        right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    )
    per_row = signed.groupBy(*cols).agg(F.sum("__l").alias("__l"), F.sum("__r").alias("__r"))
    totals = per_row.agg(
        F.coalesce(F.sum(F.least("__l", "__r")), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(F.greatest(F.col("__l") - F.col("__r"), F.lit(0))), F.lit(0)).cast("bigint").alias("onlyLeft"),
        F.coalesce(F.sum(F.greatest(F.col("__r") - F.col("__l"), F.lit(0))), F.lit(0)).cast("bigint").alias("onlyRight"),
    )
    return totals.withColumn("agree", (F.col("onlyLeft") == 0) & (F.col("onlyRight") == 0))


def ordered_diff(actual: DataFrame, expected: DataFrame, order_by: list[str]) -> DataFrame:
    """Position-by-position comparison of two lists sorted by ``order_by``.

    Positions come from a distributed global numbering of each side; the two
    sides are then full-outer joined on position. Columns: position, every
    column of both sides prefixed ``actual_`` and ``expected_``, and
    ``equal``, true when all columns agree with nulls equal.
    """
    cols = expected.columns
    order = [F.col(c) for c in order_by]
    a = global_rank(actual.select(*cols), order, "position").select(
        "position", *[F.col(c).alias(f"actual_{c}") for c in cols]
    )
    e = global_rank(expected.select(*cols), order, "position").select(
        "position", *[F.col(c).alias(f"expected_{c}") for c in cols]
    )
    j = a.join(e, "position", "full")
    equal: Column = F.lit(True)
    for c in cols:
        equal = equal & F.col(f"actual_{c}").eqNullSafe(F.col(f"expected_{c}"))
    both = F.col("position").isNotNull()
    return j.withColumn("equal", equal & both)


def scenario_diff(before: DataFrame, after: DataFrame, key: str = "orderLineId", value: str = "shortageQty") -> DataFrame:
    """Which keys a change resolved, which remain and which are new.

    Both sides are summed per key first, then full-outer joined null-safely.
    """
    b = before.groupBy(key).agg(F.sum(value).cast("bigint").alias("beforeQty"))
    a = after.groupBy(key).agg(F.sum(value).cast("bigint").alias("afterQty"))
    b = b.withColumn("__in_b", F.lit(True)).withColumnRenamed(key, "__kb")
    a = a.withColumn("__in_a", F.lit(True)).withColumnRenamed(key, "__ka")
    j = b.join(a, b["__kb"].eqNullSafe(a["__ka"]), "full")
    state = F.when(F.col("__in_a").isNull(), "resolved").when(F.col("__in_b").isNull(), "new").otherwise("remaining")
    return j.select(F.coalesce("__kb", "__ka").alias(key), "beforeQty", "afterQty", state.alias("state"))


def multiset_checksum(df: DataFrame) -> DataFrame:
    """One row: the row count and order-free sums of two 64-bit row hashes.

    Equal multisets always give equal checksums; different ones collide only
    with negligible probability. It is a single pass with partial
    aggregation and no shuffle of rows, for tables too large to diff.
    """
    first, second = [h.cast("decimal(38,0)") for h in _row_hashes(df.columns)]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(first), F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce(F.sum(second), F.lit(0).cast("decimal(38,0)")).alias("h2"),
    )


def checksums_equal(actual: DataFrame, expected: DataFrame) -> bool:
    a = multiset_checksum(actual.select(*expected.columns)).first()
    e = multiset_checksum(expected).first()
    return tuple(a) == tuple(e)
