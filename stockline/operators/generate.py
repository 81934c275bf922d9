"""Deterministic stand-in datasets in two scenarios, built partition-parallel.

Rows are numbered ``k = 1..n`` with ``spark.range``; every value is a function
of ``k`` and the sizes, with no randomness and no clock. Sizes are taken from
real tables as their numbers of distinct non-null keys, so a stand-in dataset
has the shape of the data it replaces.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.columns import floored_shortage, padded_id
from stockline.functions.window import utc
from stockline.spec import DATASET_TABLES, INVENTORY, ORDER_LINES, PRODUCTS, SALES_ORDERS, SUPPLIERS

Dataset = Mapping[str, DataFrame]

SCENARIOS = ("initial", "replenished")
# First due day of the stand-in orders; each order falls due at noon UTC.
DEFAULT_BASE_TIME = utc("2026-09-14T00:00:00Z")
# Missing units of the deficit lines, by line number.
DEFAULT_DEFICITS = {1: 4, 3: 2, 5: 3}
# The receipt the replenished scenario applies: line number, units, and the
# stock timestamp it leaves.
REPLENISHED_LINE = 1
REPLENISHED_UNITS = 4
REPLENISHED_AT = utc("2026-09-14T01:00:00Z")
LINE_REQUEST = 10


@dataclass(frozen=True)
class Sizes:
    suppliers: int = 3
    products: int = 12
    orders: int = 8
    deficits: dict = field(default_factory=lambda: dict(DEFAULT_DEFICITS))


def distinct_keys(df: DataFrame, key: str) -> int:
    """Number of distinct non-null values of ``key``, compared exactly."""
    return df.where(F.col(key).isNotNull()).select(key).distinct().count()


def sizes_like(ds: Dataset) -> Sizes:
    return Sizes(
        suppliers=distinct_keys(ds["suppliers"], "supplierId"),
        products=distinct_keys(ds["products"], "productId"),
        orders=distinct_keys(ds["sales_orders"], "orderId"),
    )


def _numbers(spark: SparkSession, n: int) -> DataFrame:
    parts = max(1, min(n // 500_000 + 1, 10_000))
    return spark.range(1, n + 1, numPartitions=parts).withColumnRenamed("id", "k")


def suppliers(spark: SparkSession, count: int) -> DataFrame:
    k = F.col("k")
    return _numbers(spark, count).select(
        padded_id("S", k, 2).alias("supplierId"),
        F.concat(F.lit("Demo Supplier "), k.cast("string")).alias("supplierName"),
        (k + 1).cast("bigint").alias("leadTimeDays"),
    )


def supplier_of(product_number: Column, supplier_count: int) -> Column:
    return F.pmod(product_number - 1, F.lit(supplier_count)) + 1


def products(spark: SparkSession, count: int, supplier_count: int) -> DataFrame:
    k = F.col("k")
    return _numbers(spark, count).select(
        padded_id("P", k, 2).alias("productId"),
        padded_id("S", supplier_of(k, supplier_count), 2).alias("supplierId"),
        F.concat(F.lit("Demo Product "), F.format_string("%02d", k)).alias("productName"),
    )


def orders(spark: SparkSession, count: int, base_time: datetime = DEFAULT_BASE_TIME) -> DataFrame:
    k = F.col("k")
    # Whole days in microseconds, so no session time zone or clock change enters.
    noon = int((base_time + timedelta(hours=12)).timestamp()) * 1_000_000
    return _numbers(spark, count).select(
        padded_id("O", k, 3).alias("orderId"),
        F.lit("Open").alias("status"),
        F.timestamp_micros(F.lit(noon) + (k - 1) * F.lit(86_400_000_000)).alias("dueAt"),
    )


def _deficit(k: Column, deficits: Mapping[int, int]) -> Column:
    if not deficits:
        return F.lit(0).cast("bigint")
    lookup = F.create_map(*[x for line, units in sorted(deficits.items()) for x in (F.lit(line).cast("bigint"), F.lit(units).cast("bigint"))])
    return F.coalesce(F.element_at(lookup, k), F.lit(0).cast("bigint"))


def order_lines(spark: SparkSession, order_count: int, product_count: int, deficits: Mapping[int, int] = DEFAULT_DEFICITS) -> DataFrame:
    """Two lines per order, products round-robin, ten units each less the deficit."""
    k = F.col("k")
    lines = _numbers(spark, 2 * order_count).select(
        padded_id("OL", k, 3).alias("orderLineId"),
        padded_id("O", F.floor((k - 1) / 2) + 1, 3).alias("orderId"),
        padded_id("P", F.pmod(k - 1, F.lit(product_count)) + 1, 2).alias("productId"),
        F.lit(LINE_REQUEST).cast("bigint").alias("requestedQty"),
        (F.lit(LINE_REQUEST).cast("bigint") - _deficit(k, deficits)).alias("allocatedQty"),
    )
    return lines.withColumn("shortageQty", floored_shortage()).select(*ORDER_LINES.column_names)


def _inventory(spark: SparkSession, product_count: int, lines: DataFrame, at: datetime) -> DataFrame:
    """One stock row per product numbered k, holding its total allocation."""
    k = F.col("k")
    totals = lines.groupBy("productId").agg(F.sum("allocatedQty").cast("bigint").alias("__alloc"))
    stock = _numbers(spark, product_count).select(
        padded_id("I", k, 3).alias("inventoryId"), padded_id("P", k, 2).alias("productId")
    )
    return stock.join(totals, "productId", "left").select(
        "inventoryId",
        "productId",
        F.lit("W01").alias("warehouseId"),
        F.coalesce("__alloc", F.lit(0).cast("bigint")).alias("onHandQty"),
        F.lit(at).cast("timestamp").alias("snapshotAt"),
    )


def generate(spark: SparkSession, scenario: str = "initial", sizes: Sizes = Sizes()) -> dict[str, DataFrame]:
    """A named scenario of the five tables, independent of any earlier call."""
    if scenario not in SCENARIOS:
        raise ValueError(f"unknown scenario {scenario!r}; expected one of {SCENARIOS}")
    sup = suppliers(spark, sizes.suppliers)
    prod = products(spark, sizes.products, sizes.suppliers)
    ords = orders(spark, sizes.orders)
    lines = order_lines(spark, sizes.orders, sizes.products, sizes.deficits)
    inv = _inventory(spark, sizes.products, lines, DEFAULT_BASE_TIME)
    if scenario == "replenished":
        line_id = F.format_string("OL%03d", F.lit(REPLENISHED_LINE))
        hit = F.col("orderLineId") == line_id
        lines = lines.withColumn(
            "allocatedQty", F.when(hit, F.col("allocatedQty") + REPLENISHED_UNITS).otherwise(F.col("allocatedQty"))
        ).withColumn("shortageQty", floored_shortage())
        product = (REPLENISHED_LINE - 1) % sizes.products + 1
        inv_hit = F.col("productId") == F.lit(f"P{product:02d}")
        inv = inv.withColumn(
            "onHandQty", F.when(inv_hit, F.col("onHandQty") + REPLENISHED_UNITS).otherwise(F.col("onHandQty"))
        ).withColumn("snapshotAt", F.when(inv_hit, F.lit(REPLENISHED_AT).cast("timestamp")).otherwise(F.col("snapshotAt")))
    tables = {
        "suppliers": sup.select(*SUPPLIERS.column_names),
        "products": prod.select(*PRODUCTS.column_names),
        "inventory": inv.select(*INVENTORY.column_names),
        "sales_orders": ords.select(*SALES_ORDERS.column_names),
        "order_lines": lines.select(*ORDER_LINES.column_names),
    }
    return {name: tables[name] for name in DATASET_TABLES}


def expected_report(spark: SparkSession, scenario: str, sizes: Sizes, window) -> DataFrame:
    """The shortage rows a generated scenario must give for ``window``.

    Built from the deficit map alone (one row per deficit line), so it is an
    independent statement of what the report over the generated tables says.
    """
    if scenario not in SCENARIOS:
        raise ValueError(f"unknown scenario {scenario!r}")
    rows = []
    for line, units in sorted(sizes.deficits.items()):
        if scenario == "replenished" and line == REPLENISHED_LINE:
            units = max(units - REPLENISHED_UNITS, 0)
        if units <= 0 or line > 2 * sizes.orders:
            continue
        order = (line - 1) // 2 + 1
        product = (line - 1) % sizes.products + 1
        supplier = (product - 1) % sizes.suppliers + 1
        due = DEFAULT_BASE_TIME + timedelta(days=order - 1, hours=12)
        if window.start <= due < window.end:
            rows.append((f"O{order:03d}", f"OL{line:03d}", f"P{product:02d}", f"S{supplier:02d}", units))
    schema = "orderId string, orderLineId string, productId string, supplierId string, shortageQty bigint"
    return spark.createDataFrame(rows, schema)


def dataset_summary(ds: Dataset) -> DataFrame:
    """Rows, total stock and total allocation of each table (null where a column is absent)."""
    parts = []
    for name, df in ds.items():
        on_hand = F.sum("onHandQty") if "onHandQty" in df.columns else F.lit(None)
        allocated = F.sum("allocatedQty") if "allocatedQty" in df.columns else F.lit(None)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rowCount"),
                on_hand.cast("bigint").alias("totalOnHand"),
                allocated.cast("bigint").alias("totalAllocated"),
            ).select(F.lit(name).alias("tableName"), "rowCount", "totalOnHand", "totalAllocated")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
