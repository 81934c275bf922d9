"""Allocation transforms: shortages, allocated totals, stock rows and replenishment."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.functions.columns import floored_shortage, is_open, padded_id
from stockline.functions.window import utc
from stockline.operators.joins import global_rank
from stockline.operators.receipts import countable_receipts
from stockline.spec import INVENTORY, ORDER_LINES

Dataset = Mapping[str, DataFrame]

# Stock snapshot instant and warehouse of the demo dataset.
DEFAULT_SNAPSHOT_AT = utc("2026-09-14T00:00:00Z")
DEFAULT_WAREHOUSE = "W01"


def line_shortage(lines: DataFrame) -> DataFrame:
    """Replace the stored shortage with requested minus allocated, floored at 0."""
    return lines.withColumn("shortageQty", floored_shortage()).select(*ORDER_LINES.column_names)


def allocated_by_product(ds: Dataset, open_only: bool = False) -> DataFrame:
    """Allocated units per product, over all lines or lines of open orders only.

    Open-only is set membership (a semi join), so an order listed twice
    still counts its lines once.
    """
    lines = ds["order_lines"]
    if open_only:
        open_ids = ds["sales_orders"].where(is_open("status")).select("orderId").distinct()
        lines = lines.join(open_ids, "orderId", "left_semi")
    return (
        lines.where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(F.coalesce(F.sum("allocatedQty"), F.lit(0)).cast("bigint").alias("allocated"))
    )


def inventory_snapshot(
    ds: Dataset, warehouse: str = DEFAULT_WAREHOUSE, at: datetime = DEFAULT_SNAPSHOT_AT
) -> DataFrame:
    """One stock row per product holding its total allocation over all lines, or 0.

    ``inventoryId`` is ``I`` plus the product's 1-based rank in ``productId``
    text order, padded to three digits; the rank is computed with a
    range-partitioned global numbering.
    """
    products = ds["products"].select("productId").where(F.col("productId").isNotNull()).distinct()
    ranked = global_rank(products, [F.col("productId")], "__rank")
    totals = allocated_by_product(ds)
    return ranked.join(totals, "productId", "left").select(
        padded_id("I", F.col("__rank"), 3).alias("inventoryId"),
        "productId",
        F.lit(warehouse).alias("warehouseId"),
        F.coalesce("allocated", F.lit(0).cast("bigint")).alias("onHandQty"),
        F.lit(at).cast("timestamp").alias("snapshotAt"),
    )


def with_received(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """``lines`` with the units of their counted receipts and the latest receipt time; null without any.

    The columns ``received`` and ``lastAt`` are what ``replenished_lines``,
    ``replenished_stock`` and ``received_lines`` need. Receipts of unknown
    lines drop out here.
    """
    per_line = countable_receipts(receipts).groupBy("orderLineId").agg(
        F.sum("qty").cast("bigint").alias("received"), F.max("receivedAt").alias("lastAt")
    )
    return lines.join(per_line, "orderLineId", "left").select(*ORDER_LINES.column_names, "received", "lastAt")


def replenished_lines(lines: DataFrame) -> DataFrame:
    """Lines with their received units allocated and the shortage recomputed."""
    allocated = F.col("allocatedQty") + F.coalesce("received", F.lit(0).cast("bigint"))
    return lines.withColumn("allocatedQty", allocated).withColumn("shortageQty", floored_shortage()).select(*ORDER_LINES.column_names)


def replenished_stock(inventory: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock rows with the units received for their products' lines."""
    arrived = lines.where(F.col("received").isNotNull() & F.col("productId").isNotNull())
    per_product = (
        arrived.select("orderLineId", "productId", "received", "lastAt").distinct()
        .groupBy("productId")
        .agg(F.sum("received").cast("bigint").alias("__received"), F.max("lastAt").alias("__lastAt"))
    )
    first_row = inventory.groupBy("productId").agg(F.min("inventoryId").alias("inventoryId"))
    targets = first_row.join(per_product, "productId")
    return (
        inventory.join(targets, ["productId", "inventoryId"], "left")
        .withColumn("onHandQty", F.when(F.col("__received").isNull(), F.col("onHandQty")).otherwise(F.col("onHandQty") + F.col("__received")))
        .withColumn("snapshotAt", F.coalesce("__lastAt", "snapshotAt"))
        .select(*INVENTORY.column_names)
    )


def received_lines(lines: DataFrame) -> DataFrame:
    """Lines whose allocation received units change: orderLineId and the new
    allocation and shortage. Every row of a repeated line key is listed."""
    changed = replenished_lines(lines.where(F.col("received").isNotNull() & F.col("allocatedQty").isNotNull()))
    return changed.select("orderLineId", "allocatedQty", "shortageQty")


def replenish(ds: Dataset, receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply received units to line allocations and to their products' stock.

    Returns ``(order_lines, inventory)``. Each line gains the units of its
    counted receipts (a null allocation stays null) and its shortage is
    recomputed; excess is not capped. Each product's stock row with the
    smallest inventoryId (all its copies) gains the units received for the
    product's lines and is stamped with the latest receipt time.
    """
    lines = with_received(ds["order_lines"], receipts)
    return replenished_lines(lines), replenished_stock(ds["inventory"], lines)


def replenish_changes(ds: Dataset, receipts: DataFrame) -> DataFrame:
    """Lines whose allocation a replenishment changes, as ``received_lines`` lists them."""
    return received_lines(with_received(ds["order_lines"], receipts))
