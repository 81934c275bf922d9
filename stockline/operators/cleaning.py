"""Splitting a dataset into rows that break no data rule and a quarantine.

Every distinct row carries the reason why it is set aside, or none. Rows are
first judged on their own and by their key; then references are followed from
suppliers down to order lines, since setting a parent aside can orphan its
children.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.functions.columns import is_open, shortage
from stockline.session import stage
from stockline.spec import DATASET_TABLES, TABLES

Dataset = Mapping[str, DataFrame]

REASON = "reason"
QUANTITIES = {"inventory": ["onHandQty"], "order_lines": ["requestedQty", "allocatedQty", "shortageQty"]}


def _either(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions)


def _judged(distinct: DataFrame, name: str) -> DataFrame:
    """The stored distinct rows of a table with the first fault that a row or its key has by itself."""
    spec = TABLES[name]
    reason = F.when(_either([F.col(c).isNull() for c in spec.column_names]), "missing value").when(F.col(spec.key) == "", "empty key")
    if name in QUANTITIES:
        reason = reason.when(_either([F.col(c) < 0 for c in QUANTITIES[name]]), "negative quantity")
    if name == "order_lines":
        reason = reason.when(F.col("allocatedQty") > F.col("requestedQty"), "allocated more than requested")
        reason = reason.when(F.col("shortageQty") != shortage(), "wrong shortage")
    # An empty key is a fault already, so only other keys are counted.
    shared = distinct.where(F.col(spec.key) != "").groupBy(spec.key).agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select(spec.key)
    return _set_aside(distinct.withColumn(REASON, reason), shared, spec.key, "key of differing rows")


def _set_aside(rows: DataFrame, keys: DataFrame, column: str, reason: str, where: Column | None = None) -> DataFrame:
    """Give ``reason`` to kept rows whose ``column`` is among the distinct ``keys``.

    The keys are those at fault, which are few as a rule: they can then go to
    all tasks, and the rows needn't move.
    """
    found = stage(keys, "keys").select(F.col(keys.columns[0]).alias("__key"), F.lit(True).alias("__found"))
    hit = F.col("__found").isNotNull() if where is None else F.col("__found").isNotNull() & where
    joined = rows.join(found, rows[column] == found["__key"], "left")
    return joined.withColumn(REASON, F.coalesce(REASON, F.when(hit, reason))).select(*rows.columns)


def _without_parent(rows: DataFrame, column: str, parents: DataFrame, reason: str) -> DataFrame:
    """Give ``reason`` to kept rows whose ``column`` has no match in the column of the same name of ``parents``."""
    unknown = rows.select(column).distinct().join(kept(parents).select(column), column, "left_anti")
    return _set_aside(rows, unknown, column, reason)


def kept(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(REASON).isNull()).drop(REASON)


def quarantined(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(REASON).isNotNull())


def split_dataset(ds: Dataset) -> dict[str, DataFrame]:
    """The distinct rows of the five tables with a ``reason``, null for rows that stay.

    What stays passes every data rule. Nothing is repaired, and IDs match exactly.
    """
    rows = {name: _judged(stage(ds[name].distinct(), name), name) for name in DATASET_TABLES if name != "order_lines"}
    rows["suppliers"], rows["sales_orders"] = stage(rows["suppliers"], "suppliers"), stage(rows["sales_orders"], "sales_orders")
    rows["products"] = stage(_without_parent(rows["products"], "supplierId", rows["suppliers"], "unknown supplier"), "products")

    stock = stage(_without_parent(rows["inventory"], "productId", rows["products"], "unknown product"), "inventory")
    several = kept(stock).groupBy("productId").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1").select("productId")
    rows["inventory"] = stage(_set_aside(stock, several, "productId", "several stock rows of a product"), "inventory")

    # Equal lines name the same order: they meet where lines meet their order, so that whole lines are moved once.
    orders = kept(rows["sales_orders"]).select("orderId", is_open().alias("__open"))
    distinct = ds["order_lines"].join(orders, "orderId", "left").select(*TABLES["order_lines"].column_names, "__open").distinct()
    lines = _without_parent(_judged(stage(distinct, "order_lines"), "order_lines"), "productId", rows["products"], "unknown product")
    lines = lines.withColumn(REASON, F.coalesce(REASON, F.when(F.col("__open").isNull(), "unknown order")))
    booked = lines.where(F.col(REASON).isNull() & F.col("__open")).groupBy("productId").agg(F.sum("allocatedQty").alias("__booked"))
    in_stock = kept(rows["inventory"]).select("productId", "onHandQty")
    over = booked.join(in_stock, "productId", "left").where(F.col("__booked") > F.coalesce("onHandQty", F.lit(0))).select("productId")
    lines = _set_aside(lines, over, "productId", "open orders hold more than the stock", where=F.col("__open"))
    rows["order_lines"] = stage(lines.drop("__open"), "order_lines")
    return {name: rows[name] for name in DATASET_TABLES}
