"""Jobs that share out stock among orders and republish lines that change."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.columns import is_short
from stockline.operators import sharing
from stockline.session import fresh_namespace, stage
from stockline.sources import catalog
from stockline.sources.tables import read_dataset

DEFAULT_OWNER = "stockline"


def _republished(
    spark: SparkSession, data_dir: str, owner: str, decide: Callable[[Mapping[str, DataFrame]], DataFrame], units: str, among: Column
) -> DataFrame:
    """Publish the lines, decide on the published ones, and replace them with their changed allocation, only ``among`` some."""
    ds = read_dataset(spark, data_dir, ["order_lines", "sales_orders", "inventory"])
    target = f"{fresh_namespace(spark)}.order_lines"
    lines = catalog.publish_table(ds["order_lines"], target, owner, "create")
    decided = stage(decide(dict(ds, order_lines=lines)), "changes")
    changes = decided.select("orderLineId", F.expr(units).alias("units")).where("units != 0")
    catalog.publish_table(sharing.with_changed_allocation(lines, changes, among), target, owner, "replace", staged=True)
    return decided


def allocate_free_stock(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Give free stock to the short lines of open orders, earliest due first, and republish the lines."""
    return _republished(spark, data_dir, owner, sharing.allocate_free_stock, "grantedQty", is_short())


def release_overbooked_stock(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Take back what open orders hold beyond the stock, latest due first, and republish the lines."""
    return _republished(spark, data_dir, owner, sharing.release_overbooked_stock, "-releasedQty", F.col("allocatedQty") > 0)


def complete_orders_from_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short open orders and whether free stock can complete them in full, earliest due first."""
    return sharing.complete_orders_from_stock(read_dataset(spark, data_dir, ["order_lines", "sales_orders", "inventory"]))
