"""Keyed-merge jobs that maintain current-state tables in folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockline.operators.merge import merge_inventory_snapshots, upsert_order_lines
from stockline.session import fresh_path
from stockline.sources.tables import read_table
from stockline.sources.versions import latest, write_next


def merge_inventory(spark: SparkSession, target: str, updates: DataFrame) -> DataFrame:
    """Merge stock rows into the current-stock table at ``target`` and return it."""
    return write_next(merge_inventory_snapshots(latest(spark, target), updates), target)


def upsert_lines(spark: SparkSession, target: str, quarantine: str, updates: DataFrame) -> DataFrame:
    """Merge order lines into the table at ``target`` and set rejected rows aside in ``quarantine``.

    Rows that the quarantine holds already are not added again, so repeating a
    merge changes neither table.
    """
    merged, rejected = upsert_order_lines(latest(spark, target), updates)
    known = latest(spark, quarantine)
    write_next(rejected if known is None else known.unionByName(rejected.exceptAll(known)), quarantine)
    return write_next(merged, target)


def inventory_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw stock rows into a new current-stock table."""
    return merge_inventory(spark, fresh_path(spark, "current_stock"), read_table(spark, data_dir, "inventory"))


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw order lines into a new lines table, quarantining keyless and conflicting rows."""
    run = fresh_path(spark, "lines_upsert")
    return upsert_lines(spark, f"{run}/order_lines", f"{run}/quarantine", read_table(spark, data_dir, "order_lines"))
