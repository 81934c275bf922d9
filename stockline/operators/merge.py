"""Keyed merges into current-state tables: stock snapshots and order lines.

Both merges are pure functions of (target, updates) that are associative and
idempotent, so merging the same rows twice, or in any split of batches,
gives the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.session import stage
from stockline.spec import INVENTORY, ORDER_LINES

_MIN_LONG = -(2**63)


def merge_inventory_snapshots(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """One row per inventory ID: the latest snapshot wins.

    A null snapshot is older than any instant; ties keep the larger on-hand
    quantity (null smallest), then the larger remaining values, so the winner
    is the same whatever the order of arrival. Rows with an empty ID are skipped.
    """
    cols = INVENTORY.column_names
    rows = updates.select(*cols) if target is None else target.select(*cols).unionByName(updates.select(*cols))
    rows = rows.where(F.col("inventoryId").isNotNull() & (F.col("inventoryId") != ""))
    rank = F.struct(
        F.coalesce(F.unix_micros("snapshotAt"), F.lit(_MIN_LONG)).alias("__t"),
        F.coalesce(F.col("onHandQty"), F.lit(_MIN_LONG)).alias("__q"),
        F.coalesce(F.col("productId"), F.lit("")).alias("__p"),
        F.coalesce(F.col("warehouseId"), F.lit("")).alias("__w"),
        *[F.col(c) for c in cols],
    )
    best = rows.groupBy("inventoryId").agg(F.max(rank).alias("__best"))
    return best.select(*[F.col(f"__best.{c}").alias(c) for c in cols])


def split_order_line_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate mergeable order lines from quarantined ones.

    Returns ``(clean, quarantine)``. Exact repeats count as one row; a key
    with two or more different rows is in conflict and all its rows go to
    quarantine, as do rows with a null or empty key. ``quarantine`` has the
    six columns plus ``reason``.

    One grouped pass finds, per key, the smallest and largest whole row
    (struct comparison treats nulls as equal); they differ exactly when the
    key has two versions. Partial aggregation keeps a key repeated many
    times to one row per task.
    """
    cols = ORDER_LINES.column_names
    keyed = F.col("orderLineId").isNotNull() & (F.col("orderLineId") != "")
    keyless = updates.where(F.col("orderLineId").isNull() | (F.col("orderLineId") == "")).select(
        *cols, F.lit("missing key").alias("reason")
    )
    row = F.struct(*cols)
    per_key = stage(updates.where(keyed).groupBy("orderLineId").agg(F.min(row).alias("__lo"), F.max(row).alias("__hi")), "lines_by_key")
    single = F.col("__lo") == F.col("__hi")
    clean = per_key.where(single).select(*[F.col(f"__lo.{c}").alias(c) for c in cols])
    conflicting_keys = per_key.where(~single).select("orderLineId")
    conflicts = updates.join(conflicting_keys, "orderLineId", "left_semi").select(
        *cols, F.lit("conflicting versions").alias("reason")
    )
    return clean, keyless.unionByName(conflicts)


def upsert_order_lines(target: DataFrame | None, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert or replace target rows by key from the clean updates.

    Returns ``(merged target, quarantine)``.
    """
    cols = ORDER_LINES.column_names
    clean, quarantine = split_order_line_updates(updates)
    if target is None:
        return clean, quarantine
    kept = target.select(*cols).join(clean.select("orderLineId"), "orderLineId", "left_anti")
    return kept.unionByName(clean), quarantine
