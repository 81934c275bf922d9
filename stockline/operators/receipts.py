"""The stock-receipts feed: parse, deduplicate and find late arrivals.

The feed is at-least-once: a receipt may be delivered more than once, as
identical rows sharing its ``receiptId``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.functions.columns import hours_between, iso_instant, iso_instant_strict, iso_instant_valid

RECEIPT_COLUMNS = ["receiptId", "orderLineId", "qty", "receivedAt", "loadedAt"]


def parse_received(receipts: DataFrame) -> DataFrame:
    """Each receipt with its text time, the instant it denotes and a validity flag."""
    return receipts.select(
        "receiptId",
        F.col("receivedAt").alias("receivedText"),
        iso_instant("receivedAt").alias("receivedAt"),
        iso_instant_valid("receivedAt").alias("valid"),
    )


def parse_received_strict(receipts: DataFrame) -> DataFrame:
    """As :func:`parse_received`, failing the job on the first invalid text."""
    return receipts.withColumn("receivedAt", iso_instant_strict("receivedAt"))


def dedupe_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt ID: the copy loaded first (copies are normally identical).

    Aggregated with a partial, map-side minimum, so a receipt delivered many
    times costs one row per task before the shuffle.
    """
    first = F.min(F.struct("loadedAt", "orderLineId", "qty", "receivedAt")).alias("__first")
    return receipts.groupBy("receiptId").agg(first).select(
        "receiptId", "__first.orderLineId", "__first.qty", "__first.receivedAt", "__first.loadedAt"
    )


def late_receipts(receipts: DataFrame, threshold: timedelta = timedelta(hours=24)) -> DataFrame:
    """Receipts that reached the feed more than ``threshold`` after they were received."""
    micros = int(threshold.total_seconds() * 1_000_000)
    parsed = dedupe_receipts(receipts).withColumn("__at", iso_instant("receivedAt"))
    late = parsed.where(
        F.col("__at").isNotNull() & ((F.unix_micros("loadedAt") - F.unix_micros("__at")) > F.lit(micros))
    )
    return late.select(
        "receiptId",
        "orderLineId",
        F.col("__at").alias("receivedAt"),
        "loadedAt",
        hours_between("loadedAt", "__at").alias("delayHours"),
    )


def countable_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts that count if their order line exists: once per ID, with a positive
    quantity and a parsable time. ``receivedAt`` may be text or already an
    instant. Columns: receiptId, orderLineId, qty, receivedAt (instant)."""
    once = dedupe_receipts(receipts)
    if isinstance(receipts.schema["receivedAt"].dataType, T.StringType):
        once = once.withColumn("receivedAt", iso_instant("receivedAt"))
    return once.where((F.col("qty") > 0) & F.col("receivedAt").isNotNull()).select("receiptId", "orderLineId", "qty", "receivedAt")


def usable_receipts(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """The countable receipts whose order line exists exactly."""
    keys = lines.select("orderLineId").where(F.col("orderLineId").isNotNull()).distinct()
    return countable_receipts(receipts).join(keys, "orderLineId", "left_semi").select("receiptId", "orderLineId", "qty", "receivedAt")
