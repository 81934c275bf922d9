"""Streaming jobs over a folder of raw tables.

The receipts and order-lines tables are read as file streams; state and
results live in new folders under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockline.session import fresh_path
from stockline.sources.tables import read_table, stream_path
from stockline.streaming import receipts as receipt_streams
from stockline.streaming import shortage as shortage_streams


def stream_receipts_replenish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line received units from the receipts feed read as a stream."""
    run = fresh_path(spark, "stream_replenish")
    return receipt_streams.replenish_lines_stream(
        spark, stream_path(data_dir, "receipts"), read_table(spark, data_dir, "order_lines"), f"{run}/checkpoint", f"{run}/totals"
    )


def stream_receipts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received units per UTC receipt date from the receipts feed read as a stream."""
    run = fresh_path(spark, "stream_daily")
    return receipt_streams.daily_receipts_stream(spark, stream_path(data_dir, "receipts"), f"{run}/checkpoint", f"{run}/totals")


def stream_open_shortage_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running shortage per product from order lines read as a stream."""
    run = fresh_path(spark, "stream_shortage")
    return shortage_streams.open_shortage_stream(
        spark, stream_path(data_dir, "order_lines"), read_table(spark, data_dir, "sales_orders"), f"{run}/checkpoint", f"{run}/totals"
    )
