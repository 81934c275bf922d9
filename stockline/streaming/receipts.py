"""Streaming the receipts feed: per-line replenishment and daily receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.columns import iso_instant, utc_date
from stockline.session import stage, work_root
from stockline.spec import RECEIPTS
from stockline.streaming.totals import read_totals, run_to_end, totals_writer, use_rocksdb_state

LINE_TOTALS_SCHEMA = "orderLineId string, receivedQty bigint, receipts bigint, lastReceivedAt timestamp"
DAILY_SCHEMA = "day date, receipts bigint, units bigint"


def receipt_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream, each receipt ID kept once however late its copy arrives."""
    reader = spark.readStream.schema(RECEIPTS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates(["receiptId"])


def _batch_lines(batch: DataFrame) -> DataFrame:
    return batch.groupBy("orderLineId").agg(
        F.sum("qty").cast("bigint").alias("receivedQty"),
        F.count(F.lit(1)).alias("receipts"),
        F.max("receivedAt").alias("lastReceivedAt"),
    )


def _added_lines(totals: DataFrame) -> DataFrame:
    return totals.groupBy("orderLineId").agg(
        F.sum("receivedQty").cast("bigint").alias("receivedQty"),
        F.sum("receipts").cast("bigint").alias("receipts"),
        F.max("lastReceivedAt").alias("lastReceivedAt"),
    )


def start_line_replenishment(
    spark: SparkSession,
    source: str,
    lines: DataFrame,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
):
    """Start the available-now query that applies the feed to order lines.

    A receipt counts once, when its quantity is positive and its line exists
    exactly in ``lines`` (a static lookup).
    """
    use_rocksdb_state(spark)
    # The lookup is joined to every micro-batch; materialise it once.
    work_root(spark)
    keys = stage(lines.select("orderLineId").where(F.col("orderLineId").isNotNull()).distinct(), "line_keys")
    counted = (
        receipt_stream(spark, source, max_files_per_trigger)
        .where(F.col("qty") > 0)
        .join(keys, "orderLineId", "left_semi")
        .withColumn("receivedAt", iso_instant("receivedAt"))
    )
    return (
        counted.writeStream.foreachBatch(totals_writer(output, _batch_lines, _added_lines))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def line_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current per-line totals."""
    return read_totals(spark, output, LINE_TOTALS_SCHEMA)


def replenish_lines_stream(
    spark: SparkSession, source: str, lines: DataFrame, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_to_end(start_line_replenishment(spark, source, lines, checkpoint, output, max_files_per_trigger))
    return line_totals(spark, output)


def _batch_days(batch: DataFrame) -> DataFrame:
    return batch.groupBy(utc_date("__at").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("qty").cast("bigint").alias("units")
    )


def _added_days(totals: DataFrame) -> DataFrame:
    return totals.groupBy("day").agg(F.sum("receipts").cast("bigint").alias("receipts"), F.sum("units").cast("bigint").alias("units"))


def start_daily_receipts(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
):
    """Start the available-now query that totals valid receipts per UTC receipt date.

    There is no watermark: a row that arrives days late still lands on its
    own date, because each batch only adds to the dates it touches.
    """
    use_rocksdb_state(spark)
    valid = (
        receipt_stream(spark, source, max_files_per_trigger)
        .withColumn("__at", iso_instant("receivedAt"))
        .where(F.col("__at").isNotNull() & F.col("qty").isNotNull())
    )
    return (
        valid.writeStream.foreachBatch(totals_writer(output, _batch_days, _added_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals per UTC receipt date."""
    return read_totals(spark, output, DAILY_SCHEMA)


def daily_receipts_stream(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_to_end(start_daily_receipts(spark, source, checkpoint, output, max_files_per_trigger))
    return daily_totals(spark, output)
