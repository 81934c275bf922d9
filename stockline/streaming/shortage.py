"""Running shortage per product from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.columns import is_open, is_short
from stockline.session import stage, work_root
from stockline.spec import ORDER_LINES
from stockline.streaming.totals import read_totals, run_to_end, totals_writer

PRODUCT_TOTALS_SCHEMA = "productId string, shortLines bigint, shortageQty bigint"


def _batch_products(batch: DataFrame) -> DataFrame:
    return batch.groupBy("productId").agg(
        F.count(F.lit(1)).alias("shortLines"),
        F.sum(F.col("requestedQty") - F.col("allocatedQty")).cast("bigint").alias("shortageQty"),
    )


def _added_products(totals: DataFrame) -> DataFrame:
    return totals.groupBy("productId").agg(
        F.sum("shortLines").cast("bigint").alias("shortLines"), F.sum("shortageQty").cast("bigint").alias("shortageQty")
    )


def start_open_shortage(
    spark: SparkSession, source: str, orders: DataFrame, checkpoint: str, output: str, max_files_per_trigger: int | None = None
):
    """Start the available-now query; ``orders`` is the static lookup of statuses."""
    # The lookup is joined to every micro-batch; materialise it once.
    work_root(spark)
    open_ids = stage(orders.where(is_open("status")).select("orderId").distinct(), "open_orders")
    reader = spark.readStream.schema(ORDER_LINES.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).where(is_short()).join(open_ids, "orderId", "left_semi")
    return (
        lines.writeStream.foreachBatch(totals_writer(output, _batch_products, _added_products))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def product_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current shortage per product."""
    return read_totals(spark, output, PRODUCT_TOTALS_SCHEMA)


def open_shortage_stream(
    spark: SparkSession, source: str, orders: DataFrame, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    run_to_end(start_open_shortage(spark, source, orders, checkpoint, output, max_files_per_trigger))
    return product_totals(spark, output)
