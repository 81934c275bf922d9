"""Empty tables, missing keys, large inputs and refusals."""

import pytest
from pyspark.sql import functions as F

from stockline.functions.window import Window
from stockline.operators import analytics, reconcile
from stockline.operators.generate import Sizes, generate
from stockline.operators.receipts import parse_received

WEEK = Window.of("2026-09-14T00:00:00Z", "2026-09-21T00:00:00Z")


def test_large_table_equals_itself_in_order(spark):
    df = spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), (F.col("id") % 7).alias("n"))
    assert reconcile.ordered_diff(df, df, ["text"]).where("not equal").isEmpty()


def test_instant_with_line_feed_is_invalid(spark):
    df = spark.createDataFrame([(1, "2026-09-14T00:00:00Z\n"), (2, "2026-09-14T00:00:00Z")], "receiptId bigint, receivedAt string")
    assert {r.receiptId: r.valid for r in parse_received(df).collect()} == {1: False, 2: True}


def test_distinct_short_orders_are_close_for_large_counts(spark):
    ds = generate(spark, "initial", Sizes(suppliers=1, products=1, orders=60_000))
    ds = dict(ds, order_lines=ds["order_lines"].withColumn("allocatedQty", F.lit(0).cast("bigint")))
    always = Window.of("2000-01-01T00:00:00Z", "2400-01-01T00:00:00Z")
    (row,) = analytics.approx_distinct_short_orders(ds, always).collect()
    assert abs(row.orders - 60_000) < 60_000 * 0.04
