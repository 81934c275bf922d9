"""A product on a third of all lines: joins on it are split by adaptive execution."""

import pytest
from pyspark.sql import functions as F

from stockline.operators import checks, reports
from stockline.operators.generate import Sizes, generate
from stockline.session import stage
from stockline.spec import FOREIGN_KEYS

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    ds = generate(spark, "initial", Sizes(suppliers=5, products=50, orders=30000))
    # Made-up skew: a third of the lines move to product P01, all short. The
    # lines come from several tasks, as files do: a skewed partition is split
    # along map-task boundaries.
    hot = ds["order_lines"].withColumn(
        "productId", F.when(F.pmod(F.xxhash64("orderLineId"), F.lit(3)) == 0, F.lit("P01")).otherwise(F.col("productId"))
    )
    ds = dict(ds, order_lines=hot.withColumn("allocatedQty", F.lit(0).cast("bigint")).repartition(16))
    yield {name: stage(df, name) for name, df in ds.items()}
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def is_split(df) -> bool:
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_report(skewed):
    window = reports.Window.of("2026-09-14T00:00:00Z", "2126-09-21T00:00:00Z")
    report = reports.shortage_paths(skewed, window).select("orderLineId", "productId", "supplierId")
    assert report.count() == skewed["order_lines"].count()
    assert is_split(report)


def test_orphans(skewed):
    to_products = [fk for fk in FOREIGN_KEYS if fk.child == "order_lines" and fk.parent == "products"]
    assert is_split(checks.check_orphans(skewed, to_products))
