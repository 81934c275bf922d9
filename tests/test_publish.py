"""Publishing guards, read-back checks, reset and the stored graph."""

import pytest
from pyspark.sql import functions as F

from stockline.operators.reports import shortage_report
from stockline.plans import publishing
from stockline.session import fresh_namespace, fresh_path
from stockline.spec import TABLES

from tests.fixtures import demo


def test_graph_store_and_refresh(spark):
    ns = fresh_namespace(spark)
    first = {(r.kind, r.name): r["count"] for r in publishing.store_graph(demo(spark), ns, "me", "publish", "create").collect()}
    assert first[("edge", "refers_to")] == 16
    changed = dict(demo(spark), order_lines=demo(spark)["order_lines"].where(F.col("orderLineId") != "OL016"))
    second = {(r.kind, r.name): r["count"] for r in publishing.refresh_graph(changed, ns, "me", "publish").collect()}
    assert second[("edge", "refers_to")] == 15 and second[("vertex", "OrderLines")] == 15


@pytest.fixture(scope="module")
def demo_dir(spark):
    """The demo dataset written as a folder of raw tables, plus an empty receipts feed."""
    folder = fresh_path(spark, "demo_tables")
    for name, df in demo(spark).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    empty = spark.createDataFrame([], TABLES["receipts"].ddl)
    empty.write.parquet(f"{folder}/receipts.parquet")
    return folder


def test_quality_gate_publishes_only_clean_data(spark, demo_dir):
    from stockline.plans import quality

    before = {d.name for d in spark.catalog.listDatabases()}
    assert quality.quality_gate(spark, demo_dir).isEmpty()
    created = {d.name for d in spark.catalog.listDatabases()} - before
    assert len(created) == 1


def test_jobs_on_the_demo_folder(spark, demo_dir):
    from stockline.plans import reports

    assert [r.orderLineId for r in reports.shortage_report(spark, demo_dir).collect()] == ["OL001", "OL003", "OL005"]
    run = publishing.shortage_acceptance_run(spark, demo_dir)
    assert [r.matched for r in run.collect()] == [True, True, True]
    counts = {r.tableName: r.rowCount for r in publishing.seed_and_publish(spark, demo_dir).collect()}
    assert counts == {"suppliers": 3, "products": 12, "inventory": 12, "sales_orders": 8, "order_lines": 16}
