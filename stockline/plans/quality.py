"""Data-quality jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockline.operators import checks
from stockline.session import fresh_path
from stockline.sources.tables import read_dataset


def _rule(check):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return check(read_dataset(spark, data_dir))

    job.__name__ = check.__name__
    job.__doc__ = check.__doc__
    return job


check_duplicate_keys = _rule(checks.check_duplicate_keys)
check_blank_keys = _rule(checks.check_blank_keys)
check_nulls = _rule(checks.check_nulls)
check_orphans = _rule(checks.check_orphans)
check_stock_quantity = _rule(checks.check_stock_quantity)
check_single_stock_row = _rule(checks.check_single_stock_row)
check_line_quantities = _rule(checks.check_line_quantities)
check_over_allocation = _rule(checks.check_over_allocation)
check_shortage_identity = _rule(checks.check_shortage_identity)
check_stock_coverage = _rule(checks.check_stock_coverage)
validate_dataset = _rule(checks.validate_dataset)
id_near_duplicates = _rule(checks.id_near_duplicates)


def quality_gate(
    spark: SparkSession, data_dir: str, report_path: str | None = None, owner: str = "stockline", confirmation: str = "publish"
) -> DataFrame:
    """Validate the typed tables, write the full violation report, and publish only a clean dataset.

    Returns the report summarised per rule and table (``passed`` false on
    every row). An empty summary opens the gate and the tables are published
    to a new namespace; any violation keeps them unpublished.
    """
    from stockline.session import fresh_namespace
    from stockline.sources import catalog

    ds = read_dataset(spark, data_dir)
    path = report_path or fresh_path(spark, "violations")
    checks.validate_dataset(ds).write.mode("errorifexists").parquet(path)
    summary = checks.violation_summary(spark.read.parquet(path))
    if summary.isEmpty():
        catalog.publish(ds, fresh_namespace(spark), owner, "create", confirmation)
    return summary
