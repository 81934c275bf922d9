"""Turning the raw tables into a published dataset that breaks no data rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators.checks import assert_valid, validate_dataset
from stockline.operators.cleaning import kept, quarantined, split_dataset
from stockline.session import fresh_namespace, fresh_path
from stockline.sources import catalog
from stockline.sources.tables import read_dataset

DEFAULT_OWNER = "stockline"


def clean_and_publish(spark: SparkSession, data_dir: str, quarantine: str | None = None, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Replace the published raw tables by their clean rows and quarantine the others with a reason.

    The rows set aside go to one folder per table under ``quarantine``, by
    default a new folder. Returns tableName, rowsRead, rowsRepeated (surplus equal rows),
    rowsQuarantined and rowsPublished per table.
    """
    namespace = fresh_namespace(spark)
    raw = read_dataset(spark, data_dir)
    catalog.publish(raw, namespace, owner, "create", catalog.CONFIRMATION, verify="checksum")

    rows = split_dataset(raw)
    folder = quarantine or fresh_path(spark, "quarantine")
    for name, table in rows.items():
        quarantined(table).write.parquet(f"{folder}/{name}")
    clean = {name: kept(table) for name, table in rows.items()}
    assert_valid(validate_dataset(clean))
    catalog.publish(clean, namespace, owner, "replace", catalog.CONFIRMATION)

    tables = {"rowsRead": raw, "rowsDistinct": rows, "rowsQuarantined": {name: quarantined(table) for name, table in rows.items()}}
    tables["rowsPublished"] = catalog.open_dataset(spark, namespace, views=False)
    counts = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tableName"), F.lit(measure).alias("measure"), "rows")
        for measure, of in tables.items()
        for name, table in of.items()
    ]
    by_table = reduce(DataFrame.unionByName, counts).groupBy("tableName").pivot("measure", [*tables]).agg(F.sum("rows"))
    repeated = (F.col("rowsRead") - F.col("rowsDistinct")).alias("rowsRepeated")
    return by_table.select("tableName", "rowsRead", repeated, "rowsQuarantined", "rowsPublished")
