"""Typing the six raw tables into a folder, with a quarantine for receipts.

Every table's columns are checked against the declaration before anything
is written. Receipts whose receive time is null, empty or not an ISO-8601
instant are set aside with a reason; no other row is removed here (nulls,
repeats and bad quantities are the validator's business).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.columns import iso_instant
from stockline.sources.tables import check_schema, conform, table_path
from stockline.spec import RAW_TABLES, TABLES


def typed_receipts(receipts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept with ``receivedAt`` as an instant, quarantined with ``reason``)."""
    at = iso_instant("receivedAt")
    reason = (
        F.when(F.col("receivedAt").isNull(), "receivedAt is null")
        .when(F.col("receivedAt") == "", "receivedAt is empty")
        .when(at.isNull(), "receivedAt is not an ISO-8601 instant")
    )
    tagged = receipts.withColumn("__reason", reason)
    kept = tagged.where(F.col("__reason").isNull()).withColumn("receivedAt", at).drop("__reason")
    quarantined = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return kept, quarantined


def ingest_raw(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed copies to ``out_dir``; returns rowsRead, rowsKept and rowsQuarantined per table."""
    raw = {n: spark.read.parquet(table_path(data_dir, n)) for n in RAW_TABLES}
    for n, df in raw.items():
        check_schema(df, TABLES[n])
    counts = []
    size = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    for n, df in raw.items():
        typed = conform(df, TABLES[n])
        if n == "receipts":
            kept, quarantined = typed_receipts(typed)
            quarantined.write.parquet(f"{out_dir}/quarantine/{n}")
            aside = size(spark.read.schema(quarantined.schema).parquet(f"{out_dir}/quarantine/{n}"), "rowsQuarantined")
        else:
            kept = typed
            aside = spark.range(1).select(F.lit(0).cast("bigint").alias("rowsQuarantined"))
        kept.write.parquet(f"{out_dir}/typed/{n}")
        read = size(spark.read.parquet(table_path(data_dir, n)), "rowsRead")
        stored = size(spark.read.schema(kept.schema).parquet(f"{out_dir}/typed/{n}"), "rowsKept")
        # One row each.
        counts.append(read.crossJoin(stored).crossJoin(aside).select(F.lit(n).alias("tableName"), "rowsRead", "rowsKept", "rowsQuarantined"))
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union
