"""Tables in folders that are replaced as a whole.

Each write makes a new version beside the older ones. Readers take the latest
complete version, so a write that breaks off leaves the table as it was.
Older versions stay until the folder's owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _complete(spark: SparkSession, path: str) -> list[int]:
    context = spark.sparkContext
    pattern = context._jvm.org.apache.hadoop.fs.Path(f"{path}/v*/_SUCCESS")
    found = pattern.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(status.getPath().getParent().getName()[1:]) for status in found)


def latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if it was never written."""
    versions = _complete(spark, path)
    return spark.read.parquet(f"{path}/v{versions[-1]}") if versions else None


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the new version of the table at ``path``, which it may read from."""
    spark = df.sparkSession
    number = max([0, *_complete(spark, path)]) + 1
    # A version without its success mark is left over from a write that broke off.
    df.write.mode("overwrite").parquet(f"{path}/v{number}")
    return spark.read.schema(df.schema).parquet(f"{path}/v{number}")
