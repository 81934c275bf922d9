"""A distributed global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockline.session import stage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Attach a 1-based position in the total order ``order`` without one-task windows.

    Rows are range-partitioned by the sort key, numbered inside each partition
    and written once; a partition's offset is the row count of the partitions
    before it. Range bounds are sampled anew whenever a plan runs, so offsets
    and rows must come from that one written copy. Ties in the sort key get
    distinct, arbitrary positions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The generated number holds the partition above 33 bits for the row within it.
    numbered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    placed = stage(numbered, "ranked").withColumn("__part", F.shiftright("__id", 33))
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    local = F.col("__id").bitwiseAND(F.lit(2**33 - 1)) + 1
    return placed.join(offsets, "__part").withColumn(name, (F.col("__offset") + local).cast("bigint")).drop("__part", "__id", "__offset")


def running_total(df: DataFrame, group: str, order: list[Column], value: str, name: str = "total", partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``group`` up to and including each row."""
    return running_totals(df, group, order, {name: value}, partitions)


def running_totals(df: DataFrame, group: str, order: list[Column], values: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Add a running sum within ``group`` for each new column name and the column that it sums.

    Rows are range-partitioned by group and order and written once, so that a
    group of any size is spread over tasks; sums run within each part, and a
    part starts from the totals of the group's parts before it. ``group`` and
    the values must not be null, and ``order`` has to tell a group's rows apart.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(df.repartitionByRange(n, F.col(group), *order).withColumn("__part", F.spark_partition_id()), "placed")
    parts = placed.groupBy(group, "__part").agg(*[F.sum(value).alias(f"__{name}") for name, value in values.items()])
    earlier = Window.partitionBy(group).orderBy("__part")
    offsets = parts.select(group, "__part", *[(F.sum(f"__{name}").over(earlier) - F.col(f"__{name}")).alias(f"__{name}") for name in values])
    within = Window.partitionBy(group, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({name: F.sum(value).over(within) for name, value in values.items()}).join(offsets, [group, "__part"])
    return summed.select(*df.columns, *[(F.col(name) + F.col(f"__{name}")).alias(name) for name in values])
