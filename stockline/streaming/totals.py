"""Totals tables that streaming jobs bring up to date with every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Step = Callable[[DataFrame], DataFrame]


def _folder(spark: SparkSession, path: str):
    """The folder ``path`` with its file system."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(context._jsc.hadoopConfiguration())


def _version(path: str, batch_id: int) -> str:
    return f"{path}/after_batch_{batch_id}"


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch (before batch ``before``) whose totals were written in full."""
    folder, files = _folder(spark, path)
    if not files.exists(folder):
        return None
    names = (str(entry.getPath().getName()) for entry in files.listStatus(folder))
    batches = sorted((int(name.rpartition("_")[2]) for name in names if name.startswith("after_batch_")), reverse=True)
    for batch in batches:
        if before is None or batch < before:
            done, _ = _folder(spark, f"{_version(path, batch)}/_SUCCESS")
            if files.exists(done):
                return batch
    return None


def totals_writer(path: str, aggregate: Step, combine: Step) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps running totals under ``path``.

    The totals after a batch are those after the batch before it and
    ``aggregate(batch)``, put together by ``combine``. They are a table of
    their own, so a batch that is repeated after a stop starts from the same
    totals as before and counts once. The two latest tables stay; older ones
    are deleted if this writer made them. ``path`` belongs to one checkpoint.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = aggregate(batch)
        last = latest_batch(spark, path, before=batch_id)
        if last is not None:
            totals = combine(spark.read.schema(totals.schema).parquet(_version(path, last)).unionByName(totals))
        totals.write.mode("overwrite").parquet(_version(path, batch_id))
        written.append(batch_id)
        while len(written) > 2:
            folder, files = _folder(spark, _version(path, written.pop(0)))
            files.delete(folder, True)

    return write


def read_totals(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The totals after the last batch (empty before the first)."""
    last = latest_batch(spark, path)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(_version(path, last))


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store, whose state lives off-heap and spills to disk."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    current = spark.conf.get(key, default)
    if current == default:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
