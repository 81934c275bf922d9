"""Session helpers: shared working folders, staged tables and unique names.

Folders for staged tables, checkpoints and stream state come from the
cluster's ``spark.checkpoint.dir``. Only a local session, where one machine
does everything, may leave it unset; it then works under its warehouse.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and job state.

    Raises ``RuntimeError`` on a cluster without ``spark.checkpoint.dir``:
    executors could not read what others wrote to their own disks.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_stockline_work"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def is_local(master: str) -> bool:
    """Whether a master URL means one process that runs every task itself."""
    return master == "local" or master.startswith("local[")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name under the work root, unique to this run."""
    return f"{work_root(spark)}/{unique_name(prefix)}"


def fresh_namespace(spark: SparkSession, prefix: str = "stockline") -> str:
    """Create a new, empty database located under the work root."""
    name = unique_name(prefix)
    location = f"{work_root(spark)}/namespaces/{name}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def stage(df: DataFrame, prefix: str = "staged") -> DataFrame:
    """Cut lineage by writing ``df`` once as Parquet under the work root and reading it back.

    Unlike an eager checkpoint of an uncached frame, the rows are computed
    once; the copy lives in the shared folder, so it survives lost executors.
    ``unstage`` deletes the copy when nothing reads it any more.
    """
    spark = df.sparkSession
    path = fresh_path(spark, prefix)
    df.write.parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    _staged[copy] = path
    return copy


def unstage(*copies: DataFrame) -> None:
    """Delete the files of tables that ``stage`` returned in this run."""
    for copy in copies:
        path = _staged.pop(copy)
        context = copy.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
