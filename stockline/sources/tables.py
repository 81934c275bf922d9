"""Typed access to the raw tables.

Schemas are declared, never inferred: a table is read, its columns are
checked against the declaration by name and type, and it is projected into
the declared order. Lossy casts fail the job instead of silently changing a
value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.spec import DATASET_TABLES, TABLES, TableSpec

Dataset = Mapping[str, DataFrame]


class SchemaMismatch(ValueError):
    """A table's columns differ from its declaration."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly one table's file or folder, usable as a file-stream source."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _lossless_cast(c: Column, name: str, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    # Timestamps without a zone are taken as UTC wall-clock values, whatever
    # the session time zone: the wall clock is written out and read back with 'Z'.
    if isinstance(target, T.TimestampType) and isinstance(source, T.TimestampNTZType):
        wall = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return F.to_timestamp(F.concat(wall, F.lit("Z")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")
    cast = c.try_cast(target)
    if isinstance(target, (T.LongType, T.IntegerType)) and isinstance(
        source, (T.FloatType, T.DoubleType, T.DecimalType)
    ):
        lossy = c.isNotNull() & (cast.isNull() | (cast.cast(source) != c))
    elif isinstance(target, T.StringType):
        lossy = F.lit(False)
    else:
        lossy = c.isNotNull() & (cast.isNull() | (cast.cast(source) != c))
    message = F.concat(F.lit(f"value of {name} changes when cast to {target.simpleString()}: "), c.cast("string"))
    return F.when(lossy, F.raise_error(message)).otherwise(cast).cast(target)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give rows the declared column names, order and types.

    A missing, extra or renamed column fails at once; a value that a cast
    would change fails the job when it is reached. Same-typed columns pass
    through untouched, so for correctly typed input this is a projection.
    """
    given = {f.name: f.dataType for f in df.schema.fields}
    declared = spec.schema
    missing = [f.name for f in declared.fields if f.name not in given]
    extra = [n for n in given if n not in spec.column_names]
    if missing or extra:
        raise SchemaMismatch(f"{spec.name}: missing columns {missing}, unexpected columns {extra}")
    return df.select(
        *[_lossless_cast(F.col(f.name), f.name, given[f.name], f.dataType).alias(f.name) for f in declared.fields]
    )


def check_schema(df: DataFrame, spec: TableSpec) -> None:
    """Fail unless the columns have the declared names and types (order free)."""
    given = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in spec.schema.fields:
        if f.name not in given:
            problems.append(f"missing {f.name}")
        elif given[f.name] != f.dataType and not (
            isinstance(f.dataType, T.TimestampType) and isinstance(given[f.name], T.TimestampNTZType)
        ):
            problems.append(f"{f.name} is {given[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    extra = [n for n in given if n not in spec.column_names]
    if extra:
        problems.append(f"unexpected {extra}")
    if problems:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    spec = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    check_schema(df, spec)
    return conform(df, spec)


def read_dataset(spark: SparkSession, data_dir: str, names: Iterable[str] = DATASET_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
