"""Small datasets built in the tests: the demo scenarios and edits of them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.operators.generate import Sizes, generate

UTC = timezone.utc


def demo(spark, scenario="initial") -> dict[str, DataFrame]:
    """The demo dataset: 3 suppliers, 12 products, 8 orders, 16 lines."""
    return {k: v.cache() for k, v in generate(spark, scenario, Sizes()).items()}


def edit(ds, table, where, **values) -> dict[str, DataFrame]:
    """A copy of ``ds`` with ``values`` set on the rows of ``table`` matching ``where``."""
    df = ds[table]
    for column, value in values.items():
        df = df.withColumn(column, F.when(where, F.lit(value).cast(df.schema[column].dataType)).otherwise(F.col(column)))
    return dict(ds, **{table: df})


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)
