"""A drill of the publishing guards on live tables.

Before relying on the guards, an operator can watch them refuse: the drill
publishes the tables, attempts one faulty publish after another, and counts
what the tables hold afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.session import fresh_namespace, fresh_path
from stockline.sources import catalog
from stockline.sources.tables import read_dataset
from stockline.spec import DATASET_TABLES, TABLES

DEFAULT_OWNER = "stockline"
PHRASE = "WRITE_DEMO_TABLES"
#: The table that takes the faults of a single target; the last one, so that all others pass their guards first.
TARGET = DATASET_TABLES[-1]


def _declare(spark: SparkSession, target: str, columns: str, owner: str, location: str = "") -> None:
    place = f"LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet {place} TBLPROPERTIES ('{catalog.OWNER_PROPERTY}' = '{owner}')")


@contextmanager
def _fault(spark: SparkSession, name: str, namespace: str, rows: DataFrame, owner: str) -> Iterator[None]:
    """Give one published table the fault ``name`` while the attempt is made, with all its rows in place."""
    target, spec = f"{namespace}.{TARGET}", TABLES[TARGET]
    if name == "foreign_owner":
        spark.sql(f"ALTER TABLE {target} UNSET TBLPROPERTIES ('{catalog.OWNER_PROPERTY}')")
        yield
        spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{catalog.OWNER_PROPERTY}' = '{owner}')")
    elif name in ("external_table", "other_schema"):
        spark.sql(f"DROP TABLE {target}")
        if name == "external_table":
            _declare(spark, target, spec.ddl, owner, fresh_path(spark, "external"))
        else:
            _declare(spark, target, spec.ddl.replace("shortageQty bigint", "shortageQty string"), owner)
        rows.write.insertInto(target)
        yield
        spark.sql(f"DROP TABLE {target}")
        catalog.publish_table(rows, target, owner, "create", verify="checksum")
    else:
        yield


def attempt_publishes(spark: SparkSession, ds: Mapping[str, DataFrame], namespace: str, owner: str, phrase: str = PHRASE) -> DataFrame:
    """Publish ``ds`` to ``namespace``, then offer its distinct rows once per fault and at last without one.

    Returns attempt, refused and rowCount, the rows of all published tables after the attempt.
    """
    catalog.publish(ds, namespace, owner, "create", phrase, verify="checksum", required=phrase)
    offered = {name: rows.distinct() for name, rows in ds.items()}
    sound = {"ds": offered, "namespace": namespace, "mode": "replace", "confirmation": phrase}
    attempts = {
        "no_confirmation": {"confirmation": ""},
        "wrong_confirmation": {"confirmation": phrase.lower()},
        "unknown_mode": {"mode": "append"},
        "unsafe_namespace": {"namespace": f"{namespace} copy"},
        "missing_table": {"ds": {name: rows for name, rows in offered.items() if name != TARGET}},
        "create_over_existing": {"mode": "create"},
        "foreign_owner": {},
        "external_table": {},
        "other_schema": {},
        "none": {},
    }
    results = []
    for name, changed in attempts.items():
        with _fault(spark, name, namespace, ds[TARGET], owner):
            try:
                catalog.publish(**{**sound, **changed}, owner=owner, required=phrase)
                refused = False
            except catalog.PublishRefused:
                refused = True
            count = catalog.manifest(spark, namespace, DATASET_TABLES).agg(F.sum("rowCount")).first()[0]
        results.append((name, refused, count))
    return spark.createDataFrame(results, "attempt string, refused boolean, rowCount bigint")


def publish_refusals(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Show on the typed tables that only a confirmed publish that passes every guard changes anything."""
    return attempt_publishes(spark, read_dataset(spark, data_dir), fresh_namespace(spark), owner)
