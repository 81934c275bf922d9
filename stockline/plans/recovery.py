"""Jobs that keep published tables and the graph stored from them in step.

The stored graph is a copy: it follows the tables only when it is rebuilt, and
it must not be rebuilt from tables of which only some are new.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.window import DEFAULT_WINDOW, Window
from stockline.operators.generate import Sizes
from stockline.operators.graph import shortage_match
from stockline.operators.reports import shortage_report
from stockline.plans.publishing import DEFAULT_OWNER, expect_report, generated_sizes, seed, store_graph
from stockline.session import fresh_namespace, stage
from stockline.sources import catalog
from stockline.sources.catalog import CONFIRMATION, PublishRefused
from stockline.sources.tables import read_dataset
from stockline.spec import DATASET_TABLES, LABELS


class BrokenOff(RuntimeError):
    """A publish was ended on purpose between two tables."""


def vertex_tables() -> dict[str, str]:
    """The stored vertex table of each dataset table."""
    return {spec.name: f"vertex_{label.lower()}" for label, spec in LABELS.items()}


def stored_vertices(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The vertices of a stored graph by dataset table; each row carries its own edges."""
    return {name: spark.table(f"{namespace}.{stored}") for name, stored in vertex_tables().items()}


def rebuild_graph(spark: SparkSession, namespace: str, owner: str, confirmation: str, mode: str = "replace") -> DataFrame:
    """Store the graph of a namespace's published tables in the same namespace.

    Refused while a publish of those tables is unfinished: the graph would mix
    old and new tables.
    """
    if pending := catalog.unfinished(spark, namespace) & set(DATASET_TABLES):
        raise PublishRefused(f"tables of {namespace} await the end of a publish: {sorted(pending)}")
    return store_graph(catalog.open_dataset(spark, namespace, views=False), namespace, owner, confirmation, mode)


def _total(report: DataFrame) -> int:
    return report.agg(F.coalesce(F.sum("shortageQty"), F.lit(0)).cast("bigint")).first()[0]


def run_scenarios(spark: SparkSession, sizes: Sizes, namespace: str, owner: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Publish the initial, the replenished and again the initial scenario, rebuilding the graph after each.

    Per stage: the total shortage in ``window`` by the published tables, by the
    stored graph before its rebuild (null where there is none yet) and after.
    Fails if a report differs from the rows that its scenario must give.
    """
    rows = []
    for number, scenario in enumerate(("initial", "replenished", "initial"), 1):
        mode = "create" if number == 1 else "replace"
        seed(spark, scenario, sizes, namespace, owner, mode, CONFIRMATION)
        report = shortage_report(catalog.open_dataset(spark, namespace, views=False), window)
        expect_report(report, scenario, sizes, window)
        in_graph = lambda: _total(shortage_match(stored_vertices(spark, namespace), window))
        before = in_graph() if number > 1 else None
        rebuild_graph(spark, namespace, owner, CONFIRMATION, mode)
        rows.append((number, scenario, _total(report), before, in_graph()))
    return spark.createDataFrame(rows, "stage bigint, scenario string, tableQty bigint, graphBeforeQty bigint, graphAfterQty bigint")


def scenario_cycle(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Take scenarios sized like the tables through a whole cycle and show when the stored graph follows."""
    return run_scenarios(spark, generated_sizes(spark, data_dir), fresh_namespace(spark), owner)


def _counts(spark: SparkSession, namespace: str, names) -> dict[str, int]:
    return {r.tableName: r.rowCount for r in catalog.manifest(spark, namespace, names).collect()}


def resume_publish(spark: SparkSession, ds: Mapping[str, DataFrame], namespace: str, owner: str, last: str = "inventory") -> DataFrame:
    """Break off the publish that removes surplus equal rows after the table ``last``, then complete it.

    The tables are first published with all their rows and the graph is built
    from them. Returns the rows of each table and its vertices in the stored
    graph, at the break and at the end. Fails if the graph could be rebuilt
    from the half-published tables.
    """
    catalog.publish(ds, namespace, owner, "create", CONFIRMATION)
    rebuild_graph(spark, namespace, owner, CONFIRMATION, "create")
    distinct = {name: stage(df.distinct(), name) for name, df in ds.items()}

    def break_off(name: str) -> None:
        if name == last:
            raise BrokenOff(name)

    def sizes() -> list[dict[str, int]]:
        return [_counts(spark, namespace, DATASET_TABLES), _counts(spark, namespace, vertex_tables().values())]

    try:
        catalog.publish(distinct, namespace, owner, "replace", CONFIRMATION, published=break_off)
    except BrokenOff:
        at_break = sizes()
    try:
        rebuild_graph(spark, namespace, owner, CONFIRMATION)
    except PublishRefused:
        pass
    else:
        raise AssertionError("the graph was rebuilt from tables of an unfinished publish")
    catalog.publish(distinct, namespace, owner, "replace", CONFIRMATION)
    rebuild_graph(spark, namespace, owner, CONFIRMATION)
    (rows_break, vertices_break), (rows_end, vertices_end) = at_break, sizes()
    stored = vertex_tables()
    rows = [(n, rows_break[n], rows_end[n], vertices_break[stored[n]], vertices_end[stored[n]]) for n in DATASET_TABLES]
    return spark.createDataFrame(rows, "tableName string, rowsAtBreak bigint, rowsAtEnd bigint, verticesAtBreak bigint, verticesAtEnd bigint")


def resume_broken_publish(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Recover from a publish of the tables without surplus rows that broke off after the third table."""
    return resume_publish(spark, read_dataset(spark, data_dir), fresh_namespace(spark), owner)
