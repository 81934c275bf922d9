"""Publishing jobs: seed, replenish, reset, verify and store the graph.

Each job that takes only ``(spark, data_dir)`` publishes into a new, empty
namespace of its own under the session's work folder, so reruns never meet
each other's tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions.window import DEFAULT_WINDOW, Window
from stockline.operators import allocation, generate
from stockline.operators.checks import ValidationError, assert_valid, validate_dataset, violation_summary
from stockline.operators.graph import PropertyGraph
from stockline.operators.reconcile import multiset_diff, ordered_diff
from stockline.operators.reports import REPORT_COLUMNS, shortage_report
from stockline.session import fresh_namespace, fresh_path, stage
from stockline.sources import catalog
from stockline.sources.catalog import CONFIRMATION
from stockline.sources.ingest import ingest_raw, typed_receipts
from stockline.sources.tables import read_dataset, read_table
from stockline.spec import DATASET_TABLES, LABELS, RELATIONSHIPS, TableSpec

DEFAULT_OWNER = "stockline"


def publish_create(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Create an owner-tagged order_lines table in a new namespace and load it."""
    ns = fresh_namespace(spark)
    lines = read_table(spark, data_dir, "order_lines")
    return catalog.publish_table(lines, f"{ns}.order_lines", owner, "create")


def publish_replace(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Replace an owned order_lines table, first created with stand-in lines, by the real ones."""
    ns = fresh_namespace(spark)
    target = f"{ns}.order_lines"
    standin = generate.order_lines(spark, 4, 3)
    catalog.publish_table(standin, target, owner, "create")
    lines = read_table(spark, data_dir, "order_lines")
    return catalog.publish_table(lines, target, owner, "replace")


def publish_dataset(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER, mode: str = "create") -> DataFrame:
    """Publish the five typed tables to a new namespace and return the read-back row counts."""
    ns = fresh_namespace(spark)
    return catalog.publish(read_dataset(spark, data_dir), ns, owner, mode, CONFIRMATION)


def table_scan_views(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Publish the tables, open the namespace as views and count a full scan of each."""
    ns = fresh_namespace(spark)
    catalog.publish(read_dataset(spark, data_dir), ns, owner, "create", CONFIRMATION)
    catalog.open_dataset(spark, ns)
    return catalog.view_counts(spark)


def readback_diff(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Multiset difference between a published copy of order_lines and the lines themselves."""
    ns = fresh_namespace(spark)
    lines = read_table(spark, data_dir, "order_lines")
    written = catalog.publish_table(lines, f"{ns}.order_lines", owner, "create")
    return multiset_diff(written, lines)


def publish_validated(ds: Mapping[str, DataFrame], namespace: str, owner: str, mode: str, confirmation: str, **kw) -> DataFrame:
    """Publish only a dataset that passes every data rule; otherwise refuse before writing.

    The rows are computed once, into the work folder: the rules and the
    publisher read them many times.
    """
    catalog.check_request(mode, list(ds), namespace, confirmation, owner)
    ds = {name: stage(df, name) for name, df in ds.items()}
    assert_valid(validate_dataset(ds))
    return catalog.publish(ds, namespace, owner, mode, confirmation, **kw)


def gate_open(summary: DataFrame) -> bool:
    """A quality-gate summary lets publishing proceed only when it is empty."""
    return summary.isEmpty()


def generated_sizes(spark: SparkSession, data_dir: str) -> generate.Sizes:
    """Sizes of generated scenarios that are like those of the tables."""
    return generate.sizes_like(read_dataset(spark, data_dir, ["suppliers", "products", "sales_orders"]))


def seed(spark: SparkSession, scenario: str, sizes: generate.Sizes, namespace: str, owner: str, mode: str, confirmation: str) -> DataFrame:
    """Generate a scenario, validate it and publish it."""
    ds = generate.generate(spark, scenario, sizes)
    return publish_validated(ds, namespace, owner, mode, confirmation)


def seed_and_publish(spark: SparkSession, data_dir: str, scenario: str = "initial", owner: str = DEFAULT_OWNER) -> DataFrame:
    """Generate a scenario sized like the tables, validate it and publish it in create mode."""
    ns = fresh_namespace(spark)
    return seed(spark, scenario, generated_sizes(spark, data_dir), ns, owner, "create", CONFIRMATION)


def scenario_reset(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Publish the replenished scenario, then reset the namespace to the initial one."""
    sizes = generated_sizes(spark, data_dir)
    ns = fresh_namespace(spark)
    seed(spark, "replenished", sizes, ns, owner, "create", CONFIRMATION)
    return reset(spark, sizes, ns, owner, CONFIRMATION)


def reset(spark: SparkSession, sizes: generate.Sizes, namespace: str, owner: str, confirmation: str) -> DataFrame:
    """Overwrite the published tables with a freshly generated initial scenario."""
    return seed(spark, "initial", sizes, namespace, owner, "replace", confirmation)


def replenish_published(
    spark: SparkSession, namespace: str, receipts: DataFrame, owner: str, confirmation: str, gate: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Apply receipts to the published lines and stock, validate, and republish in replace mode.

    The replenished tables are staged as tables in the work folder before they
    overwrite their own source. The violation report of the result is
    returned with the changed lines; with ``gate`` a non-empty report refuses
    the publish instead.
    """
    catalog.check_request("replace", DATASET_TABLES, namespace, confirmation, owner)
    ds = catalog.open_dataset(spark, namespace, views=False)
    lines = stage(allocation.with_received(ds["order_lines"], receipts), "order_lines")
    staged = dict(ds)
    staged["order_lines"] = allocation.replenished_lines(lines)
    staged["inventory"] = stage(allocation.replenished_stock(ds["inventory"], lines), "inventory")
    report = stage(validate_dataset(staged), "violations")
    if gate and not report.isEmpty():
        raise ValidationError("replenished dataset violates data rules; not published")
    unchanged = {n: stage(staged[n], n) for n in ("suppliers", "products", "sales_orders")}
    staged.update(unchanged)
    catalog.publish(staged, namespace, owner, "replace", confirmation)
    return allocation.received_lines(lines), report


def replenish_and_publish(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Publish the typed tables, then apply the typed, non-quarantined receipts and republish."""
    ns = fresh_namespace(spark)
    raw = read_dataset(spark, data_dir)
    catalog.publish(raw, ns, owner, "create", CONFIRMATION)
    kept, _quarantine = ingest_raw_receipts(spark, data_dir)
    changed, _report = replenish_published(spark, ns, kept, owner, CONFIRMATION)
    return changed


def ingest_raw_receipts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed receipts with a parsable receive time, and the quarantined rest."""
    return typed_receipts(read_table(spark, data_dir, "receipts"))


def expect_report(report: DataFrame, scenario: str, sizes: generate.Sizes, window: Window) -> DataFrame:
    """Compare a report in order with the rows that a scenario must give; fails when any position is unmatched."""
    expected = generate.expected_report(report.sparkSession, scenario, sizes, window)
    diff = stage(ordered_diff(report, expected, ["orderId", "orderLineId"]), "acceptance")
    if not diff.where(~F.col("equal")).isEmpty():
        raise AssertionError("shortage report differs from the expected rows")
    return diff


def shortage_acceptance_run(
    spark: SparkSession, data_dir: str, scenario: str = "initial", owner: str = DEFAULT_OWNER, window: Window = DEFAULT_WINDOW
) -> DataFrame:
    """Seed a scenario, run the report on the published tables and compare it in order with the expected rows.

    Fails when any position is unmatched; otherwise returns the comparison.
    """
    sizes = generated_sizes(spark, data_dir)
    ns = fresh_namespace(spark)
    seed(spark, scenario, sizes, ns, owner, "create", CONFIRMATION)
    diff = expect_report(shortage_report(catalog.open_dataset(spark, ns, views=False), window), scenario, sizes, window)
    return diff.select(
        F.col("position").cast("bigint"),
        *[F.col(f"actual_{c}").alias(c) for c in REPORT_COLUMNS],
        F.col("equal").alias("matched"),
    )


def acceptance_diff(spark: SparkSession, data_dir: str, scenario: str = "initial", window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Position-by-position comparison of the report over a generated scenario with its expected rows."""
    sizes = generated_sizes(spark, data_dir)
    ds = generate.generate(spark, scenario, sizes)
    expected = generate.expected_report(spark, scenario, sizes, window)
    diff = ordered_diff(shortage_report(ds, window), expected, ["orderId", "orderLineId"])
    return diff.select(
        F.col("position").cast("bigint"),
        F.col("actual_orderLineId").alias("actualOrderLineId"),
        F.col("expected_orderLineId").alias("expectedOrderLineId"),
        "equal",
    )


def scenario_diff(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Shortages a replenishment from the receipts feed resolved, left or created."""
    from stockline.operators.reconcile import scenario_diff as diff

    ds = read_dataset(spark, data_dir)
    lines, inventory = allocation.replenish(ds, read_table(spark, data_dir, "receipts"))
    after = dict(ds, order_lines=lines, inventory=inventory)
    return diff(shortage_report(ds, window), shortage_report(after, window))


# Graph storage ---------------------------------------------------------------

EDGE_SPEC_COLUMNS = (("src", "string"), ("dst", "string"))


def graph_table_specs() -> dict[str, TableSpec]:
    """Stored graph tables: one per vertex label and one per edge type."""
    specs = {}
    for label, spec in LABELS.items():
        specs[f"vertex_{label.lower()}"] = TableSpec(f"vertex_{label.lower()}", spec.key, spec.columns, label)
    for name in RELATIONSHIPS:
        specs[f"edge_{name}"] = TableSpec(f"edge_{name}", "src", EDGE_SPEC_COLUMNS)
    return specs


def graph_tables(ds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The vertex table of every label and the edge table of every type, by stored name."""
    g = PropertyGraph(ds)
    tables = {f"vertex_{label.lower()}": g.vertices(label) for label in LABELS}
    tables.update({f"edge_{name}": g.edges(name) for name in RELATIONSHIPS})
    return tables


def store_graph(ds: Mapping[str, DataFrame], namespace: str, owner: str, confirmation: str, mode: str) -> DataFrame:
    """Write every vertex and edge table of the bound graph through the guarded publisher.

    Returns (kind, name, count) as stored.
    """
    specs = graph_table_specs()
    tables = graph_tables(ds)
    catalog.publish(tables, namespace, owner, mode, confirmation, specs=specs, expected=tuple(specs))
    spark = next(iter(ds.values())).sparkSession
    parts = []
    for label in LABELS:
        parts.append(spark.table(f"{namespace}.vertex_{label.lower()}").agg(F.count(F.lit(1)).alias("count")).select(F.lit("vertex").alias("kind"), F.lit(label).alias("name"), "count"))
    for name in RELATIONSHIPS:
        parts.append(spark.table(f"{namespace}.edge_{name}").agg(F.count(F.lit(1)).alias("count")).select(F.lit("edge").alias("kind"), F.lit(name).alias("name"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graph_materialize(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Bind the tables as a graph and store its vertex and edge tables in a new namespace."""
    ns = fresh_namespace(spark)
    return store_graph(read_dataset(spark, data_dir), ns, owner, CONFIRMATION, "create")


def refresh_graph(ds: Mapping[str, DataFrame], namespace: str, owner: str, confirmation: str) -> DataFrame:
    """Rebuild the stored graph in full from the current tables (replace mode)."""
    return store_graph(ds, namespace, owner, confirmation, "replace")


def graph_refresh(spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Store the graph of a stand-in scenario, then refresh it from the real tables."""
    ns = fresh_namespace(spark)
    standin = generate.generate(spark, "initial", generate.Sizes())
    store_graph(standin, ns, owner, CONFIRMATION, "create")
    return refresh_graph(read_dataset(spark, data_dir), ns, owner, CONFIRMATION)


def ingest_raw_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type all six raw tables into a new folder, quarantining receipts that cannot be typed."""
    return ingest_raw(spark, data_dir, fresh_path(spark, "ingest"))


def quality_summary(ds: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per rule and table of a dataset."""
    return violation_summary(validate_dataset(ds))




# Acceptance questions -----------------------------------------------------------

ANSWER_SCHEMA = "caseId string, status string, itemKind string, itemId string, orderId string, quantity bigint, note string"


def _case_note(spark: SparkSession, case_id: str, status: str, note: str) -> DataFrame:
    return spark.createDataFrame([(case_id, status, None, None, None, None, note)], ANSWER_SCHEMA)


def answer_acceptance_cases(
    ds: Mapping[str, DataFrame],
    supplier_id: str,
    order_id: str,
    missing_order_id: str,
    window: Window = DEFAULT_WINDOW,
) -> DataFrame:
    """Answer the acceptance questions as rows: one per answering item, or one note per case.

    ``status`` is ``answered``, ``not_found`` (an unknown ID, never replaced by
    a similar one), ``window_stated`` (a relative period answered with the
    explicit default window), ``cannot_determine`` (the data has no such
    facts) or ``outside_data`` (a question for the platform, not the tables).
    """
    from stockline.operators import reports

    spark = next(iter(ds.values())).sparkSession
    bounds = f"window {window.start.isoformat()} to {window.end.isoformat()} (end excluded), UTC"
    shortages = reports.shortage_report(ds, window).select(
        F.lit("shortages").alias("caseId"), F.lit("answered").alias("status"), F.lit("orderLine").alias("itemKind"),
        F.col("orderLineId").alias("itemId"), "orderId", F.col("shortageQty").alias("quantity"),
        F.concat_ws(" ", F.lit("supplier"), F.col("supplierId"), F.lit("product"), F.col("productId")).alias("note"),
    )
    impact = reports.supplier_impact(ds, supplier_id, window).select(
        F.lit("supplier").alias("caseId"), F.lit("answered").alias("status"), F.lit("order").alias("itemKind"),
        F.col("orderId").alias("itemId"), "orderId", F.lit(None).cast("bigint").alias("quantity"),
        F.lit(f"short on products of {supplier_id}; {bounds}").alias("note"),
    )

    def has_shortage(case_id: str, oid: str) -> DataFrame:
        flag = reports.order_has_shortage(ds, [oid])
        return flag.select(
            F.lit(case_id).alias("caseId"),
            F.when(F.col("hasShortage").isNull(), "not_found").otherwise("answered").alias("status"),
            F.lit("order").alias("itemKind"),
            F.col("orderId").alias("itemId"),
            F.col("orderId"),
            F.col("hasShortage").cast("bigint").alias("quantity"),
            F.when(F.col("hasShortage").isNull(), "order not found; no other ID is substituted")
            .when(F.col("hasShortage"), "has an under-allocated line")
            .otherwise("no under-allocated line").alias("note"),
        )

    lookup = reports.order_lookup(ds, [missing_order_id]).select(
        F.lit("missing").alias("caseId"),
        F.when(F.col("found"), "answered").otherwise("not_found").alias("status"),
        F.lit("order").alias("itemKind"), F.col("orderId").alias("itemId"), "orderId",
        F.lit(None).cast("bigint").alias("quantity"),
        F.when(F.col("found"), F.concat(F.lit("status "), F.col("status"))).otherwise("order not found; no other ID is substituted").alias("note"),
    )
    at_risk = reports.orders_at_risk(ds, window).select(
        F.lit("ambiguous").alias("caseId"), F.lit("window_stated").alias("status"), F.lit("order").alias("itemKind"),
        F.col("orderId").alias("itemId"), "orderId", F.lit(None).cast("bigint").alias("quantity"),
        F.lit(f"'this week' read as the stated {bounds}; at risk means an open order with an under-allocated line").alias("note"),
    )
    cause = _case_note(spark, "unknown-cause", "cannot_determine", "the tables hold no delivery events or causes; an allocation shortage is no evidence of late delivery")
    access = _case_note(spark, "access", "outside_data", "access is decided by the platform for a real identity, not by these tables")
    parts = [shortages, impact, has_shortage("allocated", order_id), lookup, at_risk, cause, access]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def acceptance_case_answers(
    spark: SparkSession,
    data_dir: str,
    owner: str = DEFAULT_OWNER,
    supplier_id: str = "S00000001",
    order_id: str = "O00000000004",
    missing_order_id: str = "O999",
) -> DataFrame:
    """Publish the tables, then answer the acceptance questions from the published copy."""
    ns = fresh_namespace(spark)
    catalog.publish(read_dataset(spark, data_dir), ns, owner, "create", CONFIRMATION)
    return answer_acceptance_cases(catalog.open_dataset(spark, ns, views=False), supplier_id, order_id, missing_order_id)
