"""Shortage reports over a dataset.

The flagship report joins open, in-window orders to their short lines, then to
products and suppliers by exact IDs. Repeated rows multiply, as in the SQL it
restates; a line whose product or supplier is missing drops out.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.functions.columns import is_open, is_short, shortage
from stockline.functions.window import DEFAULT_WINDOW, Window
from stockline.session import stage

Dataset = Mapping[str, DataFrame]

REPORT_COLUMNS = ["orderId", "orderLineId", "productId", "supplierId", "shortageQty"]


def open_orders(orders: DataFrame, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Open orders due in ``[start, end)``; repeats kept."""
    return orders.where(is_open("status") & window.contains(F.col("dueAt"))).select("orderId", "status", "dueAt")


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with a shortage, whatever their order; shortage recomputed."""
    return lines.where(is_short()).select(
        "orderLineId", "orderId", "productId", shortage().alias("shortageQty")
    )


def product_suppliers(ds: Dataset) -> DataFrame:
    """Products joined to existing suppliers: the dimension of the report."""
    products = ds["products"].where(F.col("productId").isNotNull() & F.col("supplierId").isNotNull())
    suppliers = ds["suppliers"].where(F.col("supplierId").isNotNull()).select("supplierId")
    return products.select("productId", "supplierId").join(suppliers, "supplierId")


def order_line_rows(ds: Dataset, window: Window | None = DEFAULT_WINDOW, short_only: bool = True) -> DataFrame:
    """Open orders (in the window, or with any non-null due date) joined to their lines."""
    orders = ds["sales_orders"].where(is_open("status"))
    orders = orders.where(window.contains(F.col("dueAt")) if window else F.col("dueAt").isNotNull())
    lines = ds["order_lines"]
    if short_only:
        lines = lines.where(is_short())
    return orders.select("orderId", "dueAt").join(
        lines.select("orderLineId", "orderId", "productId", "requestedQty", "allocatedQty"), "orderId"
    )


def shortage_paths(ds: Dataset, window: Window | None = DEFAULT_WINDOW, short_only: bool = True) -> DataFrame:
    """Report rows before projection and sort: one row per matching combination.

    Columns: orderId, orderLineId, productId, supplierId, shortageQty, dueAt,
    requestedQty, allocatedQty.
    """
    rows = order_line_rows(ds, window, short_only)
    dim = product_suppliers(ds)
    return rows.join(dim, "productId").select(
        "orderId",
        "orderLineId",
        "productId",
        "supplierId",
        shortage().alias("shortageQty"),
        "dueAt",
        "requestedQty",
        "allocatedQty",
    )


def shortage_report(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """The flagship report, sorted by order and line in binary text order."""
    return shortage_paths(ds, window).select(*REPORT_COLUMNS).orderBy("orderId", "orderLineId")


#: What can become of a short line; the first that applies counts.
OUTCOMES = ["unknown_order", "not_open", "outside_window", "unknown_product", "unknown_supplier", "reported"]


def short_line_outcomes(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Every short line with why the flagship report leaves it out, or how often it lists it.

    Columns: those of the short lines, ``outcome`` and ``reportRows``. The other
    tables are counted per key before they are joined, so lines never multiply.
    """
    due = is_open("status") & window.contains(F.col("dueAt"))
    orders = ds["sales_orders"].groupBy("orderId").agg(F.count_if(is_open("status")).alias("__open"), F.count_if(due).alias("__due"))
    suppliers = ds["suppliers"].groupBy("supplierId").agg(F.count("*").alias("__rows"))
    products = ds["products"].join(suppliers, "supplierId", "left").groupBy("productId").agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("__supplied"))
    # Written first, so that adaptive execution can split a product with very many lines.
    products = stage(products, "supplied_products")
    missing = [F.col("__open").isNull(), F.col("__open") == 0, F.col("__due") == 0, F.col("__supplied").isNull(), F.col("__supplied") == 0]
    outcome = F.coalesce(*(F.when(why, name) for why, name in zip(missing, OUTCOMES)), F.lit(OUTCOMES[-1]))
    rows = F.when(outcome == OUTCOMES[-1], F.col("__due") * F.col("__supplied")).otherwise(0).cast("bigint")
    lines = short_lines(ds["order_lines"])
    found = lines.join(orders, "orderId", "left").join(products, "productId", "left")
    return found.select(*lines.columns, outcome.alias("outcome"), rows.alias("reportRows"))


def outcome_totals(rows: DataFrame) -> DataFrame:
    """Lines, their shortage and their report rows per outcome; outcomes without lines have zeros."""
    every = rows.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    totals = rows.groupBy("outcome").agg(F.count("*").alias("lines"), F.sum("shortageQty").alias("shortageQty"), F.sum("reportRows").alias("reportRows"))
    return every.join(totals, "outcome", "left").na.fill(0)


SHORTAGE_REPORT_STATEMENT = """
SELECT o.orderId, l.orderLineId, p.productId, s.supplierId,
       l.requestedQty - l.allocatedQty AS shortageQty
FROM sales_orders AS o
JOIN order_lines AS l ON l.orderId = o.orderId
JOIN products AS p ON p.productId = l.productId
JOIN suppliers AS s ON s.supplierId = p.supplierId
WHERE o.status = 'Open'
  AND o.dueAt >= :window_start
  AND o.dueAt < :window_end
  AND l.requestedQty > l.allocatedQty
ORDER BY o.orderId, l.orderLineId
"""


def register_views(ds: Dataset) -> None:
    for name, df in ds.items():
        df.createOrReplaceTempView(name)


def shortage_report_sql(spark: SparkSession, ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """The flagship report as one parameterised SQL statement over views.

    The bounds are bound as typed parameters, never spliced into the text.
    """
    register_views(ds)
    return spark.sql(
        SHORTAGE_REPORT_STATEMENT,
        args={"window_start": window.start, "window_end": window.end},
    )


def supplier_impact(ds: Dataset, supplier_id: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Distinct open, in-window orders short on one supplier's products; exact ID only."""
    return shortage_paths(ds, window).where(F.col("supplierId") == F.lit(supplier_id)).select("orderId").distinct()


def orders_at_risk(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Open orders due in the window with a short line; the window travels with each row."""
    orders = open_orders(ds["sales_orders"], window)
    # Deduplicated first: partial aggregation collapses an order with very
    # many short lines before the shuffle.
    short = ds["order_lines"].where(is_short()).select("orderId").distinct()
    return (
        orders.join(short, "orderId", "left_semi")
        .select("orderId", "dueAt")
        .distinct()
        .withColumn("windowStart", window.start_lit())
        .withColumn("windowEnd", window.end_lit())
    )


def _id_frame(spark: SparkSession, ids: Iterable[str] | DataFrame, name: str = "orderId") -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("string").alias(name))
    schema = T.StructType([T.StructField(name, T.StringType())])
    return spark.createDataFrame([(i,) for i in ids], schema)


def order_has_shortage(ds: Dataset, order_ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """For each distinct given ID: true if a line is short, false if the order
    exists without a short line, null if the ID is not an order."""
    orders = ds["sales_orders"].select("orderId").where(F.col("orderId").isNotNull()).distinct()
    if order_ids is None:
        given = orders
    else:
        # A null ID matches no order, so it gets a row with a null answer.
        given = _id_frame(ds["sales_orders"].sparkSession, order_ids).distinct()
    known = orders.withColumn("__known", F.lit(True))
    short = ds["order_lines"].where(is_short()).select("orderId").distinct().withColumn("__short", F.lit(True))
    return (
        given.join(known, "orderId", "left")
        .join(short, "orderId", "left")
        .select(
            "orderId",
            F.when(F.col("__known").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.coalesce(F.col("__short"), F.lit(False)))
            .alias("hasShortage"),
        )
    )


def order_lookup(ds: Dataset, order_ids: Iterable[str] | DataFrame) -> DataFrame:
    """Status for exact IDs; an unknown ID gives one row with ``found`` false."""
    given = _id_frame(ds["sales_orders"].sparkSession, order_ids)
    orders = ds["sales_orders"].select(
        F.col("orderId").alias("__id"), "status", "dueAt", F.lit(True).alias("__found")
    )
    return given.join(orders, given["orderId"] == orders["__id"], "left").select(
        "orderId", F.coalesce(F.col("__found"), F.lit(False)).alias("found"), "status", "dueAt"
    )


def shortage_by_order(lines: DataFrame) -> DataFrame:
    """Total shortage and number of short line rows per order, any status or date."""
    return (
        lines.where(is_short() & F.col("orderId").isNotNull())
        .groupBy("orderId")
        .agg(F.sum(shortage()).cast("bigint").alias("shortageQty"), F.count(F.lit(1)).alias("shortLines"))
    )


def table_counts(ds: Dataset) -> DataFrame:
    """Row count of each table, repeats and null rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rowCount")).select(F.lit(name).alias("tableName"), "rowCount") for name, df in ds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union
