"""Report jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockline.functions.window import DEFAULT_WINDOW, Window
from stockline.operators import analytics, reports
from stockline.session import fresh_path
from stockline.sources.tables import read_dataset, read_table

# The supplier the one-supplier questions ask about by default: the supplier
# of the most ordered product in the shipped tables.
DEFAULT_SUPPLIER = "S00000001"
# The tables the shortage report joins.
REPORT_TABLES = ["sales_orders", "order_lines", "products", "suppliers"]


def shortage_report(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Open orders due in the window with under-allocated lines, with product, supplier and shortage."""
    return reports.shortage_report(read_dataset(spark, data_dir, REPORT_TABLES), window)


def shortage_report_sql(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """The shortage report as a parameterised SQL statement over registered views."""
    return reports.shortage_report_sql(spark, read_dataset(spark, data_dir, REPORT_TABLES), window)


def shortage_report_gaps(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW, lines: str | None = None) -> DataFrame:
    """How many short lines the shortage report lists, and why it leaves out the others.

    The lines are written under ``lines`` (by default a new folder), one
    subfolder per outcome.
    """
    folder = lines or fresh_path(spark, "short_line_outcomes")
    found = reports.short_line_outcomes(read_dataset(spark, data_dir, REPORT_TABLES), window)
    found.write.partitionBy("outcome").parquet(folder)
    return reports.outcome_totals(spark.read.schema(found.schema).parquet(folder))


def open_orders_in_window(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Open orders due in the window, repeats kept."""
    return reports.open_orders(read_table(spark, data_dir, "sales_orders"), window)


def short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with a shortage, whatever their order's status or date."""
    return reports.short_lines(read_table(spark, data_dir, "order_lines"))


def supplier_impact(
    spark: SparkSession, data_dir: str, supplier_id: str = DEFAULT_SUPPLIER, window: Window = DEFAULT_WINDOW
) -> DataFrame:
    """Distinct open, in-window orders short on products of one supplier."""
    return reports.supplier_impact(read_dataset(spark, data_dir, REPORT_TABLES), supplier_id, window)


def orders_at_risk(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Open orders due in the window with a short line, with the window in each row."""
    return reports.orders_at_risk(read_dataset(spark, data_dir, ["sales_orders", "order_lines"]), window)


def order_has_shortage(spark: SparkSession, data_dir: str, order_ids=None) -> DataFrame:
    """By default every order ID of sales_orders is asked about."""
    return reports.order_has_shortage(read_dataset(spark, data_dir, ["sales_orders", "order_lines"]), order_ids)


def order_lookup(spark: SparkSession, data_dir: str, order_ids=None) -> DataFrame:
    """By default every distinct order ID that order lines refer to is looked up,
    so unknown and near-miss references show up as not found."""
    ds = read_dataset(spark, data_dir, ["sales_orders", "order_lines"])
    if order_ids is None:
        order_ids = ds["order_lines"].select("orderId").distinct()
    return reports.order_lookup(ds, order_ids)


def shortage_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total shortage and short line rows per order."""
    return reports.shortage_by_order(read_table(spark, data_dir, "order_lines"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the six tables."""
    from stockline.spec import RAW_TABLES

    return reports.table_counts(read_dataset(spark, data_dir, RAW_TABLES))


def shortage_by_supplier(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Short lines, affected orders and total shortage per supplier in the window."""
    return analytics.shortage_by_supplier(read_dataset(spark, data_dir, REPORT_TABLES), window)


def product_shortage_vs_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, open demand, allocation, shortage and stock, flagging over-committed products."""
    return analytics.product_shortage_vs_stock(read_dataset(spark, data_dir, ["order_lines", "sales_orders", "inventory"]))


def shortage_rollup(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Shortage by supplier and product, with supplier subtotals and a grand total."""
    return analytics.shortage_rollup(read_dataset(spark, data_dir, REPORT_TABLES), window)


def daily_shortage_by_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortage per UTC due day over all open orders, with a running total."""
    return analytics.daily_shortage_by_due_date(read_dataset(spark, data_dir, REPORT_TABLES))


def top_short_products(spark: SparkSession, data_dir: str, k: int = 10, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """The ``k`` products with the largest shortage in the window."""
    return analytics.top_short_products(read_dataset(spark, data_dir, REPORT_TABLES), k, window)


def top_suppliers_by_shortage(spark: SparkSession, data_dir: str, k: int = 10, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """The ``k`` suppliers with the most distinct short orders in the window."""
    return analytics.top_suppliers_by_shortage(read_dataset(spark, data_dir, REPORT_TABLES), k, window)


def fill_rate_by_supplier(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Share of requested units allocated per supplier over open, in-window lines."""
    return analytics.fill_rate_by_supplier(read_dataset(spark, data_dir, REPORT_TABLES), window)


def order_allocation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order classified as full, partial, unallocated or without lines."""
    return analytics.order_allocation_state(read_dataset(spark, data_dir, ["sales_orders", "order_lines"]))


def weekly_orders_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders at risk for each seven-day window over the order span."""
    return analytics.weekly_orders_at_risk(read_dataset(spark, data_dir, ["sales_orders", "order_lines"]))


def approx_distinct_short_orders(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Estimated distinct short orders per supplier, exact for small counts."""
    return analytics.approx_distinct_short_orders(read_dataset(spark, data_dir, REPORT_TABLES), window)


def approx_shortage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line shortage."""
    return analytics.approx_shortage_quantiles(read_table(spark, data_dir, "order_lines"))


def stock_asof_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each short line of an open order, the product's latest stock count at or before due."""
    return analytics.stock_asof_due(read_dataset(spark, data_dir, ["sales_orders", "order_lines", "inventory"]))


def shortage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders clustered by the short products they compete for."""
    from stockline.operators.components import shortage_components as components

    return components(read_dataset(spark, data_dir, ["sales_orders", "order_lines"]))




def receipt_lag_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed delay of each supplier's receipts."""
    ds = read_dataset(spark, data_dir, ["order_lines", "products", "suppliers"])
    return analytics.receipt_lag_by_supplier(ds, read_table(spark, data_dir, "receipts"))


def restock_too_late(spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Short lines in the window that their supplier's lead time cannot restock before due."""
    return analytics.restock_too_late(read_dataset(spark, data_dir, REPORT_TABLES), window)
