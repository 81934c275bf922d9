"""Allocation, generation and receipt jobs over a folder of raw tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockline.operators import allocation, generate, receipts
from stockline.operators.checks import assert_valid, validate_dataset
from stockline.sources.tables import conform, read_dataset, read_table
from stockline.spec import ORDER_LINES


def typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exactly the declared columns, order and types."""
    return conform(read_table(spark, data_dir, "order_lines"), ORDER_LINES)


def parse_utc_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receipt's text receive time, the UTC instant it denotes and whether it is valid."""
    return receipts.parse_received(read_table(spark, data_dir, "receipts"))


def dedupe_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receipts feed collapsed to one row per receipt ID."""
    return receipts.dedupe_receipts(read_table(spark, data_dir, "receipts"))


def late_receipts(spark: SparkSession, data_dir: str, threshold: timedelta = timedelta(hours=24)) -> DataFrame:
    """Receipts that reached the feed more than ``threshold`` after they were received."""
    return receipts.late_receipts(read_table(spark, data_dir, "receipts"), threshold)


def line_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the shortage recomputed as requested minus allocated, floored at zero."""
    return allocation.line_shortage(read_table(spark, data_dir, "order_lines"))


def allocated_by_product(spark: SparkSession, data_dir: str, open_only: bool = False) -> DataFrame:
    """Allocated units per product, over all lines or (``open_only``) lines of open orders."""
    return allocation.allocated_by_product(read_dataset(spark, data_dir, ["order_lines", "sales_orders"]), open_only)


def allocated_by_product_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated units per product over lines of open orders only."""
    return allocated_by_product(spark, data_dir, open_only=True)


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stock row per product holding its total allocation, numbered by product rank."""
    return allocation.inventory_snapshot(read_dataset(spark, data_dir, ["products", "order_lines"]))


def replenish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replenished order lines; the updated inventory is the second output of the operator."""
    ds = read_dataset(spark, data_dir, ["order_lines", "inventory"])
    lines, _inventory = allocation.replenish(ds, read_table(spark, data_dir, "receipts"))
    return lines


def replenish_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock rows after the receipts feed is applied: each product's first row gains its received units."""
    ds = read_dataset(spark, data_dir, ["order_lines", "inventory"])
    _lines, inventory = allocation.replenish(ds, read_table(spark, data_dir, "receipts"))
    return inventory


def _sizes(spark: SparkSession, data_dir: str) -> generate.Sizes:
    return generate.sizes_like(read_dataset(spark, data_dir, ["suppliers", "products", "sales_orders"]))


def gen_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in suppliers, as many as the suppliers table has distinct keys."""
    n = generate.distinct_keys(read_table(spark, data_dir, "suppliers"), "supplierId")
    return generate.suppliers(spark, n)


def gen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in products sized like the products table, assigned round-robin to stand-in suppliers."""
    ds = read_dataset(spark, data_dir, ["products", "suppliers"])
    n = generate.distinct_keys(ds["products"], "productId")
    m = generate.distinct_keys(ds["suppliers"], "supplierId")
    return generate.products(spark, n, m)


def gen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in open orders, as many as sales_orders has distinct keys, due at noon on consecutive days."""
    n = generate.distinct_keys(read_table(spark, data_dir, "sales_orders"), "orderId")
    return generate.orders(spark, n)


def gen_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two stand-in lines per stand-in order, products round-robin, ten units each less the deficit."""
    ds = read_dataset(spark, data_dir, ["sales_orders", "products"])
    n = generate.distinct_keys(ds["sales_orders"], "orderId")
    p = generate.distinct_keys(ds["products"], "productId")
    return generate.order_lines(spark, n, p)


def gen_dataset(spark: SparkSession, data_dir: str, scenario: str = "initial") -> DataFrame:
    """Generate a scenario sized like the given tables, validate it, and summarise it."""
    ds = generate.generate(spark, scenario, _sizes(spark, data_dir))
    assert_valid(validate_dataset(ds))
    return generate.dataset_summary(ds)


def gen_dataset_replenished(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replenished stand-in scenario, validated and summarised per table."""
    return gen_dataset(spark, data_dir, "replenished")
