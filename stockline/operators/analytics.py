"""Aggregate views of shortages: by supplier, product, day, week, rank and state.

All of them start from the flagship report's rows (or its joins without the
shortage filter) and aggregate with partial, map-side combining, so a hot
product or supplier costs one partial row per task rather than a hot task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window as W
from pyspark.sql import functions as F

from stockline.functions.columns import floored_shortage, is_open, is_short, utc_date
from stockline.functions.window import DEFAULT_WINDOW, Window, utc
from stockline.operators.reports import order_line_rows, shortage_paths

Dataset = Mapping[str, DataFrame]

# Span over which orders fall due, used for the weekly windows.
ORDER_SPAN_START = utc("2026-06-01T00:00:00Z")
ORDER_SPAN_END = utc("2027-01-01T00:00:00Z")


def _supplier_attributes(suppliers: DataFrame) -> DataFrame:
    """One name and lead time per supplier key, taken from one of its rows.

    The chosen row is the one with the smallest lead time (nulls last), then
    the smallest name (nulls last), so reruns pick the same row.
    """
    key = F.struct(
        F.col("leadTimeDays").isNull(),
        F.coalesce(F.col("leadTimeDays"), F.lit(0)),
        F.col("supplierName").isNull(),
        F.coalesce(F.col("supplierName"), F.lit("")),
    )
    return (
        suppliers.where(F.col("supplierId").isNotNull())
        .groupBy("supplierId")
        .agg(F.min_by(F.struct("supplierName", "leadTimeDays"), key).alias("__row"))
        .select("supplierId", "__row.supplierName", "__row.leadTimeDays")
    )


def shortage_by_supplier(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    base = shortage_paths(ds, window)
    agg = base.groupBy("supplierId").agg(
        F.count(F.lit(1)).alias("shortLines"),
        F.countDistinct("orderId").alias("orders"),
        F.sum("shortageQty").cast("bigint").alias("shortageQty"),
    )
    return agg.join(_supplier_attributes(ds["suppliers"]), "supplierId", "left").select(
        "supplierId", "supplierName", "leadTimeDays", "shortLines", "orders", "shortageQty"
    )


def open_order_ids(orders: DataFrame) -> DataFrame:
    """Distinct IDs of orders whose status is exactly open (a set, for membership)."""
    return orders.where(is_open("status")).select("orderId").distinct()


def stock_by_product(inventory: DataFrame) -> DataFrame:
    """Sum of non-null on-hand quantities over all of a product's stock rows."""
    return (
        inventory.where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(F.coalesce(F.sum("onHandQty"), F.lit(0)).cast("bigint").alias("onHand"))
    )


def product_shortage_vs_stock(ds: Dataset) -> DataFrame:
    lines = ds["order_lines"].join(open_order_ids(ds["sales_orders"]), "orderId", "left_semi")
    demand = (
        lines.where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(
            F.sum("requestedQty").cast("bigint").alias("requested"),
            F.sum("allocatedQty").cast("bigint").alias("allocated"),
            F.sum(floored_shortage()).cast("bigint").alias("shortage"),
        )
    )
    return (
        demand.join(stock_by_product(ds["inventory"]), "productId", "left")
        .withColumn("onHand", F.coalesce("onHand", F.lit(0).cast("bigint")))
        .withColumn("overCommitted", F.col("allocated") > F.col("onHand"))
        .select("productId", "requested", "allocated", "shortage", "onHand", "overCommitted")
    )


def shortage_rollup(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    base = shortage_paths(ds, window)
    level = F.grouping_id("supplierId", "productId")
    return (
        base.rollup("supplierId", "productId")
        .agg(
            level.alias("__g"),
            F.count(F.lit(1)).alias("shortLines"),
            F.sum("shortageQty").cast("bigint").alias("shortageQty"),
        )
        .select(
            F.when(F.col("__g") == 0, "product").when(F.col("__g") == 1, "supplier").otherwise("total").alias("level"),
            "supplierId",
            "productId",
            "shortLines",
            "shortageQty",
        )
    )


def daily_shortage_by_due_date(ds: Dataset) -> DataFrame:
    """Shortage per UTC due day over all open orders, with a running total.

    The running total runs over the per-day aggregate, whose size is the
    number of calendar days with shortages, not the number of lines.
    """
    base = shortage_paths(ds, window=None)
    daily = base.groupBy(utc_date("dueAt").alias("dueDate")).agg(
        F.count(F.lit(1)).alias("shortLines"),
        F.countDistinct("orderId").alias("orders"),
        F.sum("shortageQty").cast("bigint").alias("shortageQty"),
    )
    running = W.orderBy("dueDate").rowsBetween(W.unboundedPreceding, W.currentRow)
    return daily.withColumn("cumulativeQty", F.sum("shortageQty").over(running).cast("bigint"))


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order``: per-task top-k, merged; rank numbered on the k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(W.orderBy(*order)).cast("bigint"))


def top_short_products(ds: Dataset, k: int = 10, window: Window = DEFAULT_WINDOW) -> DataFrame:
    per_product = shortage_paths(ds, window).groupBy("productId").agg(
        F.sum("shortageQty").cast("bigint").alias("shortageQty"), F.countDistinct("orderId").alias("orders")
    )
    order = [F.col("shortageQty").desc(), F.col("productId").asc()]
    return _ranked_top(per_product, order, k).select("rank", "productId", "shortageQty", "orders")


def top_suppliers_by_shortage(ds: Dataset, k: int = 10, window: Window = DEFAULT_WINDOW) -> DataFrame:
    per_supplier = shortage_paths(ds, window).groupBy("supplierId").agg(
        F.countDistinct("orderId").alias("orders"), F.sum("shortageQty").cast("bigint").alias("shortageQty")
    )
    order = [F.col("orders").desc(), F.col("shortageQty").desc(), F.col("supplierId").asc()]
    return _ranked_top(per_supplier, order, k).select("rank", "supplierId", "orders", "shortageQty")


def fill_rate_by_supplier(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    rows = shortage_paths(ds, window, short_only=False).where(
        F.col("requestedQty").isNotNull() & F.col("allocatedQty").isNotNull()
    )
    agg = rows.groupBy("supplierId").agg(
        F.sum("requestedQty").cast("bigint").alias("requested"),
        F.sum(F.least("allocatedQty", "requestedQty")).cast("bigint").alias("allocated"),
    )
    return agg.withColumn(
        "fillRate",
        F.when(F.col("requested") != 0, F.col("allocated").cast("double") / F.col("requested").cast("double")),
    )


def order_allocation_state(ds: Dataset) -> DataFrame:
    """Classify each non-empty order ID by the allocation of its lines.

    no_lines: no line rows; unallocated: every line has a non-null allocation
    of 0 or less; full: no short line; partial otherwise. Lines with null
    quantities only count towards ``lines``.
    """
    orders = ds["sales_orders"].where(F.col("orderId").isNotNull() & (F.col("orderId") != "")).select("orderId").distinct()
    per_order = ds["order_lines"].where(F.col("orderId").isNotNull()).groupBy("orderId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_short()).alias("shortLines"),
        F.count_if(F.col("allocatedQty") <= 0).alias("__unallocated"),
    )
    j = orders.join(per_order, "orderId", "left")
    lines = F.coalesce("lines", F.lit(0).cast("bigint"))
    short = F.coalesce("shortLines", F.lit(0).cast("bigint"))
    state = (
        F.when(lines == 0, "no_lines")
        .when(F.col("__unallocated") == lines, "unallocated")
        .when(short == 0, "full")
        .otherwise("partial")
    )
    return j.select("orderId", lines.alias("lines"), short.alias("shortLines"), state.alias("state"))


def weekly_orders_at_risk(
    ds: Dataset, span_start=ORDER_SPAN_START, span_end=ORDER_SPAN_END, days: int = 7
) -> DataFrame:
    """Orders at risk per consecutive ``days``-day UTC window starting at ``span_start``.

    Windows are ``[start, start + days)`` for every start before ``span_end``;
    each order falls in exactly one, found arithmetically rather than by a
    range join.
    """
    width = days * 86_400_000_000
    base = int(span_start.timestamp()) * 1_000_000
    n_windows = -(-int((span_end - span_start).total_seconds() * 1_000_000) // width)
    last_end = span_start + timedelta(days=days * n_windows)
    orders = ds["sales_orders"].where(
        is_open("status") & (F.col("dueAt") >= F.lit(span_start)) & (F.col("dueAt") < F.lit(last_end))
    )
    idx = F.floor((F.unix_micros("dueAt") - F.lit(base)) / F.lit(width)).cast("bigint")
    pairs = orders.select("orderId", idx.alias("__w")).distinct()
    short = ds["order_lines"].where(is_short()).select("orderId")
    joined = pairs.join(short, "orderId")
    agg = joined.groupBy("__w").agg(F.countDistinct("orderId").alias("orders"), F.count(F.lit(1)).alias("shortLines"))
    start = F.timestamp_micros(F.lit(base) + F.col("__w") * F.lit(width))
    return agg.select(
        start.alias("windowStart"),
        F.timestamp_micros(F.lit(base) + (F.col("__w") + 1) * F.lit(width)).alias("windowEnd"),
        "orders",
        "shortLines",
    )


def approx_distinct_short_orders(ds: Dataset, window: Window = DEFAULT_WINDOW, log_entries: int = 14) -> DataFrame:
    """Estimated distinct short orders per supplier, from one theta sketch each.

    A sketch keeps up to 2^``log_entries`` hashes: counts up to that number are
    exact, larger ones have a relative standard error of about 1 / sqrt(2^``log_entries``).
    """
    orders = shortage_paths(ds, window).where(F.col("orderId").isNotNull())
    sketches = orders.groupBy("supplierId").agg(F.theta_sketch_agg("orderId", log_entries).alias("__sketch"))
    return sketches.select("supplierId", F.theta_sketch_estimate("__sketch").cast("bigint").alias("orders"))


def approx_shortage_quantiles(lines: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate shortage quantiles over all short line rows (rank error ~1/accuracy)."""
    values = lines.where(is_short()).select((F.col("requestedQty") - F.col("allocatedQty")).alias("v"))
    probs = list(probabilities)
    q = values.agg(F.percentile_approx("v", probs, accuracy).alias("__q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("__q").alias("shortageQty"))
    return q.select(F.explode(pairs).alias("__z")).select(
        F.col("__z.p").alias("p"), F.col("__z.shortageQty").cast("bigint").alias("shortageQty")
    )


def stock_asof_due(ds: Dataset) -> DataFrame:
    """For each short line of an open order, the product's latest stock count at or before due.

    Each product's counts and distinct due instants are put in order of time,
    and the latest count is carried forward, so a long stock history costs one
    sort rather than a pair for every count and due instant.
    """
    orders = ds["sales_orders"].where(is_open("status") & F.col("dueAt").isNotNull()).select("orderId", "dueAt")
    lines = ds["order_lines"].where(is_short()).select("orderLineId", "orderId", "productId")
    rows = lines.join(orders, "orderId")
    keys = rows.select("productId", "dueAt").where(F.col("productId").isNotNull()).distinct()
    stock = ds["inventory"].where(F.col("snapshotAt").isNotNull()).select("productId", "snapshotAt", "onHandQty")
    counts = stock.groupBy("productId", "snapshotAt").agg(F.sum("onHandQty").cast("bigint").alias("onHandAtDue"))
    counts = counts.select("productId", F.col("snapshotAt").alias("__at"), F.struct("snapshotAt", "onHandAtDue").alias("__count"))
    moments = counts.unionByName(keys.withColumnRenamed("dueAt", "__at"), allowMissingColumns=True)
    # The default frame includes rows of the same instant, so a count taken at the due instant is seen.
    so_far = F.last("__count", ignorenulls=True).over(W.partitionBy("productId").orderBy("__at"))
    latest = (
        moments.withColumn("__latest", so_far)
        .where(F.col("__count").isNull())
        .select("productId", F.col("__at").alias("dueAt"), "__latest.snapshotAt", "__latest.onHandAtDue")
    )
    return rows.join(latest, ["productId", "dueAt"], "left").select(
        "orderLineId", "orderId", "productId", "dueAt", "snapshotAt", "onHandAtDue"
    )


def receipt_lag_by_supplier(ds: Dataset, receipts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """How long each supplier's receipts take to reach the feed.

    Receipts count once per ID and need a parsable receive time and a known
    line; a line's product and the product's existing supplier attribute the
    receipt (a key bound to two products or suppliers counts for each).
    Columns: supplierId, receipts, meanDelayHours, maxDelayHours, lateReceipts
    (delay above ``late_hours``).
    """
    from stockline.functions.columns import hours_between
    from stockline.operators.receipts import usable_receipts

    counted = usable_receipts(receipts.withColumn("qty", F.lit(1).cast("bigint")), ds["order_lines"])
    loaded = receipts.select("receiptId", "loadedAt").groupBy("receiptId").agg(F.min("loadedAt").alias("loadedAt"))
    line_products = ds["order_lines"].select("orderLineId", "productId").where(F.col("productId").isNotNull()).distinct()
    suppliers = ds["suppliers"].select("supplierId").where(F.col("supplierId").isNotNull()).distinct()
    product_suppliers = (
        ds["products"].select("productId", "supplierId").where(F.col("productId").isNotNull()).distinct().join(suppliers, "supplierId")
    )
    rows = (
        counted.join(loaded, "receiptId")
        .join(line_products, "orderLineId")
        .join(product_suppliers, "productId")
        .select("supplierId", "receiptId", hours_between("loadedAt", "receivedAt").alias("__delay"))
        .distinct()
    )
    return rows.groupBy("supplierId").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("__delay").alias("meanDelayHours"),
        F.max("__delay").alias("maxDelayHours"),
        F.count_if(F.col("__delay") > F.lit(late_hours)).alias("lateReceipts"),
    )


def restock_too_late(ds: Dataset, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Report rows whose supplier cannot deliver before the order falls due.

    Stock ordered at the window start arrives ``leadTimeDays`` later; a line
    is too late when that instant is after its due instant. Lead times that
    are null or negative are unknown, and such rows carry a null verdict.
    Repeated supplier rows multiply, as in the report.
    """
    products = ds["products"].where(F.col("productId").isNotNull() & F.col("supplierId").isNotNull()).select("productId", "supplierId")
    leads = ds["suppliers"].where(F.col("supplierId").isNotNull()).select("supplierId", "leadTimeDays")
    base = order_line_rows(ds, window).join(products.join(leads, "supplierId"), "productId").withColumn(
        "shortageQty", F.col("requestedQty") - F.col("allocatedQty")
    )
    start = int(window.start.timestamp()) * 1_000_000
    known = F.col("leadTimeDays").isNotNull() & (F.col("leadTimeDays") >= 0)
    arrival = F.timestamp_micros(F.lit(start) + F.col("leadTimeDays") * F.lit(86_400_000_000))
    return base.select(
        "orderId",
        "orderLineId",
        "productId",
        "supplierId",
        "shortageQty",
        "dueAt",
        "leadTimeDays",
        F.when(known, arrival).alias("earliestRestockAt"),
        F.when(known, arrival > F.col("dueAt")).alias("restockTooLate"),
    )
