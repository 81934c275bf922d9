"""Sharing out a limited number of units per product in a stated order.

How much a line gets depends on what the lines before it took, which is a
running total per product. Totals run over ranges of lines, so one product
with very many lines is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.functions.columns import floored_shortage, is_short, shortage
from stockline.operators.joins import running_total, running_totals
from stockline.operators.stock import current_stock, lines_by_order, unambiguous
from stockline.session import stage
from stockline.spec import ORDER_LINES

Dataset = Mapping[str, DataFrame]


def share_out(claims: DataFrame, available: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Serve ``claims`` (``productId, wanted``, ...) in ``order`` from ``available`` (``productId, units``).

    Each claim gets, as ``name``, the smaller of what it wants and what the
    claims before it left; without a row in ``available`` it gets 0. Neither
    ``productId`` nor ``wanted`` may be null or negative.
    """
    before = F.col("__total") - F.col("wanted")
    given = F.greatest(F.least(F.col("wanted"), F.coalesce("units", F.lit(0)) - before), F.lit(0)).cast("bigint")
    totals = running_total(claims, "productId", order, "wanted", "__total")
    return totals.join(available, "productId", "left").select(*claims.columns, given.alias(name))


def served_whole(claims: DataFrame, order: list[Column]) -> DataFrame:
    """The ``orderId`` of orders that get all they want, when each takes all or nothing in its turn.

    ``claims`` has one row per order and product: ``orderId, productId,
    wanted, units`` (what the product has to give, the same on all its rows)
    and the columns of ``order``, which puts whole orders in turn. ``wanted``
    is positive.

    Whether an order is served depends on all orders before it, yet most can be
    decided at once: one is served if it fits even after everything that
    undecided orders before it want, and fails if it doesn't fit after what
    served orders before it took. Each pass decides these and leaves the rest
    to the next. The first order left is always decided, and as the units left
    shrink with every pass, few passes are needed.
    """
    hopeless = claims.groupBy("orderId").agg(F.bool_or(F.coalesce(F.col("wanted") > F.col("units"), F.lit(True))).alias("fails")).where("fails")
    waiting = claims.join(hopeless, "orderId", "left_anti").withColumns({"taken": F.lit(0).cast("bigint"), "served": F.lit(False)})
    served = []
    while True:
        # Orders served in the last pass are still there: those after them learn what they took.
        sure = waiting.withColumn("sure", F.when(F.col("served"), F.col("wanted")).otherwise(0))
        totals = running_totals(sure, "productId", order, {"all_before": "wanted", "sure_before": "sure"}).where("NOT served")
        verdicts = totals.groupBy("orderId").agg(
            F.bool_and(F.expr("taken + all_before <= units")).alias("fits"), F.bool_or(F.expr("taken + sure_before + wanted > units")).alias("fails")
        )
        left = totals.join(verdicts.where("NOT fails"), "orderId").withColumns({"taken": F.expr("taken + sure_before"), "served": F.col("fits")})
        waiting = stage(left.select(*waiting.columns), "waiting")
        served.append(waiting.where("served").select("orderId").distinct())
        if waiting.where("NOT served").isEmpty():
            return reduce(DataFrame.union, served)


def free_stock(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """``productId, units``: stock less what ``lines`` hold, for products with such lines; at least 0."""
    held = lines.groupBy("productId").agg(F.sum("allocatedQty").alias("held"))
    stock = current_stock(inventory).groupBy("productId").agg(F.sum("onHandQty").alias("stock"))
    left = F.coalesce("stock", F.lit(0)) - F.coalesce("held", F.lit(0))
    return held.join(stock, "productId", "left").select("productId", F.greatest(left, F.lit(0)).alias("units"))


def allocate_free_stock(ds: Dataset) -> DataFrame:
    """What each short line of an open order gets from free stock, earliest due first.

    Columns: orderLineId, orderId, productId, shortageQty (before), grantedQty,
    remainingQty. Lines without a product, without a key, or whose key
    differing lines share are not served; lines that get nothing are listed.
    """
    lines = lines_by_order(ds)
    short = unambiguous(lines).where(is_short() & F.col("productId").isNotNull())
    claims = short.select("orderLineId", "orderId", "productId", "dueAt", shortage().alias("wanted"))
    order = [F.col("dueAt").asc_nulls_last(), F.col("orderId"), F.col("orderLineId")]
    served = share_out(claims, free_stock(lines.where("isOpen"), ds["inventory"]), order, "grantedQty")
    return served.select(
        "orderLineId", "orderId", "productId", F.col("wanted").alias("shortageQty"), "grantedQty", (F.col("wanted") - F.col("grantedQty")).alias("remainingQty")
    )


def complete_orders_from_stock(ds: Dataset) -> DataFrame:
    """Which short open orders free stock completes in full, earliest due first, each unit promised once.

    Columns: orderId, dueAt, shortageQty (of all the order's short lines),
    completed. An order that stock can't complete takes nothing. Equal lines
    count once; an order with a short line without a product isn't completed.
    """
    lines = lines_by_order(ds).where("isOpen")
    wanted = lines.where(is_short()).groupBy("orderId", "dueAt", "productId").agg(F.sum(shortage()).alias("wanted"))
    claims = stage(wanted.join(free_stock(lines, ds["inventory"]), "productId", "left"), "claims")
    completed = served_whole(claims, [F.col("dueAt").asc_nulls_last(), F.col("orderId")]).withColumn("completed", F.lit(True))
    orders = claims.groupBy("orderId", "dueAt").agg(F.sum("wanted").alias("shortageQty"))
    return orders.join(completed, "orderId", "left").select("orderId", "dueAt", "shortageQty", F.coalesce("completed", F.lit(False)).alias("completed"))


def release_overbooked_stock(ds: Dataset) -> DataFrame:
    """What lines of open orders give back where a product has more units allocated than in stock, latest due first.

    Columns: orderLineId, orderId, productId, releasedQty, allocatedQty (what
    the line keeps). Null and negative quantities count as 0. Lines without a
    product, without a key, or whose key differing lines share take no part.
    """
    units = lambda c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))
    lines = unambiguous(lines_by_order(ds)).where(F.col("productId").isNotNull())
    holding = lines.withColumn("wanted", units("allocatedQty")).where("wanted > 0")
    booked = stage(holding.select("orderLineId", "orderId", "productId", "dueAt", "wanted"), "booked")
    stock = current_stock(ds["inventory"]).groupBy("productId").agg(F.sum(units("onHandQty")).alias("stock"))
    surplus = (F.col("booked") - F.coalesce("stock", F.lit(0))).alias("units")
    over = booked.groupBy("productId").agg(F.sum("wanted").alias("booked")).join(stock, "productId", "left").select("productId", surplus).where("units > 0")
    order = [F.col("dueAt").desc_nulls_first(), F.col("orderId").desc(), F.col("orderLineId").desc()]
    giving = booked.join(over.select("productId"), "productId", "left_semi")
    released = share_out(giving, over, order, "releasedQty").where("releasedQty > 0")
    return released.select("orderLineId", "orderId", "productId", "releasedQty", (F.col("wanted") - F.col("releasedQty")).alias("allocatedQty"))


def with_changed_allocation(lines: DataFrame, changes: DataFrame, among: Column | None = None) -> DataFrame:
    """``lines`` with ``units`` of ``changes`` (one row per ``orderLineId``) added and all shortages derived anew.

    ``among`` states which lines can have changes at all, so that only these are
    matched with them; the others stay where they are.
    """
    able = F.lit(True) if among is None else F.coalesce(among, F.lit(False))
    changed = lines.where(able).join(changes.select("orderLineId", "units"), "orderLineId", "left")
    added = F.when(F.col("units").isNull(), F.col("allocatedQty")).otherwise(F.coalesce("allocatedQty", F.lit(0)) + F.col("units"))
    rows = changed.withColumn("allocatedQty", added.cast("bigint")).drop("units").unionByName(lines.where(~able))
    return rows.withColumn("shortageQty", floored_shortage()).select(*ORDER_LINES.column_names)
