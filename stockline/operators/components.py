"""Clusters of open orders that compete for the same short products.

Orders and products form a bipartite graph (an edge for each distinct order
and product with a short line). Components are found by alternating
minimum-label propagation: each product takes the smallest label of its
orders, each order the smallest label of its products, until no label
changes. Every round is two grouped minimums with map-side partial
aggregation, so a product shared by a third of all orders is reduced per task
before the shuffle, and no pairs of orders are ever formed. Lineage is cut
with a table written to the work folder every few rounds.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.functions.columns import is_open, is_short
from stockline.session import stage, work_root

log = logging.getLogger(__name__)

Dataset = Mapping[str, DataFrame]


def shortage_edges(ds: Dataset) -> DataFrame:
    """Distinct (orderId, productId) for short lines of open orders."""
    open_ids = ds["sales_orders"].where(is_open("status")).select("orderId").distinct()
    return (
        ds["order_lines"]
        .where(is_short() & F.col("orderId").isNotNull())
        .join(open_ids, "orderId", "left_semi")
        .select("orderId", "productId")
        .distinct()
    )


def connected_orders(edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Component of every order in an order-product edge list.

    Returns orderId, componentId (the smallest orderId of its component in
    binary text order) and componentSize. Orders whose product is null are
    their own component. Labels only decrease, so the loop ends; it takes
    about as many rounds as the widest component's diameter.
    """
    spark = edges.sparkSession
    work_root(spark)
    nodes = edges.select("orderId").distinct()
    links = edges.where(F.col("productId").isNotNull())
    labels = stage(nodes.select("orderId", F.col("orderId").alias("label")), "component_labels")
    cached = None
    rounds = 0
    while True:
        rounds += 1
        # Written first, so that the join below can be split at a hot product.
        product_label = stage(links.join(labels, "orderId").groupBy("productId").agg(F.min("label").alias("plabel")), "product_labels")
        proposed = links.join(product_label, "productId").groupBy("orderId").agg(F.min("plabel").alias("plabel"))
        stepped = labels.join(proposed, "orderId", "left").select(
            "orderId", F.least("label", F.coalesce("plabel", "label")).alias("label"), F.col("label").alias("__old")
        )
        # Pointer jumping: an order also takes the label of the order its label
        # names, which halves the distance labels still have to travel.
        jump = labels.select(F.col("orderId").alias("__via"), F.col("label").alias("__jump"))
        updated = stepped.join(jump, stepped["label"] == jump["__via"], "left").select(
            "orderId", F.least("label", F.coalesce("__jump", "label")).alias("label"), "__old"
        )
        updated = stage(updated, "component_labels") if rounds % checkpoint_every == 0 else updated.cache()
        changed = updated.where(F.col("label") != F.col("__old")).limit(1).count()
        if cached is not None:
            cached.unpersist()
        cached = updated if updated.is_cached else None
        labels = updated.select("orderId", "label")
        log.info("component labelling round %d: %s", rounds, "changed" if changed else "stable")
        if changed == 0:
            break
    labels = stage(labels, "component_labels")
    sizes = stage(labels.groupBy("label").agg(F.count(F.lit(1)).alias("componentSize")), "component_sizes")
    return labels.join(sizes, "label").select(
        "orderId", F.col("label").alias("componentId"), F.col("componentSize").cast("bigint")
    )


def shortage_components(ds: Dataset) -> DataFrame:
    return connected_orders(stage(shortage_edges(ds), "shortage_edges"))
