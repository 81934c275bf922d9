"""Connected components of links between documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockline.session import stage, unstage


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every ID in ``links`` (``a, b``); the component is its smallest ID.

    Every ID is merged into its smallest neighbour, which at least halves the
    IDs that still have links, until no links are left. Tables are written
    between the steps, so a hot ID can be split over many tasks.
    """
    links = stage(links.filter("a != b"), "links")
    labels = None
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stage(ends.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "parents")
        of = lambda end: parents.select(F.col("id").alias(end), F.col("component").alias(f"{end}_to"))
        merged = links.join(of("a"), "a").join(of("b"), "b").filter("a_to != b_to")
        fewer = stage(merged.select(F.greatest("a_to", "b_to").alias("a"), F.least("a_to", "b_to").alias("b")).distinct(), "links")
        if labels is None:
            labels = parents
        else:
            moved = parents.select(F.col("id").alias("component"), F.col("component").alias("to"))
            relabelled = stage(labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "labels")
            unstage(labels, parents)
            labels = relabelled
        unstage(links)
        links = fewer
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links ``a, b`` from each value to the smallest that the given links connect it with."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[root[moved]], "b": ids[moved]})
