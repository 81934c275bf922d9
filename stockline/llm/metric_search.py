"""Exact top-k search by inner product with a paged metric tree.

Vectors gain one component that makes all of them equally long, after which
the largest inner product belongs to the smallest Euclidean distance. The
tree has two levels: routing vectors with covering radii, and below each of
them leaf pages sorted by the distance of their entries to that parent. Each
query visits the branches in order of the smallest distance that their radii
allow, a few more in every pass. The k-th score found so far bounds the next
pass: a branch out of reach is never sent the query, and within a branch the
stored parent distances skip leaves and entries. Only the order of the visits
and the work saved depend on the tree, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from stockline.session import stage, unstage

#: Slack for rounding in distance bounds; scores themselves are exact.
SLACK = 1e-6

#: Each pass visits so many times the branches of the one before, so that a few passes reach all.
GROWTH = 4

ENTRIES = "branch int, distance double, id long, vector binary, bound double"
BEST = "query_id long, rank int, vec_id long, score long"
PAGES = "branch int, nearest double, farthest double, ids binary, distances binary, vectors binary, bounds binary"


def whole_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` with each component x as floor(256 x); unusable vectors are left out.

    Unusable are null vectors and those with a null or non-finite component.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return embeddings.filter(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector"),
    )


def top_scores(
    embeddings: DataFrame,
    is_query,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_branches: int = 256,
    page_size: int = 1024,
) -> DataFrame:
    """The ``k`` best scores of each query among all other vectors.

    ``is_query`` is a column expression over ``embeddings``. Scores are inner
    products of the vectors' components as floor(256 x); ties go to the smaller
    ID, and rows with the query's own ID do not count. Vectors of unequal
    length are compared as if zeros followed the shorter one. A repeated row is
    one query but several partners. Other columns are ignored. Routing vectors are a sample of at most ``max_branches``.

    Returns ``query_id, rank, vec_id, score``; fewer than ``k`` rows for a
    query with fewer partners, and none from an empty table.
    """
    vectors = whole_vectors(embeddings, id_col, vector_col)
    queries = whole_vectors(embeddings.filter(is_query), id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    count, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    width = max(width or 0, 1)
    branches = max(1, min(max_branches, (count or 0) // page_size))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(branches).toPandas()
    tree = Branches(np.array([_padded(v, width) for v in sample["vector"]]).reshape(-1, width), float(longest or 0))

    leaves = stage(_paged(vectors.mapInPandas(tree.assign, ENTRIES), page_size), "leaves")
    tree.cover(leaves.groupBy("branch").agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest")).toPandas())
    best = stage(leaves.sparkSession.createDataFrame([], BEST), "best")
    visited, more = 0, 1
    while visited < branches:
        bounds = best.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
        visits = queries.join(bounds, "id", "left").mapInPandas(tree.next_branches(visited, visited + more), ENTRIES)
        asked = stage(_paged(visits, page_size), "asked")
        if asked.isEmpty():
            unstage(asked)
            break
        found = best.drop("rank").unionByName(_visit(asked, leaves, tree, k))
        better = stage(_best(found, k), "best")
        unstage(asked, best)
        best, visited, more = better, visited + more, more * GROWTH
    unstage(leaves)
    return best


def _padded(vector, width: int) -> np.ndarray:
    out = np.zeros(width)
    out[: len(vector)] = vector
    return out


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _paged(entries: DataFrame, page_size: int) -> DataFrame:
    """Sort entries by branch and parent distance and cut them into pages.

    Ranges also split by ID, so that a vector with very many copies is spread
    over many tasks.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for branch, rows in batch.groupby("branch", sort=False):
                for start in range(0, len(rows), page_size):
                    page = rows.iloc[start : start + page_size]
                    yield pd.DataFrame(
                        {
                            "branch": [branch],
                            "nearest": [page["distance"].min()],
                            "farthest": [page["distance"].max()],
                            "ids": [page["id"].to_numpy("int64").tobytes()],
                            "distances": [page["distance"].to_numpy("float64").tobytes()],
                            "vectors": [b"".join(page["vector"])],
                            "bounds": [page["bound"].to_numpy("float64").tobytes()],
                        }
                    )

    placed = entries.repartitionByRange("branch", "distance", "id").sortWithinPartitions("branch", "distance")
    return placed.mapInPandas(cut, PAGES)


class Branches:
    """The routing vectors of the tree and the distances to them."""

    def __init__(self, centres: np.ndarray, longest: float) -> None:
        self.centres, self.longest = centres, longest
        self.width = centres.shape[1]
        self.squares = (centres**2).sum(axis=1)
        self.heights = np.sqrt(np.maximum(longest - self.squares, 0))

    def matrix(self, vectors) -> np.ndarray:
        return np.array([_padded(v, self.width) for v in vectors]).reshape(-1, self.width)

    def distances(self, x: np.ndarray, heights) -> np.ndarray:
        """From rows of ``x``, with their added components ``heights``, to every routing vector."""
        squares = (x**2).sum(axis=1)[:, None] + self.squares - 2 * x @ self.centres.T
        return np.sqrt(np.maximum(squares + (heights - self.heights) ** 2, 0))

    @staticmethod
    def _entries(ids, x, branch, distance, bound) -> pd.DataFrame:
        return pd.DataFrame({"branch": branch, "distance": distance, "id": np.asarray(ids), "vector": [v.tobytes() for v in x], "bound": bound})

    def assign(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Vectors below their nearest routing vector."""
        for batch in batches:
            x = self.matrix(batch["vector"])
            heights = np.sqrt(np.maximum(self.longest - (x**2).sum(axis=1), 0))
            away = self.distances(x, heights[:, None])
            branch = away.argmin(axis=1)
            yield self._entries(batch["id"], x, branch, away[np.arange(len(x)), branch], -np.inf)

    def cover(self, radii: pd.DataFrame) -> None:
        """Take the ``nearest`` and ``farthest`` entry of each branch; one without entries is never visited."""
        self.nearest, self.farthest = np.full(len(self.centres), np.inf), np.full(len(self.centres), -np.inf)
        self.nearest[radii["branch"]], self.farthest[radii["branch"]] = radii["nearest"], radii["farthest"]

    def next_branches(self, start: int, end: int):
        """Queries at the branches from place ``start`` to ``end`` of their order that may hold a better score.

        Sums over whole numbers are exact, so every pass finds the same order.
        """

        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = self.matrix(batch["vector"])
                away = self.distances(x, np.zeros((len(x), 1)))
                least = np.maximum(np.maximum(away - self.farthest, self.nearest - away), 0)
                bound = batch["bound"].to_numpy("float64", na_value=-np.inf)
                branch = np.lexsort((away, least))[:, start:end]
                least = np.take_along_axis(least, branch, axis=1)
                row, place = (np.isfinite(least) & (least <= self.reach(x, bound)[:, None])).nonzero()
                branch = branch[row, place]
                yield self._entries(batch["id"].to_numpy()[row], x[row], branch, away[row, branch], bound[row])

        return choose

    def reach(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The distance within which each query's better scores lie."""
        return np.sqrt(np.maximum((x**2).sum(axis=1) + self.longest - 2 * bounds, 0)) * (1 + SLACK) + SLACK


def _visit(queries: DataFrame, leaves: DataFrame, tree: Branches, k: int) -> DataFrame:
    """Up to ``k`` candidates of each query from each leaf page of its branch."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                q = np.frombuffer(pair.q_vectors).reshape(-1, tree.width)
                bounds, away = np.frombuffer(pair.q_bounds), np.frombuffer(pair.q_distances)
                reach = tree.reach(q, bounds)
                near = (away - reach <= pair.farthest) & (away + reach >= pair.nearest)
                if not near.any():
                    continue
                q, bounds, away, reach = q[near], bounds[near], away[near], reach[near]
                query_ids = np.frombuffer(pair.q_ids, "int64")[near]
                # Entries are sorted by parent distance, so those any query can use form one run.
                parent = np.frombuffer(pair.distances)
                start, end = np.searchsorted(parent, (away - reach).min()), np.searchsorted(parent, (away + reach).max(), "right")
                x = np.frombuffer(pair.vectors).reshape(-1, tree.width)[start:end]
                ids = np.frombuffer(pair.ids, "int64")[start:end]
                scores = q @ x.T
                row, col = ((scores >= bounds[:, None]) & (query_ids[:, None] != ids)).nonzero()
                found = scores[row, col]
                order = np.lexsort((ids[col], -found, row))
                row, col, found = row[order], col[order], found[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                yield pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": ids[col[best]], "score": found[best].astype("int64")})

    asked = queries.select("branch", *(F.col(c).alias(f"q_{c}") for c in ("ids", "distances", "vectors", "bounds")))
    return asked.join(leaves.drop("bounds"), "branch").mapInPandas(search, "query_id long, vec_id long, score long")
