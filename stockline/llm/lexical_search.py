"""Ranked lexical search of all documents for a stated set of items.

One pass counts, for every document, its terms and how often it holds those
that an item asks for. The second ranks: within a block of documents, each
item's documents are grouped by the bit mask of the terms they hold. A mask
bounds the score of its group, so masks are visited from the highest bound
down, and only until the bound falls below the worst of the best scores found
so far. Only each task's best documents per item are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from stockline.llm.words import byte_set, portions, words_of
from stockline.session import stage

#: ASCII characters other than digits and letters stand between terms.
BETWEEN = byte_set([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Numbers held at once when a block of documents is scored.
CELLS = 8_000_000


def _counted(vocabulary: np.ndarray):
    """For each document its number of terms, and which of the sorted hashes it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch["text"]):
                docs = batch[part]
                _, words = words_of(docs["text"], BETWEEN)
                place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[place] == words.hash
                held, times = np.unique(words.text[known] * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(held, np.arange(1, len(docs)) * len(vocabulary))
                yield pd.DataFrame(
                    {
                        "doc_id": docs["doc_id"].to_numpy(),
                        "n": np.bincount(words.text, minlength=len(docs)),
                        "terms": np.split((held % len(vocabulary)).astype("int32"), cuts),
                        "times": np.split(times.astype("int32"), cuts),
                    }
                )

    return count


class _Item:
    """An item's distinct terms and their weights, and the best documents seen so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, top: int) -> None:
        self.terms, self.weights, self.top = terms, weights, top
        self.scores, self.docs = np.zeros(0, "int64"), np.zeros(0, "int64")

    def visit(self, ids: np.ndarray, factors: np.ndarray) -> None:
        """Take in a block of documents; ``factors`` has a row per term of the vocabulary."""
        own = factors[self.terms]
        bits = np.packbits(own > 0, axis=0)
        keys = np.zeros((own.shape[1], -(-len(bits) // 8) * 8), "uint8")
        keys[:, : len(bits)] = bits.T
        keys = keys.view("uint64")
        masks, first, group = np.unique(keys[:, 0] if keys.shape[1] == 1 else keys.view(f"V{8 * keys.shape[1]}")[:, 0], return_index=True, return_inverse=True)
        bounds = (self.weights * own.max(axis=1)) @ (own[:, first] > 0)
        order = np.argsort(-bounds)
        members, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group, minlength=len(masks)))
        step = 16
        for i in range(0, len(order), step):
            least = self.scores[-1] if len(self.scores) == self.top else 1
            safe = order[i : i + step]
            safe = safe[bounds[safe] >= least]
            if not len(safe):
                break
            rows = np.concatenate([members[ends[g - 1] if g else 0 : ends[g]] for g in safe])
            scores = self.weights @ own[:, rows]
            good = scores >= least
            scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, ids[rows[good]]])
            best = np.lexsort((docs, -scores))[: self.top]
            self.scores, self.docs = scores[best], docs[best]


def _ranked(items: list[tuple[np.ndarray, np.ndarray]], n_terms: int, holding: int, total: int, top: int):
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [_Item(terms, weights, top) for terms, weights in items]
        size = max(1, CELLS // n_terms)
        for batch in batches:
            for i in range(0, len(batch), size):
                docs = batch[i : i + size]
                row = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
                times = np.concatenate(docs["times"].to_numpy()).astype("int64")
                length = 25 + 75 * docs["n"].to_numpy() * holding // total
                factors = np.zeros((n_terms, len(docs)), "int64")
                factors[np.concatenate(docs["terms"].to_numpy()), row] = 1_000_000_000 * times // (1000 * times + 8 * length[row])
                for item in (item for item in found if len(item.terms)):
                    item.visit(docs["doc_id"].to_numpy(), factors)
        for number, item in enumerate(found):
            yield pd.DataFrame({"item": number, "doc_id": item.docs, "score": item.scores})

    return rank


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_items: int = 1_000,
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``<item_col>, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters; letters A to Z count as small. The score adds up, over the terms of
    the item, the term's weight times a factor that grows with its occurrences
    in the document and shrinks with the document's length. Equal scores are
    ranked by ID.

    Null and empty texts hold no terms; documents without an ID take no part.
    Equal rows of ``items`` count once, and different texts of one ID count
    together as one item. Items are worked off in blocks of about
    ``max_items``, each with its own pass over the documents. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    stated = items.groupBy(F.col(item_col).alias("item")).agg(F.array_join(F.array_sort(F.collect_set(item_text_col)), "\n").alias("text"))
    blocks = max(1, -(-stated.count() // max_items))
    parts = [_search_block(texts, stated.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i), top) for i in range(blocks)]
    ranked = reduce(DataFrame.union, parts)
    return ranked.select(F.col("item").alias(item_col), "rank", "doc_id", "score")


def _search_block(texts: DataFrame, stated: DataFrame, top: int) -> DataFrame:
    spark = texts.sparkSession
    rows = stated.orderBy("item").collect()
    _, words = words_of([row.text for row in rows], BETWEEN)
    vocabulary, place = np.unique(words.hash, return_inverse=True)
    result = f"number int, item {stated.schema['item'].dataType.simpleString()}"
    numbers = spark.createDataFrame([(i, row.item) for i, row in enumerate(rows)], result)
    if not len(vocabulary):
        return numbers.filter("false").selectExpr("item", "0 as rank", "0L as doc_id", "0L as score")

    counted = stage(texts.mapInPandas(_counted(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"), "terms")
    holding, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))])
    wanted = [Counter(place[words.text == i].tolist()) for i in range(len(rows))]
    weighted = [(terms := np.array([*asked], int), weight[terms] * np.array([*asked.values()], int)) for asked in wanted]
    best = counted.filter("n > 0").mapInPandas(_ranked(weighted, len(vocabulary), holding, total, top), "item int, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumnRenamed("item", "number").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(numbers), "number").select("item", "rank", "doc_id", "score")
