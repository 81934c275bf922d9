"""Packing tokenised documents into training sequences of a fixed length.

All documents are laid end to end and the line is cut every ``length``
tokens, so only the last sequence needs padding. Two passes place each
document: the first tokenises, counts within its partition and stores the
tokens; the second adds the prefix sums over the partitions' totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from stockline.llm.byte_level import SPLIT_PATTERN
from stockline.llm.words import portions
from stockline.session import stage


@lru_cache(maxsize=2)
def _encoding(tokens: tuple[bytes, ...]):
    from tiktoken import Encoding

    ranks = {token: rank for rank, token in enumerate(tokens)}
    return Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def tokenise(docs: DataFrame, tokens: list[bytes], end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The IDs of each document, closed by ``end_id``, and its place within its partition.

    Returns ``doc_id, part, place, size, ids``: ``place`` counts the partition's
    IDs before the document's ``size`` own; ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, part, place = _encoding(shared.value), TaskContext.get().partitionId(), 0
        for batch in (whole.iloc[part] for whole in batches for part in portions(whole["text"])):
            ids = [encoding.encode_to_numpy(t or "", disallowed_special=()).astype("<u4").tobytes() + end for t in batch["text"]]
            sizes = np.array([len(i) // 4 for i in ids], "int64")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "place": place + sizes.cumsum() - sizes, "size": sizes, "ids": ids})
            place += int(sizes.sum())

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInPandas(encode, f"doc_id {kind}, part int, place long, size long, ids binary")


def pack(docs: DataFrame, tokens: list[bytes], end_id: int = 1, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the line of all documents into sequences; one row per piece of a document.

    A null text counts as empty and consists of ``end_id`` alone, so every row
    of ``docs`` has at least one piece; repeated rows are packed each time.
    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    the piece holds ``length`` of its document's ``doc_tokens`` IDs from
    ``start`` on and stands at ``offset`` in its sequence.
    """
    placed = stage(tokenise(docs, tokens, end_id, id_col, text_col), "tokens")
    # One row per partition of the first pass, so it is small enough to send to every executor.
    before = (
        placed.groupBy("part")
        .agg(F.sum("size").alias("total"))
        .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    )
    line = placed.join(F.broadcast(before), "part").select("doc_id", "ids", F.col("size").alias("doc_tokens"), (F.col("before") + F.col("place")).alias("at"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        )

    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    pieces = line.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
