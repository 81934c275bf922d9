"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is written directly from the vocabulary: each token becomes a piece
of visible characters that stand for its bytes, scored by its negative rank,
so sentencepiece merges the pair of lowest rank first, as byte-level BPE does.
Normalisation is the identity. Text is split into pre-tokens, each encoded by
itself; decoding looks the bytes of each ID up again.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockline.llm.byte_level import SPLIT_PATTERN, byte_alphabet

UNKNOWN, BPE = 2, 2


def piece_model(tokens: tuple[bytes, ...]) -> bytes:
    """The serialised sentencepiece model of a byte-level vocabulary.

    IDs are the positions in ``tokens``; one more ID stands for unknown
    characters, which never occur because all 256 bytes are tokens.
    """
    alphabet = byte_alphabet()
    parts = []
    for rank, token in enumerate(tokens):
        piece = "".join(alphabet[b] for b in token).encode()
        parts.append(_message(1, _message(1, piece) + _float(2, -rank)))
    parts.append(_message(1, _message(1, b"<unk>") + _float(2, 0) + _number(3, UNKNOWN)))
    parts.append(_message(2, _number(3, BPE)))
    # No dummy prefix, no removal of extra white space, no escaping of white space.
    parts.append(_message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)))
    return b"".join(parts)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _float(field: int, x: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", x)


class Codec:
    """Encodes texts to little-endian unsigned 32-bit IDs and back.

    The IDs of up to ``max_cached`` pre-tokens are remembered, so frequent
    ones are encoded once; the memory is emptied when it is full.
    """

    def __init__(self, tokens: tuple[bytes, ...], max_cached: int = 400_000) -> None:
        from sentencepiece import SentencePieceProcessor

        self.tokens = tokens
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.model = SentencePieceProcessor()
        self.model.LoadFromSerializedProto(piece_model(tokens))
        self.visible = dict(enumerate(byte_alphabet()))
        self.max_cached = max_cached
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = self.split(text)
        if len(self.known) > self.max_cached:
            self.known.clear()
        known = self.known
        new = [w for w in set(words) if w not in known]
        if new:
            visible = [w.encode().decode("latin-1").translate(self.visible) for w in new]
            for word, ids in zip(new, self.model.encode(visible, num_threads=1)):
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(tokens)


def encoder(spark: SparkSession, tokens: list[bytes]):
    """A column function from text to its IDs (binary, four little-endian bytes each).

    Null counts as the empty text, which has no IDs.
    """
    shared = spark.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for texts in batches:
            yield pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return encode


def decoder(spark: SparkSession, tokens: list[bytes]):
    """A column function from IDs, as ``encoder`` gives them, to the bytes of the text; null stays null."""
    shared = spark.sparkContext.broadcast(tuple(tokens))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared.value)
        for ids in batches:
            yield pd.Series([None if i is None else codec.decode(i) for i in ids], dtype=object)

    return decode


def round_trip(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's IDs and the bytes they decode to: ``doc_id, ids, decoded``.

    Null texts count as empty. Repeated rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    encode, decode = encoder(spark, tokens), decoder(spark, tokens)
    encoded = docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("ids"))
    return encoded.withColumn("decoded", decode("ids"))


def n_ids(ids: Column) -> Column:
    """How many IDs a binary column of ``encoder`` holds."""
    return (F.octet_length(ids) / 4).cast("long")
