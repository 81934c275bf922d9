"""Words of many texts at once, found and hashed on whole byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_random = np.random.Generator(np.random.PCG64(20240611))
#: A random value per byte; capital letters A to Z share that of the small ones.
_VALUES = _random.integers(1, 2**64, 256, dtype="uint64", endpoint=False)
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Words(NamedTuple):
    """The words of some texts in order: where they stand in the joined bytes, their hashes and their texts' numbers."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def byte_set(values: Iterable[int]) -> np.ndarray:
    """Which of the 256 bytes are among ``values``."""
    return np.isin(np.arange(256), [*values])


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, "uint64")
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def find_words(data: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of what stands between the bytes that ``apart`` marks.

    Letters A to Z count as small ones.
    """
    gap = apart[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).astype("int8")))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype("uint64"))


def words_of(texts: Sequence[str | None], apart: np.ndarray) -> tuple[bytes, Words]:
    """The texts joined by line feeds, which ``apart`` has to mark, and their words. Null counts as empty."""
    encoded = [(text or "").encode() for text in texts]
    joined = b"\n".join(encoded)
    starts, ends, hashes = find_words(np.frombuffer(joined, "uint8"), apart)
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return joined, Words(starts, ends, hashes, np.searchsorted(text_ends, starts, side="right"))


def portions(texts: Sequence[str | None], characters: int = 2_000_000) -> Iterator[slice]:
    """Consecutive ranges of ``texts`` of about that many characters, to bound the memory of array work."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
