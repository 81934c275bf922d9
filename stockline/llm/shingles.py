"""Sets of word shingles and their minwise tokens, computed on whole byte arrays."""

from __future__ import annotations

import hashlib

import numpy as np

from stockline.llm.words import byte_set, find_words, mix

_SPACE = byte_set([0x20, *range(0x09, 0x0E)])
_PLACE = np.uint64(0xD6E8FEB86659FD93)
TOKENS = 64
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, TOKENS, dtype="uint64") * np.uint64(2) + np.uint64(1)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are what stands between ASCII white space."""
    return find_words(np.frombuffer(text.encode(), "uint8"), _SPACE)[2]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words has one shingle, of all of them; one without words
    has none.
    """
    hashes = word_hashes(text or "")
    width = min(words, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    runs = np.full(count, width, "uint64")
    for i in range(width):
        runs = runs * _PLACE + hashes[i : i + count]
    return np.unique(mix(runs))


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` orders of all shingles, (a 32-bit hash of) the set's first one."""
    first = np.full(TOKENS, np.iinfo("uint64").max, "uint64")
    for i in range(0, len(shingles), 2048):
        np.minimum(first, (shingles[i : i + 2048, None] * _FACTORS).min(axis=0), out=first)
    return (mix(first) >> np.uint64(32)).astype("uint32")
