"""Byte-level vocabularies: the printable alphabet and the vocabulary files."""

from __future__ import annotations

import base64
import json

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> list[str]:
    """The visible character that stands for each byte, by byte value.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_rank_file(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank per line), by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


def read_tokenizer_json(path: str) -> list[bytes]:
    """The ordinary tokens of a byte-level tokenizer file, by ID; special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    ids = {i: token for token, i in spec["model"]["vocab"].items() if token not in special}
    return [bytes(byte_of[c] for c in ids[i]) for i in range(len(ids))]
