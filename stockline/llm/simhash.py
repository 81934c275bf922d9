"""Near-duplicate detection on 64-bit similarity fingerprints, by ball hashing.

Two fingerprints differ in at most four bits exactly if some value differs
from each of them in at most two. So every fingerprint stands for all values
within two bits of it, its ball, and fingerprints that share a value are
linked. This needs no comparison of pairs, however many documents are alike.

A ball has 2,081 values, too many to shuffle one by one. They are sent by their
leading bits, together with the fingerprint they come from, and written out
again where they arrive. Leading bits with too many values for one task are
followed by further bits. Fingerprints that share their own leading bits are
linked first; after that, only links between different groups are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from stockline.llm.components import connected_components, forest
from stockline.session import stage, unstage

BITS = 64
#: Leading bits by which values are sent at first, and how many more each further division takes.
LEADING, STEP = 12, 8


def fingerprint(text: str | None, words: int = 4) -> int:
    """The bits set in over half of the hashes of all runs of ``words`` words; 0 without words.

    Letters A to Z count as small, repeated runs count each time, and a text
    with fewer words has one run.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    width = min(words, len(found))
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[: len(found) - width])).tolist()
    hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[width - 1 :].tolist())]
    ones = np.zeros(BITS, int)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(np.array(hashes[i : i + 65_536], ">u8").view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype=int)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` (``doc_id, text``) with the fingerprint in place of the text, as a signed number."""

    @F.pandas_udf("long")
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], "uint64").view("int64"))

    return docs.select("doc_id", mark("text").alias("fingerprint"))


def flips(bits: int, most: int) -> list[np.ndarray]:
    """All values with up to 0, up to 1, ... up to ``most`` of their lowest ``bits`` bits set, fewest first."""
    sets = [np.array([sum(1 << i for i in c) for c in combinations(range(bits), n)], "uint64") for n in range(most + 1)]
    return [np.concatenate(sets[: n + 1]) for n in range(most + 1)]


def _met(bits: int, half: int, values: int):
    """Links between the labels of fingerprints whose balls share a value.

    Rows come sorted by ``key``, the leading bits of the values that they stand
    for; ``bits`` bits follow, of which ``spare`` may still differ. About
    ``values`` values are held at once, but never less than those of one key.
    """
    masks = flips(bits, half)
    sizes = np.array([len(m) for m in masks])

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        key, point, spare, label = (rows[c].to_numpy() for c in ("key", "point", "spare", "label"))
        start = key.view("uint64") << np.uint64(bits) | point.view("uint64") & np.uint64((1 << bits) - 1)
        parts = [np.flatnonzero(spare == s) for s in range(half + 1)]
        ball = np.concatenate([(start[p][:, None] ^ masks[s]).ravel() for s, p in enumerate(parts)])
        owner = np.concatenate([np.repeat(p.astype("int32"), sizes[s]) for s, p in enumerate(parts)])
        ordered = np.sort(ball)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            return forest(label[:0], label[:0])
        several = shared[np.minimum(np.searchsorted(shared, ball), len(shared) - 1)] == ball
        ball, owner = ball[several], owner[several]
        order = np.argsort(ball)
        ball, label = ball[order], label[owner[order]]
        new = (ball[1:] == ball[:-1]) & (label[1:] != label[:-1])
        return forest(label[:-1][new], label[1:][new])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += sizes[batch["spare"]].sum()
            if held > values:
                rows = pd.concat(waiting, ignore_index=True)
                cut = np.searchsorted(rows["key"], rows["key"].iloc[-1])
                yield links(rows[:cut])
                waiting, held = [rows[cut:]], sizes[rows["spare"][cut:]].sum()
        if waiting:
            yield links(pd.concat(waiting, ignore_index=True))

    return meet


def _divided(rows: DataFrame, before: int, bits: int, half: int) -> DataFrame:
    """``rows`` once per value that the ``bits`` bits after the first ``before`` take within the ball."""
    masks = flips(bits, half)[-1]
    ways = F.array(*(F.struct(F.lit(int(m)).alias("mask"), F.lit(int(m).bit_count()).alias("used")) for m in masks))
    own = F.shiftrightunsigned("point", BITS - before - bits).bitwiseAND((1 << bits) - 1)
    spread = rows.select("*", F.explode(F.filter(ways, lambda w: w["used"] <= F.col("spare"))).alias("way"))
    key = F.shiftleft("key", bits).bitwiseOR(own.bitwiseXOR(F.col("way.mask")))
    return spread.select(key.alias("key"), "point", (F.col("spare") - F.col("way.used")).alias("spare"), "label")


def _links(points: DataFrame, half: int, values: int, own: bool) -> DataFrame:
    """Links ``a, b`` that connect the labels of all ``points`` (``point, label``) whose balls meet.

    With ``own``, only balls of fingerprints with the same leading bits.
    """
    rows = points.select(F.lit(0).cast("long").alias("key"), "point", F.lit(half).alias("spare"), "label")
    depth, found, read = LEADING, [], []
    if own:
        rows = rows.withColumn("key", F.shiftrightunsigned("point", BITS - LEADING))
    else:
        rows = _divided(rows, 0, LEADING, half)
    while True:
        sizes = F.element_at(F.array(*(F.lit(len(m)) for m in flips(BITS - depth, half))), F.col("spare") + 1)
        counts = rows.groupBy("key").agg(F.sum(sizes).alias("values"), F.count("*").alias("rows")).filter("rows > 1")
        full = stage(counts.filter(F.col("values") > values).select("key"), "full_keys")
        read.append(full)
        more = depth < BITS and not full.isEmpty()
        here = rows.join(full, "key", "left_anti") if more else rows
        met = here.repartition("key").sortWithinPartitions("key").mapInPandas(_met(BITS - depth, half, values), "a long, b long")
        found.append(stage(met, "links"))
        if not more:
            break
        step = min(STEP, BITS - depth)
        rows = stage(_divided(rows.join(full, "key", "left_semi"), depth, step, half), "divided")
        read.append(rows)
        depth += step
    links = stage(reduce(DataFrame.union, found).distinct(), "links")
    unstage(*found, *read)
    return links


def near_copies(
    docs: DataFrame,
    words: int = 4,
    distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    values: int = 8_000_000,
) -> DataFrame:
    """The fingerprint of every row of ``docs`` and the group that it belongs to.

    Fingerprints that differ in at most ``distance`` bits (an even number) are
    linked; groups are what links connect. Null, empty and blank texts have the
    fingerprint 0, which is linked like any other. ``values`` bounds the
    values that a task holds at once. Rows that repeat an ID are each kept;
    rows without an ID get the group of their fingerprint. Other columns are ignored.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the group's smallest ID.
    """
    if distance % 2:
        raise ValueError("the distance must be even: balls of whole bits meet in the middle")
    half = distance // 2
    marked = stage(fingerprints(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), words), "fingerprints")
    points = stage(marked.groupBy(F.col("fingerprint").alias("point")).agg(F.min("doc_id").alias("label")), "points")
    known = points.filter("label is not null")
    near = _links(known, half, values, own=True)
    groups = connected_components(near)
    grouped = known.join(groups, known["label"] == groups["id"], "left").select("point", F.coalesce("component", "label").alias("label"))
    grouped = stage(grouped, "points")
    every = near.union(_links(grouped, half, values, own=False))
    groups = connected_components(every)
    found = points.join(groups, points["label"] == groups["id"], "left").select(F.col("point").alias("fingerprint"), F.coalesce("component", "label").alias("component_id"))
    found = stage(found, "groups")
    unstage(near, points, grouped)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(found, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
