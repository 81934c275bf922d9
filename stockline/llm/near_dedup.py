"""Near-duplicate detection by a chosen-path set similarity join.

Documents are sets of word shingles. A tree of nodes divides them: at each
node a few of a document's minwise tokens are selected, by a rule that all
documents at that node share, and the document moves on to one child per
selected token. With 1.25 children on average, two documents with a similarity
of 0.8 are expected to meet at one common node on every level, while unlike
ones part quickly. The members of small nodes are all compared by their tokens;
several independent trees bring the share of links found close to one. At a node
that stays large, documents are compared with its first one only, and those not
almost equal to it go on to the nodes below.

What looks alike is gathered in families, and within a family the full sets
decide. Nodes and families are worked on where their members meet, and only
links that connect something are reported, so the rows written grow with the
number of documents, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockline.llm.components import connected_components, forest
from stockline.llm.selection import by_id, sent
from stockline.llm.shingles import TOKENS, minwise_tokens, set_digest, shingle_set
from stockline.session import stage, unstage

#: Levels of the tree that are walked before nodes are looked at again.
LEVELS = 3

#: Documents of a family whose full sets are compared with each other at once.
BLOCK = 256

#: Documents that agree in fewer of their tokens are not alike: a similarity of 0.8 falls below
#: that by chance about once in 8,000 pairs.
LIKELY = 0.6

#: Documents that agree with another in so many tokens are alike only to what is near that one too.
ALMOST_EQUAL = 0.9


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def children(paths: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The child nodes of documents at nodes ``paths``, and which row each belongs to.

    The node alone decides which of the ``tokens`` are selected: always one, at
    every fourth node two.
    """
    two = np.flatnonzero(paths >> np.uint64(62) == 0)
    row = np.concatenate([np.arange(len(paths)), two])
    second = np.repeat([0, 1], [len(paths), len(two)]).astype("uint64")
    choice = (_mixed(paths[row]) + second * np.uint64(TOKENS // 2 + 1)) % np.uint64(TOKENS)
    token = tokens[row, choice.astype(int)].astype("uint64")
    return _mixed(paths[row] * np.uint64(0x9E3779B97F4A7C15) + (choice << np.uint64(32)) + token), row


def descend(paths: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes ``LEVELS`` below ``paths``, and which row of ``tokens`` each belongs to."""
    owner = np.arange(len(paths))
    for _ in range(LEVELS):
        paths, row = children(paths, tokens[owner])
        owner = owner[row]
    return paths, owner


def _matrix(tokens: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(tokens), "uint32").reshape(-1, TOKENS)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, tokens, marks`` of each row of ``docs`` (``doc_id, text``).

    ``marks`` has one byte of each token, enough to see what looks alike.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                tokens = minwise_tokens(shingles)
                rows.append((doc_id, len(shingles), set_digest(shingles), tokens.tobytes(), tokens.astype("uint8").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "tokens", "marks"])

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, tokens binary, marks binary")


def _first_nodes(trees: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens, ids = _matrix(batch["tokens"]), batch["doc_id"].to_numpy()
            for tree in range(trees):
                root = np.full(len(ids), tree + 1, "uint64") * np.uint64(0xA24BAED4963EE407)
                paths, owner = descend(_mixed(root), tokens)
                yield pd.DataFrame({"path": paths.view("int64"), "doc_id": ids[owner]})

    return walk


def whole_keys(batches: Iterator[pd.DataFrame], key: str, size: int) -> Iterator[pd.DataFrame]:
    """Rows that come sorted by ``key``, as tables of about ``size`` rows that never part equal keys."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= size:
            rows = pd.concat(waiting, ignore_index=True)
            last = int((rows[key] == rows[key].iloc[-1]).to_numpy().argmax())
            if last:
                yield rows[:last]
            waiting, held = [rows[last:]], len(rows) - last
    if held:
        yield pd.concat(waiting, ignore_index=True)


def _alike_at_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the members of each node that look alike; rows come sorted by ``path``."""
    for rows in whole_keys(batches, "path", 5_000):
        path, ids = rows["path"].to_numpy(), rows["doc_id"].to_numpy()
        marks = np.frombuffer(b"".join(rows["marks"]), "uint8").reshape(-1, TOKENS)
        found = []
        for apart in range(1, len(rows)):
            pair = np.flatnonzero(path[apart:] == path[:-apart])
            if not len(pair):
                break
            pair = pair[(marks[pair] == marks[pair + apart]).mean(axis=1) >= LIKELY]
            found.append(np.stack([ids[pair], ids[pair + apart]]))
        a, b = np.concatenate(found, axis=1) if found else (ids[:0], ids[:0])
        yield forest(a, b)


def _divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """At large nodes: who looks like the first document, and the nodes below for all not almost equal to it."""
    for batch in batches:
        own, first = _matrix(batch["tokens"]), _matrix(batch["first_tokens"])
        alike = (own == first).mean(axis=1)
        near = batch[(alike >= LIKELY) & (batch["doc_id"] != batch["first"]).to_numpy()]
        yield pd.DataFrame({"path": None, "doc_id": near["doc_id"], "first": near["first"]})
        on = alike < ALMOST_EQUAL
        paths, row = descend(batch["path"].to_numpy("int64").view("uint64")[on], own[on])
        yield pd.DataFrame({"path": paths.view("int64"), "doc_id": batch["doc_id"].to_numpy()[on][row], "first": None})


def _families(sets: DataFrame, trees: int, small: int) -> DataFrame:
    """``id, component`` of documents that look alike by their tokens, directly or through others."""
    at = stage(sets.select("doc_id", "tokens").mapInPandas(_first_nodes(trees), "path long, doc_id long"), "nodes")
    found = []
    while True:
        sizes = at.groupBy("path").agg(F.count("*").alias("size"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        shared = stage(sizes.filter("first < last").drop("last"), "shared_nodes")
        members = stage(at.join(sent(shared), "path"), "members")
        ids = stage(members.select("doc_id").distinct(), "involved")
        present = stage(by_id(sets.select("doc_id", "tokens", "marks"), ids), "tokens")
        few = sent(members.filter(F.col("size") <= small).select("path", "doc_id"))
        here = present.select("doc_id", "marks").join(few, "doc_id")
        alike = here.repartition("path").sortWithinPartitions("path").mapInPandas(_alike_at_nodes, "a long, b long")
        found.append(stage(alike.distinct(), "alike"))
        large = shared.filter(F.col("size") > small)
        if large.isEmpty():
            unstage(at, shared, members, ids, present)
            break
        firsts = present.select(F.col("doc_id").alias("first"), F.col("tokens").alias("first_tokens"))
        firsts = stage(large.select("path", "first").join(firsts, "first"), "first_documents")
        crowd = members.filter(F.col("size") > small).select("path", "doc_id").join(present.select("doc_id", "tokens"), "doc_id").join(firsts, "path")
        divided = stage(crowd.mapInPandas(_divide, "path long, doc_id long, first long"), "divided")
        found.append(stage(divided.filter("path is null").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), "alike"))
        unstage(at, shared, members, ids, present, firsts)
        at = stage(divided.filter("path is not null").select("path", "doc_id"), "nodes")
        unstage(divided)
    families = connected_components(reduce(DataFrame.union, found).distinct())
    unstage(*found)
    return families


def overlaps(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ``sets`` (of distinct values) that share at least ``percent`` of their union."""
    lengths = np.array([len(s) for s in sets])
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    owners = owner[np.argsort(code, kind="stable")]
    holders = np.bincount(code, minlength=len(values))
    start = np.concatenate(([0], np.cumsum(holders)[:-1]))
    found = []
    for i, own in enumerate(np.split(code, np.cumsum(lengths)[:-1])):
        own = own[holders[own] > 1]
        size = holders[own]
        place = np.repeat(start[own] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum()) if len(own) else own
        shared = np.bincount(owners[place], minlength=len(sets))[:i]
        others = np.flatnonzero((shared > 0) & (100 * shared >= percent * (lengths[:i] + lengths[i] - shared)))
        found.append(np.stack([others, np.full(len(others), i)]))
    return tuple(np.concatenate(found, axis=1))


def _compared(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all similar documents with a common ``key`` in ``rows`` (``key, doc_id, shingles``)."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_keys(batches, "key", BLOCK):
            part = part.drop_duplicates(["doc_id", "shingles"])
            ids = part["doc_id"].to_numpy()
            a, b = overlaps([np.frombuffer(s, "uint64") for s in part["shingles"]], percent)
            yield forest(ids[a], ids[b])

    return stage(rows.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "a long, b long").distinct(), "links")


def _links(families: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the documents of each family as all its similar pairs do, by their full sets.

    Families are cut into blocks. Every block is compared in itself and with
    the family's first one, which leaves few documents outside the family's
    largest group. Only those are then compared with all blocks.
    """

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(t, words).tobytes() for t in batch["text"]]})

    ids = stage(families.select(F.col("id").alias("doc_id")), "involved")
    sets = stage(by_id(docs, ids).mapInPandas(full_sets, "doc_id long, shingles binary"), "sets")
    sizes = stage(families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "families")
    block = F.pmod(F.xxhash64("id"), "blocks").alias("block")
    placed = stage(families.join(sizes, "component").select(F.col("id").alias("doc_id"), F.col("component").alias("family"), "blocks", block), "blocks")
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    key = F.xxhash64("family", "block", "other").alias("key")

    first = placed.filter("block = 0 and blocks > 1").select("doc_id", "family", each("blocks").alias("block"))
    rows = placed.select("doc_id", "family", "block").union(first).withColumn("other", F.lit(0).cast("long"))
    keyed = stage(rows.select("doc_id", key), "keys")
    links = _compared(sets.join(sent(keyed), "doc_id"), percent)

    large = placed.filter("blocks > 1")
    if large.isEmpty():
        unstage(ids, sizes, placed, sets, keyed)
        return links
    groups = connected_components(links)
    grouped = stage(large.join(groups, large["doc_id"] == groups["id"], "left").select("doc_id", "family", "blocks", "block", F.coalesce("component", "doc_id").alias("group")), "blocks")
    counted = grouped.groupBy("family", "group").agg(F.count("*").alias("size"))
    main = stage(counted.groupBy("family").agg(F.max_by("group", "size").alias("main"), (F.ceil((F.sum("size") - F.max("size")) / BLOCK)).alias("others")).filter("others > 0"), "main_groups")
    known = grouped.join(main, "family")
    outside = known.filter(F.col("group") != F.col("main")).withColumn("other", F.pmod(F.xxhash64("doc_id"), "others"))
    rows = known.select("doc_id", "family", "block", each("others").alias("other")).union(outside.select("doc_id", "family", each("blocks").alias("block"), "other"))
    further = stage(rows.select("doc_id", key), "keys")
    more = _compared(sets.join(sent(further), "doc_id"), percent)
    every = stage(links.union(more), "links")
    unstage(ids, sizes, placed, sets, keyed, grouped, main, further, links, more)
    return every


def near_copies(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    trees: int = 10,
    small: int = 2_048,
) -> DataFrame:
    """The group of near copies of every row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union; groups are what links connect. Words are
    separated by ASCII white space, and letters A to Z count as small. Null,
    empty and blank texts are linked with nothing. Rows that repeat an ID share
    its group. IDs are integers; other columns are ignored.

    Returns ``doc_id, n_shingles, component_id, kept``: the group's smallest ID,
    and whether it is the row's own.
    """
    if percent < 80:
        raise ValueError("nodes are divided for similarities of 80 percent or more")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = stage(sketches(texts, words), "sketches")
    equal = sketched.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("same"), F.count("*").alias("size"))
    equal = stage(equal.filter("size > 1").select("digest", "same"), "equal_sets")
    members = stage(sketched.join(sent(equal), "digest", "left").select("doc_id", "n_shingles", F.coalesce("same", "doc_id").alias("same"), "tokens", "marks"), "members")
    unstage(sketched, equal)

    distinct = members.filter("doc_id = same and n_shingles > 0")
    families = _families(distinct, trees, small)
    links = _links(families, texts, words, percent)
    groups = connected_components(links)
    unstage(links)
    component = F.coalesce("component", "same", "doc_id")
    return members.join(groups, members["same"] == groups["id"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
