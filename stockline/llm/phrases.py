"""Phrases whose words occur together far more often than apart.

Counting every run of words exactly would need a counter for each, though
hardly any is frequent. A first pass therefore sums up hashed runs: tasks count
theirs by hash partition, and each partition merges these counts into one
Misra-Gries summary. Its capacity exceeds the partition's runs divided by the
frequency asked for, so no frequent run can drop out. What survives marks
places in a table of bits of fixed size. The second pass counts the runs with
a marked place exactly, by their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from stockline.llm.words import byte_set, mix, portions, words_of
from stockline.session import stage

#: What ends a piece of text, and what stands between its words.
ENDS = byte_set([*b".,;:!?", *range(0x0A, 0x0E)])
BETWEEN = ENDS | byte_set(b" \t")
NO_LANGUAGE = "und"

_PLACE = np.uint64(0xD6E8FEB86659FD93)
WHOLE = "decimal(38,0)"


class Runs:
    """The runs of 1 to ``longest`` words within the pieces of some texts, with hashes that depend on the language."""

    def __init__(self, texts: pd.Series, langs: pd.Series, longest: int) -> None:
        self.joined, words = words_of(texts, BETWEEN)
        ends = np.cumsum(ENDS[np.frombuffer(self.joined, "uint8")])
        piece = ends[words.start] if len(words.start) else words.start
        known = {lang: np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")) for lang in set(langs)}
        seeds = np.array([known[lang] for lang in langs], "uint64")[words.text]
        run = np.zeros(len(words.start), "uint64")
        hashes, first, size = [], [], []
        for n in range(1, longest + 1):
            count = max(len(piece) - n + 1, 0)
            run = run[:count] * _PLACE + words.hash[n - 1 :]
            whole = np.flatnonzero(piece[:count] == piece[n - 1 :])
            hashes.append(mix(run[whole] ^ seeds[whole]))
            first.append(whole)
            size.append(np.full(len(whole), n))
        self.words, self.hash, self.first, self.size = words, np.concatenate(hashes), np.concatenate(first), np.concatenate(size)

    def phrase(self, i: int) -> str:
        """The words of run ``i`` in small letters, joined by spaces."""
        start, end = self.words.start[self.first[i]], self.words.end[self.first[i] + self.size[i] - 1]
        return b" ".join(self.joined[start:end].lower().split()).decode()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """A Misra-Gries summary: at most ``capacity`` keys, each counted at most ``missed`` times too few."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, "uint32"), np.zeros(0, "int64")
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in counts; they are merged once they outnumber the capacity, so the work stays in proportion to them."""
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > 4 * self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = _summed(*(np.concatenate(parts) for parts in zip((self.keys, self.counts), *self.waiting)))
        self.waiting, self.size = [], 0
        if len(keys) > self.capacity:
            surplus = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            keys, counts = keys[counts > surplus], counts[counts > surplus] - surplus
            self.missed += int(surplus)
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times or more."""
        self.merge()
        return self.keys[self.counts + self.missed >= least]


def _summarised(longest: int, partition_bits: int):
    """Counts of hashed runs: per hash partition the keys that occurred once, the others, and their counts.

    The number of runs comes in a row of its own, so that it can be read before all keys.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch["text"]):
                runs = Runs(batch["text"][part], batch["lang"][part], longest)
                keys, counts = np.unique(runs.hash >> np.uint64(32 - partition_bits), return_counts=True)
                owner = keys >> np.uint64(32)
                cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(keys) else []
                rows = []
                for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                    once, own = counts[a:b] == 1, keys[a:b].astype("uint32")
                    rows.append((int(owner[a]), int(counts[a:b].sum()), None, None, None))
                    rows.append((int(owner[a]), None, own[once].tobytes(), own[~once].tobytes(), counts[a:b][~once].astype("uint32").tobytes()))
                yield pd.DataFrame(rows, columns=["part", "mass", "once", "often", "times"]).astype({"mass": "Int64"})

    return count


def _survivors(least: int, slice_bits: int):
    """The bits of each hash partition, set at the places of runs that may be frequent.

    Rows come sorted by ``part``, those with a ``mass`` first.
    """

    def marked(part: int, summary: Summary) -> pd.DataFrame:
        bits = np.zeros(1 << slice_bits, bool)
        bits[summary.frequent(least) >> np.uint32(32 - slice_bits)] = True
        return pd.DataFrame({"part": [part], "bits": [np.packbits(bits).tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for row in batch.itertuples():
                if row.part != part:
                    if summary:
                        yield marked(part, summary)
                    part, mass, summary = row.part, 0, None
                if row.once is None:
                    mass += int(row.mass)
                    continue
                summary = summary or Summary(mass // least + 1)
                once, often = np.frombuffer(row.once, "uint32"), np.frombuffer(row.often, "uint32")
                counts = np.concatenate([np.ones(len(once), "int64"), np.frombuffer(row.times, "uint32").astype("int64")])
                summary.add(np.concatenate([once, often]), counts)
        if summary:
            yield marked(part, summary)

    return merge


def _counted(longest: int, partition_bits: int, slice_bits: int, table):
    """Exact counts ``lang, phrase, size, times`` of the runs with a marked place; a phrase of size 0 counts all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(table.value, "uint8")
        for batch in batches:
            for part in portions(batch["text"]):
                langs = batch["lang"][part].to_numpy()
                runs = Runs(batch["text"][part], batch["lang"][part], longest)
                place = runs.hash >> np.uint64(64 - partition_bits - slice_bits)
                marked = np.flatnonzero(bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype("uint8") & 1)
                _, first, times = np.unique(runs.hash[marked], return_index=True, return_counts=True)
                found = marked[first]
                yield pd.DataFrame(
                    {
                        "lang": langs[runs.words.text[runs.first[found]]],
                        "phrase": [runs.phrase(i) for i in found],
                        "size": runs.size[found],
                        "times": times,
                    }
                )
                total = pd.Series(langs[runs.words.text]).value_counts()
                yield pd.DataFrame({"lang": total.index, "phrase": "", "size": 0, "times": total.to_numpy()})

    return count


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, partition_bits: int = 10, table_bits: int = 28) -> DataFrame:
    """``lang, phrase, size, times`` of every run of 1 to ``longest`` words that occurs ``least`` times in its language.

    ``docs`` has ``lang`` and ``text``. The row with size 0 of a language
    counts all its words, however few. Hashed runs are merged in 2 to the power of
    ``partition_bits`` partitions, and survivors marked in 2 to the power of
    ``table_bits`` bits, which go to all executors; both change the work, not the result.
    """
    spark = docs.sparkSession
    summed = docs.mapInPandas(_summarised(longest, partition_bits), "part int, mass long, once binary, often binary, times binary")
    slice_bits = table_bits - partition_bits
    sorted_ = summed.repartition("part").sortWithinPartitions("part", F.isnull("mass"))
    table = np.zeros((1 << partition_bits, (1 << slice_bits) // 8), "uint8")
    # As large as the table, however many runs there are.
    for row in sorted_.mapInPandas(_survivors(least, slice_bits), "part int, bits binary").collect():
        table[row.part] = np.frombuffer(row.bits, "uint8")
    shared = spark.sparkContext.broadcast(table.tobytes())
    counts = docs.mapInPandas(_counted(longest, partition_bits, slice_bits, shared), "lang string, phrase string, size int, times long")
    total = counts.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))
    return stage(total.filter((F.col("times") >= least) | (F.col("size") == 0)), "phrase_counts")


def _cut(words: Column, after: Column) -> tuple[Column, Column]:
    return F.array_join(F.slice(words, F.lit(1), after), " "), F.array_join(F.slice(words, after + 1, F.size(words)), " ")


def collocations(
    docs: DataFrame,
    least: int = 100,
    longest: int = 5,
    top: int = 2_000,
    text_col: str = "text",
    lang_col: str = "lang",
    **tables: int,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words within a piece of text between
    punctuation marks or line ends, and occurs ``a >= least`` times. Cut into two parts that
    occur ``l`` and ``r`` times among the language's ``n`` words, it scores
    ``1000 a n / (l r)``, rounded down; its weakest cut counts, the first of
    equal ones. Phrases that only occur inside one longer phrase are left out. Letters A to Z count as small.

    Null texts are empty, and texts without a language share the language
    ``und``. Every row counts, repeated ones too. Other columns are ignored.
    ``tables`` are passed on to ``phrase_counts``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts = phrase_counts(texts, least, longest, **tables)
    runs = counts.filter("size > 0").select("lang", "phrase", "times")
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 1").select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))

    # A longer phrase that covers this one throughout has one with a single further word between them that does so too.
    inner = F.array(_cut(F.col("words"), F.size("words") - 1)[0], _cut(F.col("words"), F.lit(1))[1])
    covered = phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("covered"))
    open_ = phrases.join(covered, ["lang", "phrase"], "left").filter("covered is null or covered < a")

    cuts = open_.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left, right = _cut(F.col("words"), F.col("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", left.alias("left"), right.alias("right"))
    of = lambda part, name: runs.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
    totals = counts.filter("size = 0").select("lang", F.col("times").alias("n"))
    rated = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = F.expr(f"cast(1000 * cast(a as {WHOLE}) * n as {WHOLE}) div cast(cast(l as {WHOLE}) * r as {WHOLE})")
    weakest = rated.withColumn("score", exact).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
