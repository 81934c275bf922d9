"""Lexical search, fingerprints and phrases against plain versions, with odd rows."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from stockline.llm import lexical_search, phrases, simhash

ODD = [None, "", " \n\t", "a", "a b", "A  b\n", "ß é. é, ß", "x" * 30_000, "a b", "\x1c\x85\x00 end ", "é b a " * 3000]


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    odds = [1 / (i + 1) for i in range(300)]
    made = [" ".join(rng.choices(vocabulary, odds, k=rng.randrange(1, 150))) for _ in range(400)]
    return [*ODD, *made, made[0], made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns named like those that operators use."""
    rows = [(i, t, [None, "en", "de"][i % 3], None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label string, n int").repartition(5)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert simhash.near_copies(none).count() == 0
    assert phrases.collocations(none, partition_bits=2, table_bits=12).count() == 0


@pytest.mark.parametrize("max_items", [3, 1000])
def test_search_matches_brute_force(spark, docs, texts, max_items):
    rng = random.Random(9)
    asked = [None, "", "W1 w1 w2", "b", "nowhere", texts[0], *[" ".join(rng.sample(texts[i].split(), 1) * 2 + texts[i].split()) for i in range(20, 30)]]
    asked.append(" ".join(f"w{i}" for i in range(150)))
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small(text))
    counts = [Counter(terms(t)) for t in texts]
    holding, total = sum(1 for c in counts if c), sum(sum(c.values()) for c in counts)
    want = set()
    for item, text in enumerate(asked):
        scores = Counter()
        for term in terms(text):
            held = [i for i, c in enumerate(counts) if c[term]]
            weight = math.floor(1000 * math.log((2 * holding + 2) / (2 * len(held) + 1)))
            for i in held:
                m = 25 + 75 * sum(counts[i].values()) * holding // total
                scores[i] += weight * (10**9 * counts[i][term] // (1000 * counts[i][term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        want |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    rows = list(enumerate(asked))
    items = spark.createDataFrame([*rows, *rows[:5]], "item_id long, text string")
    got = lexical_search.search(docs, items, max_items=max_items)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(want) and set(got) == want


def test_fingerprints_follow_their_definition(texts):
    for text in texts[:40]:
        words = re.findall(r"[^\x20\x09-\x0D]+", small(text))
        runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


@pytest.mark.parametrize("values", [2_500, 8_000_000])
def test_fingerprint_groups_match_brute_force(spark, monkeypatch, values):
    rng = random.Random(values)
    marks = [rng.getrandbits(64) for _ in range(150)]
    flipped = lambda mark, n: mark ^ sum(1 << b for b in rng.sample(range(64), n))
    marks += [flipped(marks[i % 150], n) for i, n in enumerate([1, 2, 3, 4, 4, 4, 5, 5, 6] * 20)]
    marks += [flipped(marks[0], rng.randrange(6)) for _ in range(300)] + marks[:20]
    rng.shuffle(marks)
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs.select("doc_id", F.col("text").cast("long").alias("fingerprint")))
    group = list(range(len(marks)))
    for a in range(len(marks)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    signed = [m - (m >> 63 << 64) for m in marks]
    df = spark.createDataFrame([(i, str(m)) for i, m in enumerate(signed)], "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(df, values=values).collect()}
    assert got == {i: (f"{m:016x}", group[i]) for i, m in enumerate(marks)}


def test_texts_without_words_share_a_fingerprint(docs, texts):
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    assert len(got) == len(texts)
    assert all((got[i].fingerprint, got[i].component_id) == ("0" * 16, 0) for i in range(3))
    assert got[4].component_id == got[5].component_id == got[8].component_id == 4
    assert got[len(texts) - 1].component_id <= len(ODD)


def test_odd_distances_are_refused(docs):
    with pytest.raises(ValueError):
        simhash.near_copies(docs, distance=3)


def test_phrases_match_brute_force(docs, texts):
    least, top = 6, 40
    counts, totals = {}, Counter()
    for i, text in enumerate(texts):
        lang = ["und", "en", "de"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            runs = (tuple(words[a : a + n]) for n in range(1, 6) for a in range(len(words) - n + 1))
            counts.setdefault(lang, Counter()).update(runs)
    want = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rated = []
        for phrase, a in frequent.items():
            if any(len(q) > len(phrase) and f >= a and inside(phrase, q) for q, f in frequent.items()):
                continue
            cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rated.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rated)[:top], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    got = phrases.collocations(docs, least=least, top=top, partition_bits=3, table_bits=16)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_summaries_keep_every_frequent_key():
    rng = random.Random(3)
    keys = [k for k in range(40) for _ in range(25)] + [rng.randrange(100, 10_000) for _ in range(4000)]
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 25 + 1)
    for i in range(0, len(keys), 500):
        part = Counter(keys[i : i + 500])
        summary.add(phrases.np.array([*part], "uint32"), phrases.np.array([*part.values()], "int64"))
    assert set(range(40)) <= set(summary.frequent(25).tolist())
    assert summary.missed < 25 and len(summary.keys) <= summary.capacity
