"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but it is single sentences that offend. A
document counts as toxic if at least one of its sentences is, so its score is
the noisy-or of its sentences' scores: one minus the product of their
complements. A sentence scores by how far its words lift it above a sentence
without telling words, which scores 0, so that harmless text adds nothing however
long it is. The weights of words and word beginnings are trained through that formula,
which lets the model point out the offending sentences afterwards.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockline.llm.sampling import about

_sentence = re.compile(r"[^.!?\n]+")
_words = re.compile(r"[^\W\d_]+").findall
STEM_LENGTHS = range(4, 9)


def features(word: str) -> list[str]:
    """The word itself and its beginnings, so that inflected forms share weight."""
    return [f"{word} ", *(word[:n] for n in STEM_LENGTHS if len(word) > n)]


def sentences(text: str) -> list[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence that has words."""
    found = ((m.start(), m.end(), set(_words(m[0].lower()))) for m in _sentence.finditer(text))
    return [s for s in found if s[2]]


class ToxicityModel:
    """Feature weights and a bias for the log-odds of a sentence."""

    def __init__(self, weights: dict[str, float], bias: float, max_cached: int = 300_000) -> None:
        self.weights, self.bias, self.max_cached = weights, bias, max_cached
        self.usual = 1 / (1 + math.exp(-bias))
        self.cache: dict[str, float] = {}

    def _word(self, word: str) -> float:
        weight = self.cache[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight

    def sentence_scores(self, text: str) -> list[tuple[int, int, float]]:
        if len(self.cache) > self.max_cached:
            self.cache.clear()
        known, out = self.cache, []
        for start, end, words in sentences(text):
            odds = self.bias
            for w in words:
                odds += known[w] if w in known else self._word(w)
            lifted = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))) - self.usual
            out.append((start, end, max(0.0, lifted / (1 - self.usual))))
        return out


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 8_000,
    max_characters: int = 20_000,
    max_features: int = 20_000,
    steps: int = 300,
) -> ToxicityModel:
    """Learn from the labels 0 and 1 of documents; other labels and null texts are ignored.

    Fitted on about ``max_documents`` labelled documents, without those of more
    than ``max_characters`` characters. Without documents of both labels every sentence scores next to 0.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    texts = docs.filter(F.length(text_col) <= max_characters).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is small by construction, so the texts need no shuffle.
    sample = texts.join(F.broadcast(about(known, "id", max_documents)), "id").orderBy("id").toPandas()
    # Interned words: the same word takes memory once, however often it occurs.
    documents = [[[*map(sys.intern, words)] for _, _, words in sentences(text)] for text in sample["text"]]
    labels = sample["label"].to_numpy(float)
    if len(set(labels)) < 2:
        return ToxicityModel({}, -50.0)
    chosen = _telling(documents, labels, max_features)
    return _train(documents, labels, chosen, steps)


def _telling(documents: list, labels: np.ndarray, most: int) -> dict[str, int]:
    """Numbered features that occur in clearly more of the toxic documents than of the others."""
    occurring = lambda parts: {f for word in {w for part in parts for w in part} for f in features(word)}
    bad, good = Counter(), Counter()
    for parts, label in zip(documents, labels):
        if label:
            bad.update(occurring(parts))
    bad = {f: times for f, times in bad.items() if times >= 3}
    for parts, label in zip(documents, labels):
        if not label:
            good.update(occurring(parts) & bad.keys())
    clean, toxic = (labels == 0).sum(), (labels == 1).sum()
    lift = {}
    for feature, times in bad.items():
        expected = (good[feature] + 0.5) * toxic / clean
        if times > 2 * expected:
            lift[feature] = (times - expected) / math.sqrt(times + expected)
    return {f: i for i, f in enumerate(sorted(lift, key=lambda f: (-lift[f], f))[:most])}


def _train(documents: list, labels: np.ndarray, chosen: dict[str, int], steps: int) -> ToxicityModel:
    """Gradient ascent on the penalised likelihood of the labels, with a step size per weight."""
    owner = np.array([d for d, parts in enumerate(documents) for _ in parts], int)
    parts = (part for document in documents for part in document)
    row = [(s, i) for s, part in enumerate(parts) for i in {chosen[f] for word in part for f in features(word) if f in chosen}]
    sentence, feature = np.array(row, int).reshape(-1, 2).T
    weights, bias = np.zeros(len(chosen)), -6.0
    pace, bias_pace = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(steps):
        odds = bias + np.bincount(sentence, weights[feature], minlength=len(owner))
        score, usual = 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1 / (1 + math.exp(-bias))
        lifted = odds >= bias
        clean = np.exp(np.bincount(owner, np.where(lifted, np.log1p(-score) - math.log1p(-usual), 0.0), minlength=len(labels)))
        pull = lifted * np.where(labels == 1, clean / np.maximum(1 - clean, 0.05), -1.0)[owner]
        slope = np.bincount(feature, (pull * score)[sentence], minlength=len(chosen)) - 0.02 * weights
        bias_slope = (pull * (score - usual)).sum()
        pace += slope**2
        bias_pace += bias_slope**2
        weights += 0.3 * slope / np.sqrt(pace)
        bias += 0.3 * bias_slope / math.sqrt(bias_pace)
    return ToxicityModel({f: float(weights[i]) for f, i in chosen.items() if abs(weights[i]) > 1e-3}, float(bias))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", offending: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_sentences``, the offending spans.

    A span ``start, end, score`` (characters, end exclusive) is a sentence with
    a score of at least ``offending``. Null and empty texts score 0 and have no
    spans. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, spans array<struct<start:int,end:int,score:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            judged = [shared.value.sentence_scores(t or "") for t in texts]
            yield pd.DataFrame(
                {
                    "toxicity": [1 - math.prod(1 - s for _, _, s in parts) for parts in judged],
                    "spans": [[{"start": a, "end": b, "score": s} for a, b, s in parts if s >= offending] for parts in judged],
                }
            )

    judged = docs.withColumn("toxicity", judge(F.col(text_col)))
    return judged.withColumns({"toxicity": F.col("toxicity.toxicity"), "toxic_sentences": F.col("toxicity.spans")})
