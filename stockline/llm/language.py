"""Language identification by words, backing off to character n-grams.

A known word scores the logarithm of its frequency in each language. A word
that was never seen scores through its longest character n-grams that were,
falling back from five characters to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockline.llm.sampling import about

UNDETERMINED = "und"
LONGEST_GRAM = 5
_words = re.compile(r"[^\W\d_]+").findall


def grams(word: str, n: int) -> list[str]:
    """The character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Word and n-gram frequencies per language.

    ``counts`` has a row per word of ``words`` and a column per language.
    Scores of up to ``max_cached`` other words are remembered; every worker
    process has its own copy, so they are few.
    """

    def __init__(self, languages: list[str], words: list[str], counts: np.ndarray, max_cached: int = 30_000) -> None:
        self.languages = languages
        self.max_cached = max_cached
        self.words, self.word_logs = dict(zip(words, range(len(words)))), self._logarithms(counts)
        self.grams: list[dict[str, int]] = []
        self.gram_logs: list[np.ndarray] = []
        for n in range(1, LONGEST_GRAM + 1):
            index: dict[str, int] = {}
            places = [(index.setdefault(g, len(index)), w) for w, word in enumerate(words) for g in grams(word, n)]
            gram, word = np.array(places, int).reshape(-1, 2).T
            sums = [np.bincount(gram, column[word], len(index)) for column in counts.T]
            self.grams.append(index)
            self.gram_logs.append(self._logarithms(np.array(sums).T))
        self.cache: dict[str, np.ndarray] = {}

    @staticmethod
    def _logarithms(counts: np.ndarray) -> np.ndarray:
        smoothed = counts + 0.5
        return np.log(smoothed / smoothed.sum(axis=0))

    def unseen_scores(self, word: str) -> np.ndarray:
        """Scores of a word that was never seen."""
        for n in range(LONGEST_GRAM, 0, -1):
            index = self.grams[n - 1]
            if found := [index[g] for g in grams(word, n) if g in index]:
                return self.gram_logs[n - 1][found].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter or a model."""
        words = _words((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        if len(self.cache) > self.max_cached:
            self.cache.clear()
        total = np.zeros(len(self.languages))
        known: dict[int, int] = {}
        for word, times in Counter(words).items():
            if (place := self.words.get(word)) is not None:
                known[place] = times
                continue
            scores = self.cache.get(word)
            if scores is None:
                scores = self.cache[word] = self.unseen_scores(word)
            total += times * scores
        if known:
            total += np.array([*known.values()], float) @ self.word_logs[[*known]]
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_documents: int = 20_000, max_words: int = 60_000) -> LanguageModel:
    """Learn the languages of ``labelled``; rows without a language are ignored.

    Fitted on about ``max_documents`` of the rows and their ``max_words`` most
    frequent words. Without any labelled text, the model knows no language.
    """
    rows = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = about(rows, "id", max_documents).select("lang", words.alias("word")).groupBy("word", "lang").count()
    table = (
        counted.groupBy("word")
        .agg(F.sum("count").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by"))
        .orderBy(F.desc("total"), "word")
        .limit(max_words)
        .select("word", "by")
        .collect()
    )
    languages = sorted({lang for row in table for lang in row["by"]})
    counts = np.array([[row["by"].get(lang, 0) for lang in languages] for row in table], float).reshape(len(table), len(languages))
    return LanguageModel(languages, [row["word"] for row in table], counts)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score`` (0 to 1); existing ones are replaced.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("lang_pred", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("lang_pred.lang"), "lang_score": F.col("lang_pred.score")})
