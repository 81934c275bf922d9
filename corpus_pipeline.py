"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns they came with; the last returns the pieces of the sequences.
``run`` writes the result of each stage before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockline.llm import byte_level, exact_dedup, language, near_dedup, packing, personal_data
from stockline.llm.selection import by_id
from stockline.session import stage, unstage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; it is learned from those that state theirs."""
    found = language.identify(docs, language.fit(docs))
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= 0.5)).select(*docs.columns)


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, however its white space is set."""
    return _without_copies(docs, exact_dedup.resolve_copies(docs))


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word sequences."""
    return _without_copies(docs, near_dedup.near_copies(docs))


def _without_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    dropped = stage(decisions.filter(~F.col("kept")).select("doc_id"), "dropped")
    return by_id(docs, dropped, keep=False).select(*docs.columns)


def personal_data_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced."""
    clean = personal_data.sanitise(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, cut into sequences of equal length."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, byte_level.read_tokenizer_json(vocabulary))


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies_removed),
    ("near copies", near_copies_removed),
    ("personal data", personal_data_removed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES[:-1]:
        kept = stage(apply(spark, docs, sf_dir), "stage")
        if docs is not read:
            unstage(docs)
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
