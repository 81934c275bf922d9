"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, data_dir)``, reads whole tables (``documents.parquet``
and others) and returns digests or decisions rather than copies of the texts.
Jobs that tokenise read the vocabulary files in ``tokenizer_dir``, by default
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockline.llm import (
    byte_bpe,
    byte_level,
    exact_dedup,
    language,
    lexical_search,
    metric_search,
    near_dedup,
    packing,
    personal_data,
    phrases,
    secret_scan,
    simhash,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all texts equal up to white space."""
    return exact_dedup.resolve_copies(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token IDs, and the digest of the bytes they decode to."""
    tokens = byte_level.read_rank_file(_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), tokens).select(
        "doc_id",
        byte_bpe.n_ids(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, as one row per piece."""
    tokens = byte_level.read_tokenizer_json(_vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return packing.pack(_table(spark, data_dir, "documents"), tokens).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products with all other vectors, for every fiftieth vector ID."""
    return metric_search.top_scores(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _remainder(divisor: int):
    """The remainder of a hash of the document ID, which decides what models learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state theirs."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    model = language.fit(docs.filter(~held_out))
    slim = docs.select("doc_id", "text", held_out.alias("held_out"))
    return language.identify(slim, model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _remainder(3) == 1
    labels = _table(spark, data_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs.withColumn("held_out", held_out), model)
    predicted = (F.col("toxicity") >= 0.7).cast("int")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), predicted.alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    return secret_scan.summary(secret_scan.find_secrets(_table(spark, data_dir, "documents")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the personal data in every document, and of the words that reveal it."""
    return personal_data.summary(personal_data.find_personal_data(_table(spark, data_dir, "documents")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share four fifths of their two-word shingles, for every document."""
    return near_dedup.near_copies(_table(spark, data_dir, "documents"), words=2)


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similarity fingerprint of every document and the group of documents whose fingerprints nearly agree."""
    return simhash.near_copies(_table(spark, data_dir, "documents"))


def typical_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
