"""Exact deduplication of texts that ignores white space.

Copies are combined in three steps, so that a text with any number of copies
never gathers in one task: every input partition first keeps one survivor per
text, the survivors meet in salted groups, and the winners of the salts meet
last. All steps group by the whole text, not just by its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockline.session import stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def resolve_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64) -> DataFrame:
    """One row per row of ``docs``: which document stands for it.

    Texts are equal when they are identical without white space (space, tab,
    line feed, vertical tab, form feed, carriage return); null equals the empty
    text. Of equal texts the one with the most characters before that removal
    stays, then the one with the smallest ID. Rows that repeat an ID all count
    in ``group_size`` and share one decision. Other columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, where the
    digest is of the text without white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(bare, 256).alias("text_sha256"))

    survivors = (
        docs.select(
            bare.alias("bare"),
            F.struct((-F.length(text)).alias("shortness"), F.col(id_col).alias("id")).alias("rank"),
            F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
        )
        .withColumn("digest", F.sha2("bare", 256))
        .groupBy("digest", "bare", "salt")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("size"))
    )
    texts = (
        survivors.repartition("digest")
        .groupBy("digest", "bare")
        .agg(F.min("rank").alias("rank"), F.sum("size").alias("size"))
    )
    clash = F.raise_error(F.lit("two different texts have the same SHA-256 digest"))
    groups = stage(
        texts.groupBy("digest")
        .agg(
            F.count("*").alias("texts"),
            F.min("rank.id").alias("keep_id"),
            F.sum("size").alias("size"),
        )
        .filter(F.when(F.col("texts") > 1, clash).otherwise(F.col("size") > 1))
        .select("digest", "keep_id", "size"),
        "copies",
    )
    # Both join sides are plain reads, so adaptive execution can split the rows of a hot text.
    in_group = F.col("digest").isNotNull()
    return rows.join(groups, rows.text_sha256 == groups.digest, "left").select(
        "doc_id",
        F.when(in_group, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.when(in_group, F.col("doc_id").eqNullSafe(F.col("keep_id"))).otherwise(True).alias("kept"),
        "text_sha256",
    )
