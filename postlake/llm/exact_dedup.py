"""Exact duplicates: documents whose texts are equal apart from white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """The 128-bit hash that brings equal texts together."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per document, naming the document that stays of those with an equal text.

    Texts are equal when the same characters remain without space and the
    characters 0x09 to 0x0D; NULL counts as empty.  Of equal texts the one with
    the most characters as stored stays, then the smallest doc_id.  Returns
    doc_id, keep_id, group_size, kept and text_sha256 (of the text without
    white space).  Rows that repeat the id that stays are all kept; a group
    without any id has a NULL keep_id, and none of its rows is kept.

    Rows are grouped by ``hash_text`` and by the text itself, so texts that only
    share a hash stay apart.  Each task first reduces its own copies to one row
    per text.  The groups are found again by hash alone, and by digest as well
    where a hash turned out to have several texts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.length("text").alias("size"),
                         F.regexp_replace("text", r"[ \t-\r]+", "").alias("body"))
    texts = texts.select("doc_id", "size", "body", hash_text(F.col("body")).alias("hash"))
    # The longest text wins, then the smallest id; a row without an id only where all lack one.
    best = F.max(F.struct(F.col("doc_id").isNotNull(), "size", (-F.col("doc_id")).alias("id")))
    groups = (texts.groupBy("hash", "body").agg(F.count("*").alias("group_size"), best.alias("best"))
              .select("hash", "group_size", (-F.col("best.id")).alias("keep_id"), F.sha2("body", 256).alias("text_sha256")))
    rows = texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    return (rows.join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which stored documents repeat another one exactly, and which copy stays."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
