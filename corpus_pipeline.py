"""From raw documents to training tokens: keep good texts, cut repeats and leaks, encode.

Every stage takes (spark, docs, root), where ``root`` holds the tables of labels
and benchmark items, and works on all documents that the stage before it kept.
"""

from pyspark.sql import DataFrame, SparkSession

from postlake.llm import bpe, decontamination, line_dedup, quality, simhash
from postlake.session import written

STAGES = [
    ("quality", quality.good_documents),
    ("repeated lines", line_dedup.without_repeated_lines),
    ("near duplicates", simhash.first_of_each_group),
    ("benchmark leaks", decontamination.without_leaks),
    ("tokens", bpe.tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root))
    return docs
