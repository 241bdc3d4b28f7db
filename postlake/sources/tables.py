"""Declared schemas and readers for the stored tables.

Every table is read with its declared schema, never inferred, so a drifting
file fails loudly instead of silently changing types.  Each stored table is
one Parquet dataset ``<root>/<name>.parquet``; column pruning and filter
pushdown reach the Parquet scan because every reader returns a plain scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, B, TS, D, BIN = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType(), DateType(), BinaryType()


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in cols])


CRAWLED_PAGES = _schema(
    ("page_id", L), ("fetched_url", S), ("source_file", S), ("status", I),
    ("fetched_at", TS), ("stored_at", TS), ("raw_html", BIN),
)
SEARCH_RESPONSES = _schema(
    ("response_id", L), ("campaign_id", L), ("query", S), ("requested_at", TS), ("body", S),
)
CAMPAIGNS = _schema(
    ("campaign_id", L), ("mode", S), ("site", S), ("event_keywords", S), ("companies", S),
    ("post_urls", S), ("only_company", B), ("filter_companies", S), ("filter_slugs", S),
    ("start_date", D), ("end_date", D), ("results_per_search", I), ("created_at", TS),
)
MASTER = _schema(
    ("url", S), ("title", S), ("author", S), ("content", S), ("likes", L), ("comments", L),
    ("date_published", S), ("images", S), ("shared_url", S), ("description", S),
    ("source_file", S), ("raw_jsonld_present", B), ("reposts", L), ("fetched_url", S),
)
# The master that runs leave behind also names the last run that wrote each row; NULL: stored before any run.
RUN_MASTER = StructType([*MASTER.fields, StructField("last_run", S)])
RECORD_FILES = _schema(("file_name", S), ("saved_at", TS), ("body", S))

SCHEMAS = {
    "crawled_pages": CRAWLED_PAGES,
    "search_responses": SEARCH_RESPONSES,
    "campaigns": CAMPAIGNS,
    "master_posts": MASTER,
    "record_files": RECORD_FILES,
}

MASTER_COLUMNS = tuple(MASTER.fieldNames())


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table by name from a root folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def crawled_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawled_pages")


def search_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaigns")


def record_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "record_files")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_master(spark: SparkSession, path: str, schema: StructType = MASTER) -> DataFrame:
    """The master table at ``path``; a missing master reads as an empty table, a missing column as NULL.

    A master that exists but cannot be read fails the job rather than being
    treated as empty and overwritten later.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def html_files(pages: DataFrame) -> DataFrame:
    """The folder's HTML files: rows with a file name ending in '.html' in any letter case.

    Empty or NULL bodies are kept and read as empty text.  Fetched rows (no
    file name) are not part of the folder.
    """
    return pages.filter(F.col("source_file").isNotNull() & F.lower("source_file").endswith(".html"))
