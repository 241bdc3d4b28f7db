"""Structured Streaming ingest of stored pages.

Two streams read the page store as files arrive (``readStream`` over Parquet,
processed in storage order with ``trigger(availableNow=True)`` for catch-up
runs or a processing-time trigger for continuous ones):

* ``parse_page_stream`` appends each micro-batch's parsed posts to a posts
  table, one folder per batch id.  A batch whose folder is already committed
  is skipped, so a replay after a restart never duplicates pages.
* ``ingest_page_stream`` folds each micro-batch into the master by URL and
  commits the result as master version ``batch id + 1``.  The master keeps,
  per URL, the fetch order (fetched_at, page_id) of its winning row, and an
  incoming row replaces it only if it is a later fetch, so late-arriving pages
  never overwrite newer ones and any batching gives the same final master.

Progress lives in the checkpoint folder; both sinks are idempotent per batch id,
which together give exactly-once results across stops and restarts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from postlake.operators import extract as X
from postlake.operators import master as MS
from postlake.sources import sinks as SK
from postlake.sources import tables as T

ORDER_COLS = ("seen_fetched_at", "seen_page_id")
STATE = StructType(T.MASTER.fields + [StructField("seen_fetched_at", TimestampType()),
                                      StructField("seen_page_id", LongType())])


def page_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Pages as a stream from a Parquet folder (or a single Parquet file), with the declared schema."""
    reader = spark.readStream.schema(T.CRAWLED_PAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, source):
        reader = reader.option("pathGlobFilter", posixpath.basename(source))
        source = posixpath.dirname(source)
    return reader.parquet(source)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = SK._fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def parse_page_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse pages as they land into an append-only posts table; returns the table after catching up."""
    posts_base = f"{out}/stream_posts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in SK.committed_versions(batch.sparkSession, posts_base):
            return
        SK.write_version(X.parse_posts(X.usable(batch)).select(*X.POST_COLUMNS), posts_base, batch_id)

    _run(page_stream(spark, source, files_per_batch), handle, f"{out}/stream_posts_checkpoint")
    schema = X.parse_posts(X.usable(spark.createDataFrame([], T.CRAWLED_PAGES))).select(*X.POST_COLUMNS).schema
    return SK.read_all_versions(spark, posts_base, schema)


def _initial_state(spark: SparkSession, master_path: str) -> DataFrame:
    master = T.read_master(spark, master_path)
    return master.select(*T.MASTER_COLUMNS, F.lit(None).cast("timestamp").alias("seen_fetched_at"),
                         F.lit(None).cast("bigint").alias("seen_page_id"))


def batch_rows(pages: DataFrame) -> DataFrame:
    """Keyword-shaped master rows of a batch's usable pages, with their fetch order."""
    posts = X.parse_posts(X.usable(pages))
    posts = posts.withColumn("url", F.coalesce(F.nullif(F.col("url"), F.lit("")), F.col("fetched_url")))
    return MS.master_rows(posts, "keyword", keep=("fetched_at", "page_id")).withColumn(
        "seen_fetched_at", F.col("fetched_at")).withColumn("seen_page_id", F.col("page_id"))


def fold_batch(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The next master state after folding one batch's rows (see ``batch_rows``) into ``state``.

    Per URL only an incoming fetch later than the one that produced the stored
    row may replace it, so the order pages arrive in does not matter.
    """
    seen = state.filter(F.col("url").isNotNull() & F.col("seen_page_id").isNotNull()).groupBy("url").agg(
        F.max(F.struct("seen_fetched_at", "seen_page_id")).alias("seen")
    )
    newer = rows.join(seen, "url", "left").filter(
        F.col("url").isNull() | F.col("seen").isNull() | (F.struct("fetched_at", "page_id") > F.col("seen"))
    ).drop("seen")
    return MS.upsert(state, newer, "keyword", columns=tuple(STATE.fieldNames()), extra_in_shape=ORDER_COLS)


def ingest_page_stream(spark: SparkSession, source: str, master_path: str, out: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Fold streamed pages into the master by URL; returns the master after catching up."""
    state_base = f"{out}/stream_master"
    if not SK.committed_versions(spark, state_base):
        SK.write_version(_initial_state(spark, master_path), state_base, 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if batch_id + 1 in SK.committed_versions(s, state_base):
            return
        state = SK.read_current(s, state_base, STATE)
        rows = batch_rows(batch)
        SK.write_version(fold_batch(state, rows), state_base, batch_id + 1)

    _run(page_stream(spark, source, files_per_batch), handle, f"{out}/stream_master_checkpoint")
    return SK.read_current(spark, state_base, STATE).select(*T.MASTER_COLUMNS)
