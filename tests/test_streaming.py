"""Streaming ingest: any batching, arrival order and restarts give the batch result."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from postlake.operators import extract as X
from postlake.plans import jobs
from postlake.sources import tables as T
from postlake.streaming.ingest import ingest_page_stream, parse_page_stream


def land(spark, root, folder, buckets, parts=4):
    """Write the stored pages of the given storage-time buckets as new files, as pages land over time."""
    pages = T.crawled_pages(spark, root)
    ranked = pages.withColumn("bucket", F.ntile(parts).over(Window.orderBy("stored_at", "page_id")))
    for b in buckets:
        ranked.filter(F.col("bucket") == b).drop("bucket").coalesce(1).write.parquet(f"{folder}/part={b:03d}")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_parse_equals_batch_parse_across_restart(spark, small_root, out_dir):
    folder = os.path.join(out_dir, "landing")
    land(spark, small_root, folder, [1, 2])
    first = parse_page_stream(spark, f"{folder}/part=*", out_dir, files_per_batch=1)
    assert first.count() < X.parse_posts(X.usable(T.crawled_pages(spark, small_root))).count()
    land(spark, small_root, folder, [3, 4])
    streamed = parse_page_stream(spark, f"{folder}/part=*", out_dir, files_per_batch=1)
    batch = jobs.parse_posts_standard(spark, small_root)
    assert rows(streamed.select(*X.POST_COLUMNS)) == rows(batch)


def test_restart_without_new_pages_changes_nothing(spark, small_root, out_dir):
    folder = os.path.join(out_dir, "landing")
    land(spark, small_root, folder, [1, 2, 3, 4])
    master_path = T.table_path(small_root, "master_posts")
    first = rows(ingest_page_stream(spark, f"{folder}/part=*", master_path, out_dir, files_per_batch=2))
    again = rows(ingest_page_stream(spark, f"{folder}/part=*", master_path, out_dir, files_per_batch=2))
    assert again == first
