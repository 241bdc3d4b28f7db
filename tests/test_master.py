"""Master table: row shapes, upsert by URL, load checks and the key audit.

Master rows below are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql.types import LongType, StructField, StructType, TimestampType
from postlake.plans import jobs
from postlake.sources import tables as T

COLS = T.MASTER_COLUMNS


def master_of(spark, rows):
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, T.MASTER)


def incoming_of(spark, rows):
    schema = StructType(T.MASTER.fields + [StructField("fetched_at", TimestampType()), StructField("page_id", LongType())])
    full = [tuple(r.get(c) for c in COLS) + (r["fetched_at"], r["page_id"]) for r in rows]
    return spark.createDataFrame(full, schema)


def by_url(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.url, []).append(r.asDict())
    return out


def test_master_rows_images_are_json(spark, small_root):
    rows = jobs.master_rows(spark, small_root, shape="app").collect()
    assert all(isinstance(json.loads(r.images), list) for r in rows)
    assert all(r.likes is not None and r.reposts is not None for r in rows)


def test_missing_master_reads_empty(spark, out_dir):
    assert T.read_master(spark, f"{out_dir}/no-master.parquet").count() == 0


def test_corrupt_master_fails(spark, out_dir):
    path = os.path.join(out_dir, "master.parquet")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as f:
        f.write("not parquet")  # made-up broken file for the test
    with pytest.raises(Exception):
        T.read_master(spark, path).collect()
