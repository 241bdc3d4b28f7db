"""Writers: versioned tables, keyed stores, JSON sets and CSV reports.

A versioned table is a folder of complete versions, ``<base>/version=N``; a
version counts once its ``_SUCCESS`` marker exists, and readers take the
highest such version.  A new version is written beside the old one, so a
failed write leaves the previous version current.  Plain Parquet has no
MERGE, so upserts compute the next version and write it whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.session import written

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _version_dirs(spark: SparkSession, base: str) -> list[tuple[int, str, bool]]:
    """(version, path, committed) for every version folder under ``base``."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            number = name[len(VERSION_PREFIX):].split("-", 1)[0]
            if not number.isdigit():
                continue
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            out.append((int(number), status.getPath().toString(), bool(fs.exists(marker))))
    return sorted(out)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under ``base`` whose write completed."""
    return sorted({v for v, _, ok in _version_dirs(spark, base) if ok})


def current_version_path(spark: SparkSession, base: str) -> str | None:
    committed = [(v, p) for v, p, ok in _version_dirs(spark, base) if ok]
    return max(committed)[1] if committed else None


def read_current(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The current version of a versioned table, or an empty table with ``schema``."""
    path = current_version_path(spark, base)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_all_versions(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """Rows of every committed version (for append-only tables with one version per batch)."""
    paths = sorted({p for v, p, ok in _version_dirs(spark, base) if ok})
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _fresh(path: str) -> str:
    return f"{path.rstrip('/')}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, base: str, version: int | None = None, fmt: str = "parquet",
                  partition_by: str | None = None, **options) -> str:
    """Write ``df`` as a new complete version and return its path.

    Every write goes to a new folder, so nothing stored is ever overwritten
    or deleted; readers take the highest committed version.  With an explicit
    ``version`` that is already committed the write is skipped, so replaying
    the same step changes nothing.
    """
    spark = df.sparkSession
    dirs = _version_dirs(spark, base)
    if version is None:
        version = (max(v for v, _, _ in dirs) + 1) if dirs else 0
    elif any(v == version and ok for v, _, ok in dirs):
        return [p for v, p, ok in dirs if v == version and ok][0]
    path = _fresh(f"{base.rstrip('/')}/{VERSION_PREFIX}{version:012d}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    return path


def write_keyed(df: DataFrame, base: str, key: str, schema: StructType,
                order: tuple[str, ...] = ("fetched_at", "page_id")) -> str:
    """Keep one row per key across runs, the one that is greatest by ``order`` wherever it came from.

    Winners are chosen by key and order alone, so whole rows are moved once at
    most.  ``df`` is read twice; its rows differ in ``key`` or ``order``.
    """
    stored = read_current(df.sparkSession, base, schema).select(*schema.fieldNames())
    place = F.struct(*order)
    chances = stored.select(F.col(key).alias("_key"), place.alias("best"), F.lit(False).alias("incoming")).unionByName(
        df.select(F.col(key).alias("_key"), place.alias("best"), F.lit(True).alias("incoming")))
    winners = written(chances.groupBy("_key").agg(F.max(F.struct("best", "incoming")).alias("row")).select("_key", "row.*"))

    def winning(rows: DataFrame, incoming: bool) -> DataFrame:
        own = winners.filter(F.col("incoming") == incoming)
        return rows.join(own, F.col(key).eqNullSafe(F.col("_key")) & place.eqNullSafe(F.col("best")), "left_semi")

    return write_version(winning(stored, False).unionByName(winning(df.select(*schema.fieldNames()), True)), base)


def record_json(columns: list[str]) -> Column:
    """The ``columns`` of a post record as one JSON object, NULLs included.

    ``raw_jsonld``, if among them, holds JSON texts, which are nested as the values they are.
    """
    flat = F.to_json(F.struct(*[c for c in columns if c != "raw_jsonld"]), {"ignoreNullFields": "false"})
    if "raw_jsonld" not in columns:
        return flat
    nested = F.concat(F.lit('{"raw_jsonld":['), F.array_join("raw_jsonld", ","), F.lit("],"))
    return F.concat(nested, F.substring(flat, 2, F.length(flat)))


def write_json_set(df: DataFrame, base: str, partition_by: str | None = None) -> str:
    """Write a run's records as one set of JSON lines; the newest set replaces the previous run's for readers."""
    record = record_json([c for c in df.columns if c != partition_by]).alias("record")
    return write_version(df.select(record, *[partition_by] if partition_by else []), base, fmt="text", partition_by=partition_by)


def write_csv_report(df: DataFrame, base: str, partition_by: str | None = None) -> str:
    """Export a report as CSV with a header row and every field quoted (a new version per export)."""
    return write_version(df, base, fmt="csv", partition_by=partition_by, header="true", quoteAll="true", escape='"')


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet to a new folder next to ``path`` (a unique suffix is added) and return it."""
    target = _fresh(path)
    df.write.mode("errorifexists").parquet(target)
    return target
