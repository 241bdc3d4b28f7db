"""Session settings the jobs assume, and the shared work folder.

Jobs run in UTC with ANSI mode on and adaptive query execution enabled, so
joins switch to broadcast only when a side is measured small at run time and
skewed shuffle partitions are split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Number of partitions to deal pages to before they are parsed; unset, pages are parsed where they are read.
# For tables of few files or row groups only, since page bodies are shuffled.
PARSE_PARTITIONS = "spark.postlake.parse.partitions"

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "8g",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Page bodies can reach 100 KB; keep Arrow batches to the markup pass modest.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str = "local[*]", app: str = "postlake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings above (used by tests and local runs)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config(PARSE_PARTITIONS, str(2 * shuffle_partitions))
    )
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """A fresh folder for this run's side outputs in shared storage.

    It lies under the cluster's checkpoint folder (``spark.checkpoint.dir``);
    when none is set, under the session's warehouse folder.  Jobs never write
    to machine-local temporary space.
    """
    base = shared_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/postlake-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if one is configured."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back.

    Later steps read the files instead of computing ``df`` again, a lost
    executor loses none of it, and the planner knows its size, so that a small
    table is broadcast to a large one.
    """
    path = f"{work_dir(df.sparkSession)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
