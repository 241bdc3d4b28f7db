"""How the session deals rows to partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which jobs deal their groups by."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
