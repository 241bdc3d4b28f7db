"""Numbering rows within a key in order, with the previous row's values, without hot-key tasks.

A plain window partitioned by the key sends every row of a key to one task;
when one key holds a large share of the rows that task does all the work.
Here rows are range-partitioned on (key, order...), so a hot key spans several
partitions.  Each (partition, key) run is numbered locally; a small summary per
run (row count and last values) then gives each run its offset and the values
that precede it, and is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.session import written


def latest_rows(rows: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """The row with the greatest ``order`` for every ``key``, rows without a key left out.

    The winners are found from these columns alone, so whole rows are moved
    once at most, and not at all while the winners are few.  ``rows`` is read
    twice and should be a stored table; rows equal in ``key`` and ``order`` all stay.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    best = written(keyed.groupBy(key).agg(F.max(F.struct(*order)).alias("best")))
    winner = best.select(F.col(key).alias("_key"), "best")
    return keyed.join(winner, (F.col(key) == F.col("_key")) & F.struct(*order).eqNullSafe(F.col("best")), "left_semi")


def sequence_within_key(df: DataFrame, key: str, order: tuple[str, ...], carry: tuple[str, ...] = (),
                        partitions: int | None = None) -> DataFrame:
    """Add ``seq_no`` (1-based position of the row within its key by ``order``) and
    ``prev_<c>`` (the value of ``c`` on the previous row of the same key, NULL for the first).

    ``order`` must make rows of a key unique (end it with a unique id).
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id())
    local_w = Window.partitionBy("_part", key).orderBy(*order)
    local = ranged.withColumn("_local_no", F.row_number().over(local_w))
    for c in carry:
        local = local.withColumn(f"_local_prev_{c}", F.lag(c).over(local_w))
    # The numbered rows feed both the run summary and the final join.  They are written first, since
    # range borders may differ when they are computed again.
    local = written(local)

    last = F.max_by(F.struct(*carry), F.col("_local_no")) if carry else F.lit(None)
    runs = local.groupBy("_part", key).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    run_w = Window.partitionBy(key).orderBy("_part")
    runs = runs.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(run_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_before", F.lag("_last").over(run_w))

    joined = local.join(runs.select("_part", key, "_offset", "_before"), ["_part", key])
    out = joined.withColumn("seq_no", F.col("_local_no") + F.col("_offset"))
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_local_no") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_local_prev_{c}")),
        )
    return out.drop("_part", "_local_no", "_offset", "_before", *[f"_local_prev_{c}" for c in carry])
