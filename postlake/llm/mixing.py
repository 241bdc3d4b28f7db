"""Mixing the sources of a corpus to target weights along a curriculum.

Each source has a weight that changes over the training run.  The mean of its
weight sets how many words the source gives; the course of the weight sets when
they come.  A source that is too small for its share is repeated, up to a limit,
and what it still lacks is shared among the others.

The documents of a source are laid end to end in a random order, once per
repetition.  The integral of the weight schedule says how many of these words are
due at any time; its inverse turns a document's place in the row into a time, and
sorting all copies by time gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.storage import shuffle_partitions
from postlake.session import work_dir, written

# Weights at the start, in the middle and at the end of training, dealt to the sources in turn.  Their means
# are 5, 2 and 1: the large share comes early, the small one late.
SCHEDULES = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))
MAX_REPEATS = 3
SEED = 42

_WORDS = r"[^\x20\x09-\x0D]+"


def _mean(weights: Sequence[float]) -> float:
    """The mean of a weight that runs in straight lines between equally spaced times."""
    return (sum(weights) - (weights[0] + weights[-1]) / 2) / (len(weights) - 1)


def source_targets(sizes: DataFrame, means: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with ``schedule``, the number of the source's schedule, and ``target``, its words in the mix.

    Sources in code point order, NULL last, take the schedules in turn.  All
    targets together are as many words as all sources hold.  A target is the
    source's weight times a common level, or ``max_repeats`` times its size where that
    is less.  Sources that reach this limit are those with the least size for
    their weight, so the level follows from running sums in this order.
    """
    mean = F.element_at(F.array(*map(F.lit, means)), F.col("schedule") + 1)
    everything = Window.partitionBy()  # a row per source
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_need = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (sizes.withColumn("schedule", F.pmod(F.row_number().over(by_name) - 1, F.lit(len(means))))
            .withColumns({"weight": mean, "most": max_repeats * F.col("source_size")})
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "schedule", "target"))


def due_time(share: Column, schedule: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The time, 0 to 1, at which ``share`` of a source's words are due.

    Between two given times the weight is a straight line from a to b, so the
    words due are a parabola, which is solved for the time.
    """
    times = F.lit(None).cast("double")
    for number, weights in enumerate(schedules):
        steps, due, time = len(weights) - 1, 0.0, F.lit(1.0)
        pieces = []
        for i, (a, b) in enumerate(zip(weights, weights[1:])):
            area = (a + b) / 2 / steps / _mean(weights)
            if area > 0:
                part = F.greatest((share - due) / area, F.lit(0.0))
                root = F.sqrt(F.greatest(F.lit(a * a) + (b * b - a * a) * part, F.lit(0.0)))
                within = F.when(part > 0, part * (a + b) / (a + root)).otherwise(0.0)
                pieces.append((due + area, (i + within) / steps))
            due += area
        for end, place in reversed(pieces):
            time = F.when(share < end, place).otherwise(time)
        times = F.when(schedule == number, time).otherwise(times)
    return times


def _with_places(docs: DataFrame) -> DataFrame:
    """``docs`` (source, chance, doc_id, size) with ``place``, the words of the source before each document in order of chance.

    Every source is cut into as many slices by chance as there are shuffle
    partitions, so that a large source is summed by many tasks.
    """
    slices = shuffle_partitions(docs.sparkSession)
    docs = written(docs.withColumn("slice", F.floor(F.col("chance") / 2.0**63 * slices).cast("int")))
    sums = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("slice").alias("part"),
                       F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "slice").orderBy("chance", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return (placed.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
            .withColumn("place", F.col("before") + F.col("inside")).drop("slice", "of", "part", "before", "inside"))


def _nearer(mixed: DataFrame, max_repeats: int) -> DataFrame:
    """``mixed`` with one copy more or less of one document per source, where that brings the source nearer to its target."""
    taken = F.sum(F.col("copies") * F.col("size"))
    misses = mixed.groupBy("of").agg((F.first("target") - taken).alias("miss")).withColumnRenamed("of", "missing")
    miss, size = F.col("miss"), F.col("size")
    change = F.greatest(F.struct((F.abs(miss) - F.abs(miss - size)).alias("gain"), (F.col("copies") < max_repeats).cast("int").alias("by")),
                        F.struct((F.abs(miss) - F.abs(miss + size)).alias("gain"), (-(F.col("copies") > 0).cast("int")).alias("by")))
    best = (mixed.join(misses, F.col("of").eqNullSafe(F.col("missing"))).withColumn("change", change)
            .filter("change.gain > 0 AND change.by <> 0").groupBy("of")
            .agg(F.max(F.struct("change.gain", "place", "change.by")).alias("best")).select(F.col("of").alias("changed"), "best"))
    here = (F.col("place") == F.col("best.place")) & (F.col("size") > 0)  # places of documents with words differ
    return (mixed.join(best, F.col("of").eqNullSafe(F.col("changed")), "left")
            .withColumn("copies", F.col("copies") + F.when(here, F.col("best.by")).otherwise(0)).drop("changed", "best"))


def training_order(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, max_repeats: int = MAX_REPEATS,
                   seed: int = SEED) -> DataFrame:
    """The copies of all documents in training order, then the documents that the mix leaves out.

    ``docs`` has doc_id, text and source; other columns are left out.  Returns
    (position, copy, copies, doc_id, source, size, source_size, target), range-partitioned and
    sorted by ``position``, the time from 0 to 1 at which the copy is due.
    A document has ``copies`` rows, numbered from 0 by ``copy``; one that is
    left out has a single row without position.  ``size`` counts words: runs of
    characters other than ASCII white space.

    A copy is in the mix when its middle word is within the source's target, so
    a source misses its target by half a document at most; then one document
    is taken once more or less often if that comes nearer.  The order depends
    on ``seed``, ids and texts alone.  NULL sources are a source of their own; NULL and empty
    texts have size 0 and are never needed to reach a target, but keep their place.
    """
    sized = docs.select("source", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("chance"), F.col("doc_id"),
                        F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long").alias("size"))
    placed = written(_with_places(sized))
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, [_mean(s) for s in schedules], max_repeats).withColumnRenamed("source", "of")
    mixed = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    # Middles of the copies lie one source size apart; those below the target are in the mix.
    middle = F.col("place") + F.col("size") / 2
    copies = F.greatest(F.ceil((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    mixed = written(mixed.withColumn("copies", F.least(F.coalesce(copies, F.lit(0)), F.lit(max_repeats)).cast("int")))
    mixed = _nearer(mixed, max_repeats)
    numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array(F.lit(0)))
    mixed = mixed.withColumn("copy", F.explode(numbers))
    share = (F.col("copy") * F.col("source_size") + middle) / F.col("target")
    position = F.when(F.col("copies") > 0, due_time(share, F.col("schedule"), schedules))
    order = (F.col("position").asc_nulls_last(), "chance", "doc_id", "copy")
    return (mixed.withColumn("position", position).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("position", "copy", "copies", "doc_id", "source", "size", "source_size", "target"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each stored document the mix takes, read back from the written training order."""
    order = training_order(spark.read.parquet(f"{root}/documents.parquet"))
    path = f"{work_dir(spark)}/training_order"
    order.write.parquet(path)
    return spark.read.schema(order.schema).parquet(path).filter("copy = 0").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
