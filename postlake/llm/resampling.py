"""Importance resampling: draw the documents that read most like a target collection.

Documents and target texts are seen as bags of hashed word runs.  A bucket's gain
is the log ratio of its share among the target's runs to its share among the
corpus's runs; a document's weight is the sum of the gains of its runs.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement in proportion to their importance.

Counting and scoring work on arrays of whole text slices.  The highest scores are
found by parallel sorting by regular sampling: sorted runs give regular samples,
the samples give the borders of score ranges, each range is sorted by itself, and
the sizes of the ranges before it turn its row numbers into ranks.
"""

from __future__ import annotations

import bisect
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.storage import shuffle_partitions
from postlake.llm.words import Words, find_words, slices, text_bytes
from postlake.session import written

BUCKETS = 10_000
LONGEST_RUN = 3  # words
MIN_WORDS = 20
PERCENT = 5
SEED = 42

# A sorted run gives 64 to 128 samples, so a range holds at most a 64th of the rows more than its share.
RUN_SAMPLES = 64
# Words longer than this are hashed one by one.
LONG_WORD = 64

_POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest power first


# -- word runs and their hashes -----------------------------------------------------------

def _folded_bytes() -> np.ndarray:
    """Letters A-Z as a-z; everything in ASCII but letters and digits as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    for low, high in ((0x00, 0x30), (0x3A, 0x41), (0x5B, 0x61), (0x7B, 0x80)):
        table[low:high] = 0x20
    return table


_FOLDED = _folded_bytes()


def _folded(texts: pa.Array) -> pa.Array:
    """The same texts in lower case with spaces between words, byte for byte."""
    data, bounds = text_bytes(texts)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(_FOLDED[data])])


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of each byte, and for n up to LONG_WORD the effect of n more bytes on each byte of a CRC."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(_POLYNOMIAL), byte >> 1)
    moved = np.empty((LONG_WORD + 1, 4, 256), dtype=np.uint32)
    moved[0] = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for n in range(LONG_WORD):
        moved[n + 1] = byte[moved[n] & 0xFF] ^ (moved[n] >> 8)
    return byte, moved


def _word_crcs(words: Words) -> np.ndarray:
    """CRC-32 of every word, one byte position of all words at a time."""
    byte, _ = _crc_tables()
    sizes = words.ends - words.starts
    crcs = np.full(len(sizes), 0xFFFFFFFF, dtype=np.uint32)
    by_size = np.argsort(-sizes, kind="stable")
    n_longer = np.searchsorted(-sizes[by_size], -np.arange(LONG_WORD))  # how many words have more than i bytes
    for i, n in enumerate(n_longer.tolist()):
        if not n:
            break
        rest = by_size[:n]
        crc = crcs[rest]
        crcs[rest] = byte[(crc ^ words.data[words.starts[rest] + i]) & 0xFF] ^ (crc >> 8)
    crcs ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        crcs[i] = zlib.crc32(words.data[words.starts[i]:words.ends[i]])
    return crcs


def _moved(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What texts with these CRCs add to the CRC of a longer text that goes on for ``sizes`` bytes."""
    _, moved = _crc_tables()
    crcs = crcs.copy()
    while (far := sizes > LONG_WORD).any():
        crcs[far] = _moved(crcs[far], np.full(int(far.sum()), LONG_WORD))
        sizes = np.where(far, sizes - LONG_WORD, sizes)
    parts = [moved[sizes, i, (crcs >> np.uint32(8 * i)) & 0xFF] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def run_buckets(texts: pa.Array, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Per run length: the words, the index of each run's first word, and the run's bucket.

    A bucket is the CRC-32 of the run's words, joined by single spaces, modulo
    ``buckets``.  It is put together from the CRCs of the words.
    """
    words = find_words(_folded(texts))
    crcs, sizes = _word_crcs(words), words.ends - words.starts
    byte, _ = _crc_tables()
    row_end = np.repeat(words.first[1:], np.diff(words.first))
    starts, runs = np.arange(len(crcs)), crcs
    for length in range(1, longest + 1):
        if length > 1:
            going_on = starts + length <= row_end[starts]
            starts, runs = starts[going_on], runs[going_on] ^ np.uint32(0xFFFFFFFF)
            spaced = byte[(runs ^ 0x20) & 0xFF] ^ (runs >> 8) ^ np.uint32(0xFFFFFFFF)
            last = starts + length - 1
            runs = _moved(spaced, sizes[last]) ^ crcs[last]
        yield words, starts, runs % np.uint32(buckets)


# -- gains and scores ---------------------------------------------------------------------

def run_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> list[int]:
    """How many word runs of all ``texts`` fall into each bucket; NULL texts have none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                for _, _, found in run_buckets(part, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = [0] * buckets
    for row in rows.collect():  # at most one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus, one added to each count."""
    all_corpus, all_target = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus, target, strict=True)], dtype=np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; ``n_features`` counts its word runs."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                n_features, weight = np.zeros((2, len(part)), dtype=np.int64)
                for words, starts, found in run_buckets(part, longest, len(sent.value)):
                    sums = np.concatenate(([0], np.cumsum(sent.value[found])))
                    rows = np.searchsorted(starts, words.first)
                    n_features += np.diff(rows)
                    weight += np.diff(sums[rows])
                yield pa.record_batch([batch.column(0).slice(at, len(part)), pa.array(np.diff(words.first)), pa.array(n_features),
                                       pa.array(weight)], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> F.Column:
    """Thousandths of a Gumbel-distributed number that depends on ``seed`` and doc_id alone."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")


# -- sorting by regular sampling ------------------------------------------------------------

_ORDER = ("down", "doc_id", "n_features")


def _regular_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every n-th row of a sorted run with n as ``rows``; n doubles as the run turns out longer."""
    kept, step, row = [], 1, 0
    for batch in batches:
        for at in range(-row % step, len(batch), step):
            if (row + at) % step == 0:
                kept.append(batch.slice(at, 1))
            if len(kept) == 2 * RUN_SAMPLES:
                kept, step = kept[::2], 2 * step
        row += len(batch)
    for sample in kept:
        yield pa.record_batch([*sample.columns, pa.array([step], pa.int64())], names=[*_ORDER, "rows"])


def _sort_key(down: int, doc_id: int | None, n_features: int) -> tuple:
    return down, doc_id is not None, doc_id or 0, n_features


def range_borders(rows: DataFrame, ranges: int) -> list[tuple]:
    """Sort keys that cut ``rows`` into about equal ranges.

    The driver gets at most 2 * RUN_SAMPLES samples of each partition.
    """
    runs = rows.select(*_ORDER).sortWithinPartitions(*_ORDER)
    samples = runs.mapInArrow(_regular_samples, "down long, doc_id long, n_features long, rows long").collect()
    samples = sorted((_sort_key(*s[:3]), s.rows) for s in samples)
    total, before, borders = sum(n for _, n in samples), 0, []
    for key, n in samples:
        if before * ranges >= total * (len(borders) + 1):
            borders.append(key)
        before += n
    return borders


def ranked(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the drawn documents in falling order of score, else NULL.

    ``percent`` of the documents with ``min_words`` words or more are drawn,
    rounded down.  Equal scores go by doc_id, a NULL id first.
    """
    spark = scored.sparkSession
    entered = F.col("n_words") >= min_words
    scored = scored.withColumn("down", -F.col("score"))
    sent = spark.sparkContext.broadcast(range_borders(scored.filter(entered), shuffle_partitions(spark)))

    def range_of(down: pa.Array, doc_id: pa.Array, n_features: pa.Array) -> pa.Array:
        keys = map(_sort_key, down.to_pylist(), doc_id.to_pylist(), n_features.to_pylist())
        return pa.array([bisect.bisect_right(sent.value, key) for key in keys], pa.int32())

    placed = written(scored.withColumn("range", F.when(entered, F.arrow_udf(range_of, "int")(*_ORDER))))
    sizes = {r["range"]: r["count"] for r in placed.filter(entered).groupBy("range").count().collect()}  # one row per range
    n_drawn, before, offsets = percent * sum(sizes.values()) // 100, 0, []
    for number in sorted(sizes):
        if before < n_drawn:
            offsets.append((number, before))
        before += sizes[number]
    offsets = F.broadcast(spark.createDataFrame(offsets, "range int, before long"))  # one row per range
    place = F.row_number().over(Window.partitionBy("range").orderBy(*_ORDER)) + F.col("before")
    top = placed.join(offsets, "range").withColumn("rank", place.cast("long"))
    top = top.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = placed.join(offsets, "range", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return top.select(*scored.columns, "rank").union(rest.select(*scored.columns, "rank")).drop("down")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Every document with its weight, its noisy score and, if it is drawn, its rank.

    ``docs`` has doc_id and text, ``target`` has text; other columns are left
    out.  Words are runs of letters and digits in lower case, where every
    character outside ASCII counts as a letter.  Returns doc_id, n_words,
    n_features, weight, score and rank.  NULL and empty texts weigh 0.  Rows
    that repeat an id share their noise, and each is ranked.  An empty target
    or corpus is allowed.
    """
    gains = bucket_gains(run_counts(docs, longest, buckets), run_counts(target, longest, buckets))
    scored = written(weighted(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed)))
    return ranked(scored, percent, min_words)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents with their likeness to benchmark texts; a twentieth of the longer ones is drawn."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
