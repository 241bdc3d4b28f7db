"""Benchmark passages that leaked into training documents, also when reordered.

Documents and benchmark items that share a run of ``MIN_TILE`` words are
compared by greedy string tiling: the longest common run of words not yet used
in either text is marked, again and again, until no run of ``MIN_TILE`` words
is left.  The marked share of the item's words is its coverage, which does not
depend on the order in which its parts appear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import find_words, slices, window_hashes, window_starts, word_hashes
from postlake.session import written

MIN_TILE = 5
MIN_COVERAGE = 0.8
BLOCK_WORDS = 2_000_000

_MATCHES = "doc_id long, item_id long, coverage double, tiles array<struct<item_start: int, doc_start: int, length: int>>"


def plain_words(text):
    """Lower-cased text with everything but letters, digits and their marks turned into spaces."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")


def tiles(item: list, doc: list, min_tile: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in item, start in doc, length) of the marked runs, longest first.

    Runs of the current length are found by Karp-Rabin hashes of unmarked
    windows.  The length starts at the longest common run and falls to the
    longest one that is left, so each turn marks at least one run.
    """
    item_free, doc_free, found = [True] * len(item), [True] * len(doc), []

    def windows(words: list, free: list, n: int) -> Iterator[tuple[int, int]]:
        """(start, rolling hash) of each window of ``n`` unmarked words."""
        base, mod, value, run = 1_000_003, (1 << 61) - 1, 0, 0
        lead = pow(base, n, mod)
        for i, word in enumerate(words):
            if not free[i]:
                value = run = 0
                continue
            value = (value * base + hash(word)) % mod
            run += 1
            if run > n:
                value = (value - lead * hash(words[i - n])) % mod
            if run >= n:
                yield i - n + 1, value

    def common(n: int) -> list[tuple[int, int]]:
        """(start in item, start in doc) of equal unmarked windows, in order."""
        by_hash: dict[int, list[int]] = {}
        for i, value in windows(item, item_free, n):
            by_hash.setdefault(value, []).append(i)
        return sorted((i, j) for j, value in windows(doc, doc_free, n) for i in by_hash.get(value, ())
                      if item[i:i + n] == doc[j:j + n])

    high = min(len(item), len(doc))
    while high >= min_tile:
        low, starts = min_tile - 1, []
        while low < high:  # a common run of n words holds one of n - 1 words
            middle = (low + high + 1) // 2
            if pairs := common(middle):
                low, starts = middle, pairs
            else:
                high = middle - 1
        for i, j in starts:
            if all(item_free[i:i + low]) and all(doc_free[j:j + low]):
                item_free[i:i + low] = doc_free[j:j + low] = [False] * low
                found.append((i, j, low))
        if not starts:
            break
    return found


def _seeds(texts: DataFrame, sizes: list[int], key: str, longest_only: bool) -> DataFrame:
    """(key, seed) hashes of the runs of words in every (key, text).

    They are the different runs of each of the ``sizes``, or, with
    ``longest_only``, all runs of the largest size that fits into the text.
    """
    schema = pa.schema([(key, pa.int64()), ("seed", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                words = find_words(part)
                hashes, n_words = word_hashes(words), np.diff(words.first)
                row_of = np.repeat(np.arange(len(part)), n_words)
                keys = batch.column(0).slice(at, len(part)).to_numpy()
                for n, longer in zip(sizes, [*sizes[1:], None]):
                    starts = window_starts(words, n)
                    if longest_only and longer:
                        starts = starts[n_words[row_of[starts]] < longer]
                    rows, seeds = row_of[starts], window_hashes(hashes, starts, n)
                    if not longest_only:
                        order = np.lexsort((seeds, rows))
                        rows, seeds = rows[order], seeds[order]
                        new = np.ones(len(rows), dtype=bool)
                        new[1:] = (rows[1:] != rows[:-1]) | (seeds[1:] != seeds[:-1])
                        rows, seeds = rows[new], seeds[new]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[rows]), pa.array(seeds.view(np.int64))], schema=schema)

    return texts.select(key, "text").mapInArrow(scan, f"{key} long, seed long")


def _compared(pairs: DataFrame, min_coverage: float, min_tile: int) -> DataFrame:
    """Tile each (doc_id, text, item_id, item_text) and keep those with enough coverage."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, item_id, item_text in zip(*batch.columns):
                words = item_text.as_py().encode().split()
                runs = tiles(words, text.as_py().encode().split(), min(min_tile, len(words)))
                coverage = sum(n for _, _, n in runs) / len(words)
                if coverage >= min_coverage:
                    rows.append({"doc_id": doc_id.as_py(), "item_id": item_id.as_py(), "coverage": coverage,
                                 "tiles": [dict(zip(("item_start", "doc_start", "length"), run)) for run in runs]})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_MATCHES)

    return pairs.select("doc_id", "text", "item_id", "item_text").mapInArrow(scan, _MATCHES)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE,
                    min_tile: int = MIN_TILE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) of every benchmark item found in a document.

    A row stands for one document row and one item of which at least
    ``min_coverage`` of the words are covered by tiles.  Items shorter than
    ``min_tile`` words must appear whole.  Case, punctuation and spacing do not
    count.  NULL and empty texts match nothing; repeated rows of either table
    give repeated or equal matches, and NULL ids stay NULL.

    Documents and items are joined on hashes of their runs of ``min_tile``
    words.  Up to ``block_words`` hashes of the benchmark are sent to all tasks;
    more are joined by a shuffle.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    items = benchmark.select("item_id", F.trim(plain_words(F.col("text"))).alias("text")).filter("text <> ''").distinct()
    items = written(items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text",
                                 F.size(F.split("text", " ")).alias("n_words")))
    run = F.least("n_words", F.lit(min_tile))
    sizes = sorted(r.run for r in items.select(run.alias("run")).distinct().collect())  # min_tile numbers at most
    known = written(_seeds(items, sizes, "item", longest_only=True))
    if known.count() <= block_words:
        known = F.broadcast(known)
    found = _seeds(docs.select("doc", plain_words(F.col("text")).alias("text")), sizes, "doc", longest_only=False)
    # A tile k times as long as a run holds k runs or more, so enough coverage takes this many shared runs.
    enough = F.col("count") * run >= F.col("n_words") * min_coverage - 1e-6
    pairs = found.join(known, "seed").groupBy("doc", "item").count().join(items.select("item", "n_words"), "item")
    pairs = written(pairs.filter(enough).select("doc", "item"))
    return _compared(docs.join(pairs, "doc").join(items.withColumnRenamed("text", "item_text"), "item")
                     .withColumn("text", plain_words(F.col("text"))), min_coverage, min_tile)


_ARROW_MATCHES = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())])))])


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents that contain a benchmark item, with the item and its coverage."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item.

    A document is known by a hash of its id and text, so one with a NULL id
    goes too, and one that only shares the id of a leaking document stays.
    """
    found = benchmark_leaks(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"),
                            spark.read.parquet(f"{root}/benchmark.parquet"))
    found = written(found.select(F.col("doc_id").alias("leak")).distinct())
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["leak"], "left_anti")
