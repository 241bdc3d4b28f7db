"""Removal of passages that occur more than once in a corpus.

Karp-Rabin hashes of every window of ``WINDOW_WORDS`` consecutive words are
counted over all documents.  Every word that lies in a repeated window goes,
so overlapping repeated windows merge into maximal removed intervals.

Documents are dealt into chunks.  A chunk sends each distinct hash once, in
one sorted block per hash range, so a passage found in millions of documents
costs one hash per chunk.  A hash range answers each block with one bit per
hash: does it start anywhere else?  The chunk then marks its own words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.storage import shuffle_partitions
from postlake.llm.words import Words, find_words, joined_words, slices, window_hashes, window_starts, word_hashes

WINDOW_WORDS = 35

_BLOCKS = "range_id int, chunk int, hashes binary, repeated binary"
_ANSWERS = "range_id int, chunk int, n int, repeated binary"
_RESULT = ("doc_id long, n_words long, n_removed long, "
           "removed array<struct<start: int, end: int>>, text string")


def _chunk_hashes(texts: pa.ChunkedArray, window: int) -> np.ndarray:
    """Hashes of all windows, in the order of the rows and words."""
    found = [np.zeros(0, dtype=np.uint64)]
    for _, rows in slices(texts):
        words = find_words(rows)
        found.append(window_hashes(word_hashes(words), window_starts(words, window), window))
    return np.concatenate(found)


def _blocks(window: int, n_ranges: int):
    """Each chunk's distinct hashes, cut into ranges, with a bit for those repeated inside the chunk."""
    borders = np.array([(i << 64) // n_ranges for i in range(1, n_ranges)], dtype=np.uint64)

    def blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(_chunk_hashes(table.column("text"), window), return_counts=True)
        cuts = np.concatenate(([0], np.searchsorted(hashes, borders), [len(hashes)]))
        full = [i for i in range(n_ranges) if cuts[i] < cuts[i + 1]]
        return pa.table({
            "range_id": pa.array(full, pa.int32()),
            "chunk": pa.array([key[0].as_py()] * len(full), pa.int32()),
            "hashes": pa.array([hashes[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
            "repeated": pa.array([np.packbits(counts[cuts[i]:cuts[i + 1]] > 1).tobytes() for i in full], pa.binary()),
        })

    return blocks


def _answers(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """One bit per hash of every block: whether any other window of the corpus has that hash."""
    blocks = [np.frombuffer(b, dtype=np.uint64) for b in table.column("hashes").to_pylist()]
    hashes = np.concatenate(blocks)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    at, bits = 0, []
    for block, own in zip(blocks, table.column("repeated").to_pylist()):
        own = np.unpackbits(np.frombuffer(own, dtype=np.uint8), count=len(block)).astype(bool)
        bits.append(np.packbits(repeated[at:at + len(block)] | own).tobytes())
        at += len(block)
    return pa.table({"range_id": table.column("range_id"), "chunk": table.column("chunk"),
                     "n": pa.array([len(b) for b in blocks], pa.int32()), "repeated": pa.array(bits, pa.binary())})


def _covered(words: Words, starts: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``starts``."""
    steps = np.zeros(len(words.starts) + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return np.cumsum(steps)[:-1] > 0


def _marked(window: int):
    """Each chunk's documents without the words that its answers mark."""

    def marked(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range_id")
        repeated = np.concatenate([np.zeros(0, dtype=bool)] + [
            np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=n).astype(bool)
            for bits, n in zip(answers.column("repeated").to_pylist(), answers.column("n").to_pylist())])
        place = np.unique(_chunk_hashes(docs.column("text"), window), return_inverse=True)[1]
        flags, at, parts = repeated[place], 0, []
        for row, rows in slices(docs.column("text")):
            words = find_words(rows)
            starts = window_starts(words, window)
            gone = _covered(words, starts[flags[at:at + len(starts)]], window)
            at += len(starts)
            parts.append(_result(docs.column("doc_id").slice(row, len(rows)), words, gone))
        return pa.concat_tables(parts) if parts else _result(docs.column("doc_id"), find_words(pa.array([], pa.string())),
                                                             np.zeros(0, dtype=bool))

    return marked


def _result(doc_ids: pa.ChunkedArray, words: Words, gone: np.ndarray) -> pa.Table:
    text, _, bounds = joined_words(words, ~gone)
    before = np.concatenate(([0], np.cumsum(gone)))[words.first]
    opens, closes = gone.copy(), gone.copy()
    inner = words.first[(words.first > 0) & (words.first < len(gone))]
    opens[1:] &= ~gone[:-1]
    closes[:-1] &= ~gone[1:]
    opens[inner], closes[inner - 1] = gone[inner], gone[inner - 1]  # an interval ends with its document
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    lists = np.searchsorted(start, words.first)
    offset = np.repeat(words.first[:-1], np.diff(lists))
    spans = pa.StructArray.from_arrays([pa.array((start - offset).astype(np.int32)), pa.array((end - offset).astype(np.int32))],
                                       names=["start", "end"])
    raw = text.tobytes()
    return pa.table({
        "doc_id": doc_ids,
        "n_words": pa.array(np.diff(words.first), pa.int64()),
        "n_removed": pa.array(np.diff(before), pa.int64()),
        "removed": pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), spans),
        "text": pa.array([raw[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
    })


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words without those in windows that also start elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, n_words, n_removed, removed (maximal intervals of word positions,
    end exclusive) and text (kept words joined by one space).  Windows are
    judged on the input, so every occurrence of a repeated passage goes.  NULL
    and empty texts have no words and give empty text; texts shorter than a
    window are kept whole; rows that repeat an id each get their own result,
    and a NULL id stays NULL.
    """
    n_ranges = shuffle_partitions(docs.sparkSession)
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(4 * n_ranges)).cast("int")
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("chunk", chunk)
    blocks = dealt.groupBy("chunk").applyInArrow(_blocks(window, n_ranges), _BLOCKS)
    answers = blocks.groupBy("range_id").applyInArrow(_answers, _ANSWERS)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_marked(window), _RESULT)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each stored document repeats elsewhere, and a digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
