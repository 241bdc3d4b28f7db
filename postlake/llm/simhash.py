"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority vote of that bit over the XXH64 hashes of a
text's word shingles.  To find fingerprints within ``max_bits`` of each other,
they are cut into ``max_bits // 2 + 1`` segments: if every segment differed in
two bits or more, the whole would differ in more than ``max_bits``.  So one
segment is equal or differs in one bit, and leaving out that bit makes it
equal.  Each fingerprint is indexed under its segments and under every segment
with one bit left out; an equality join finds the pairs, and their whole
distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.components import connected_components
from postlake.session import written
from postlake.llm.words import find_words, joined_words, slices

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of every row; texts without words have fingerprint zero."""
    words = find_words(texts)
    raw, ends, _ = joined_words(words._replace(data=_LOWER[words.data]))
    starts = np.concatenate(([0], ends + 1))
    counts = np.diff(words.first)
    full = np.flatnonzero(counts)
    shingles = np.maximum(counts[full] - shingle_words + 1, 1)  # a short text is one shingle
    row_start = np.cumsum(shingles) - shingles
    first = np.arange(shingles.sum()) + np.repeat(words.first[:-1][full] - row_start, shingles)
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:][full], shingles)) - 1
    text, digest = raw.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())],
                      dtype="<u8")
    out = np.zeros(len(texts), dtype="<u8")
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, row_start, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * votes > shingles[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype="<u8")] + [fingerprints(rows, shingle_words) for _, rows in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found).view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, number of bits) of each segment."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of the distinct values of ``prints.fingerprint`` that differ in 1 to ``max_bits`` bits."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [(bit, signed(((1 << n) - 1) << low & ~(1 << bit))) for low, n in _segments(max_bits) for bit in range(low, low + n)]
    whole = [(64 + i, signed(((1 << n) - 1) << low)) for i, (low, n) in enumerate(_segments(max_bits))]
    table = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(mask).cast("long").alias("mask")) for bit, mask in masks + whole))
    keys = (prints.select("fingerprint").distinct()
            .select("fingerprint", F.explode(table).alias("cut"))
            .select("fingerprint", F.col("cut.bit").alias("bit"),
                    F.col("fingerprint").bitwiseAND(F.col("cut.mask")).alias("rest")))
    # Of a pair that differs in the left-out bit, one has the bit set and the other has not.
    is_set = F.expr("bit < 64 AND (shiftrightunsigned(fingerprint, bit) & 1) = 1")
    ones = keys.filter(is_set | (F.col("bit") >= 64)).withColumnRenamed("fingerprint", "a")
    zeros = keys.filter(~is_set).withColumnRenamed("fingerprint", "b")
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & ((F.col("bit") < 64) | (F.col("a") < F.col("b")))
    # Each fingerprint has one key per bit, which the planner's size estimate leaves out: unhinted, it would broadcast them all.
    return ones.join(zeros.hint("merge"), ["bit", "rest"]).filter(near).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links.  Equal
    fingerprints are joined once, whatever the number of copies.  NULL, empty
    and blank texts have fingerprint zero and are linked like any other.  Rows
    that repeat an id are kept.  Rows with a NULL id are kept and do not name
    their group, so a group of such rows alone has a NULL component_id.
    """
    prints = written(with_fingerprints(docs, shingle_words))
    groups = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    firsts = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
              .join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    names = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller id.

    One document of each group stays.  Rows that repeat both id and text count
    as one document; rows with a NULL id stay, since nothing names them.
    """
    gone = near_duplicate_groups(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(written(gone), "doc_id", "left_anti")
    # Only the texts of repeated ids are compared; all others stay in place.
    repeated = written(docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    return (kept.join(repeated, "doc_id", "left_anti")
            .union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])))
