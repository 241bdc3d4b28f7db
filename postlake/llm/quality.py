"""Text quality learned from pairs of a better and a worse document.

The Bradley-Terry model gives each document a score, a weighted sum of its
features, such that the chance that one document beats another is the logistic
function of their scores' difference.  The weights minimise the logistic loss on
the feature differences of labelled pairs.  The border between good and bad is a
quantile of the scores: as large a share of the training documents falls below
it as was labelled bad.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.words import find_words, slices, word_hashes

TRAIN_DOCUMENTS = 20_000
PAIRS_PER_DOCUMENT = 4
RIDGE = 1e-3

#: Kinds of bytes whose share is a feature.
BYTE_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"\n", b" \t\r\x0b\x0c",
              bytes(range(0x80, 0x100)))
_KIND = np.full(256, len(BYTE_KINDS), dtype=np.int64)  # all other signs
for _i, _bytes in enumerate(BYTE_KINDS):
    _KIND[list(_bytes)] = _i


class Model(NamedTuple):
    """Feature means and scales of the training documents, weights, and the score at the border."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    border: float


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of the kinds of bytes, word length, number of words, and how words repeat."""
    words = find_words(texts)
    rows, kinds = len(texts), len(BYTE_KINDS) + 1
    n_words = np.diff(words.first)
    row_of = np.repeat(np.arange(rows), n_words)
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    n_bytes = np.diff(ends, prepend=0)
    counts = np.bincount(np.repeat(np.arange(rows) * kinds, n_bytes) + _KIND[words.data], minlength=rows * kinds).reshape(rows, kinds)
    hashes = word_hashes(words)
    order = np.lexsort((hashes, row_of))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row_of[order][1:] != row_of[order][:-1])
    distinct = np.bincount(row_of[order], weights=fresh, minlength=rows)
    echo = np.zeros(len(hashes))
    echo[1:] = (hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])
    echoes = np.bincount(row_of, weights=echo, minlength=rows)
    length = np.bincount(row_of, weights=words.ends - words.starts, minlength=rows)
    per_word, root = np.maximum(n_words, 1), np.sqrt(np.maximum(n_words, 1))
    return np.column_stack([counts / np.maximum(n_bytes, 1)[:, None], length / per_word, np.log1p(n_words),
                            distinct / per_word, distinct / root, echoes / per_word])


def learn(rows: np.ndarray, good: np.ndarray, seed: int = 0) -> Model:
    """Fit the weights to random pairs of a good and a bad row by Newton's method.

    Without rows of both kinds all weights are zero, so every score is one half.
    """
    n = rows.shape[1]
    if good.all() or not good.any():
        return Model(np.zeros(n), np.ones(n), np.zeros(n), 0.0)
    mean, scale = rows.mean(axis=0), rows.std(axis=0)
    scale[scale < 1e-9] = 1.0
    scaled = (rows - mean) / scale
    draw, size = np.random.default_rng(seed), PAIRS_PER_DOCUMENT * len(rows)
    gaps = scaled[draw.choice(np.flatnonzero(good), size)] - scaled[draw.choice(np.flatnonzero(~good), size)]
    weights = np.zeros(n)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(gaps @ weights, -30, 30)))  # that the good row of a pair wins
        slope = gaps.T @ (1 - chance) / size - RIDGE * weights
        curve = (gaps * (chance * (1 - chance))[:, None]).T @ gaps / size + RIDGE * np.eye(n)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Model(mean, scale, weights, float(np.quantile(scaled @ weights, 1 - good.mean())))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> Model:
    """Learn from at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Ids with both labels or
    none are left out, and of rows that repeat an id one is used.
    """
    clear = (labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .filter("quality = other AND doc_id IS NOT NULL").select("doc_id", "quality"))
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    measure = F.arrow_udf(_measured, "array<double>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_documents
            .select("doc_id", "quality", measure(F.coalesce("text", F.lit(""))).alias("features"))
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    width = features(pa.array([""])).shape[1]
    return learn(np.array([r.features for r in rows]).reshape(-1, width), np.array([r.quality == 1 for r in rows], dtype=bool))


def _measured(texts: pa.Array) -> pa.Array:
    found = np.concatenate([features(part) for _, part in slices(texts)]) if len(texts) else np.zeros((0, 1))
    return pa.array(list(found), pa.list_(pa.float64()))


def quality_score(text: Column | str, model: Model) -> Column:
    """The score from 0 to 1 of a text; one half lies on the border.  NULL counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for _, part in slices(texts):
            value = (features(part) - model.mean) / model.scale @ model.weights - model.border
            found.append(1 / (1 + np.exp(-np.clip(value, -500, 500))))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def _held_out() -> Column:
    """A third of all documents, by a checksum of their id, on which the labels are not used."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _trained(spark: SparkSession, docs: DataFrame, root: str) -> Model:
    return train(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~_held_out()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every stored document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score("text", _trained(spark, docs, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the documents below the border."""
    return docs.filter(quality_score("text", _trained(spark, docs, root)) >= 0.5)
