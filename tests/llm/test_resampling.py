"""Importance resampling against counting every word run in plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from postlake.llm import resampling
from postlake.llm.resampling import range_borders, resample, run_buckets

ODD = [None, "", " \n", "Één WOORD, twee woorden!", "a-b_c`d{e~f\x7fg\x00h", "x" * 70 + " y " + "é" * 100 + " z", "漢字 １２ 𝄞", "the cat " * 30_000]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, buckets, min_words, percent):
    own = {i: runs(text) for i, text in docs}
    corpus, wanted = Counter(), Counter()
    for _, found in own.values():
        corpus.update(f % buckets for f in found)
    for text in target:
        wanted.update(f % buckets for f in runs(text)[1])
    n_corpus, n_wanted = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n_corpus / ((corpus[b] + 1) * n_wanted))) for b in range(buckets)]
    rows, entered = {}, []
    for i, (n_words, found) in own.items():
        weight = sum(gain[f % buckets] for f in found)
        uniform = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows[i] = [n_words, len(found), weight, score, None]
        if n_words >= min_words:
            entered.append((-score, i))
    for rank, (_, i) in enumerate(sorted(entered)[:percent * len(entered) // 100], 1):
        rows[i][4] = rank
    return rows


def test_buckets_of_single_texts():
    for text in ODD[:-1]:
        found = np.concatenate([b for _, _, b in run_buckets(pa.array([text or ""]), buckets=1 << 31)])
        assert sorted(found.tolist()) == sorted(f % (1 << 31) for f in runs(text)[1]), text


def test_weights_and_ranks(spark, docs_of):
    rnd = random.Random(11)
    texts = ODD + [" ".join(rnd.choice(["sun", "moon", "Star", "sky", "sea"]) for _ in range(rnd.randint(0, 12))) for _ in range(500)]
    target = spark.createDataFrame([("sun moon sun",), (None,), ("star sky",)], "text string")
    docs = docs_of(*texts).selectExpr("*", "1 AS down", "2 AS n", "3 AS range").repartition(7)
    rows = resample(docs, target, percent=40, min_words=3, buckets=64).collect()
    expected = plain(list(enumerate(texts)), ["sun moon sun", None, "star sky"], 64, 3, 40)
    assert {r.doc_id: list(r)[1:] for r in rows} == expected and len(rows) == len(texts)


def test_repeated_rows_and_empty_tables(spark, docs_of):
    none = docs_of("a").limit(0)
    assert resample(none, none).count() == 0
    docs = docs_of(*[(7, "same words here")] * 5, *[(None, "same words here")] * 5)
    rows = resample(docs, none, percent=100, min_words=1).collect()
    assert sorted(r.rank for r in rows) == list(range(1, 11))
    assert len({(r.doc_id, r.score) for r in rows}) == 2


def test_borders_cut_runs_evenly(spark):
    rows = spark.range(100_000).selectExpr("id * 7919 % 100003 AS down", "id AS doc_id", "0L AS n_features").repartition(5)
    borders = [b[0] for b in range_borders(rows, 10)]
    counts = Counter(int(np.searchsorted(borders, r.down, side="right")) for r in rows.select("down").collect())
    assert len(counts) <= 11 and max(counts.values()) < 100_000 / 10 + 100_000 / resampling.RUN_SAMPLES
