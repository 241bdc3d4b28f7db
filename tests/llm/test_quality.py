"""Learned quality on held-out labels, and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postlake.llm.quality import features, learn, quality_score, quality_scores, train


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = (quality_scores(spark, root).filter("held_out")
            .join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("quality", "predicted", "score").collect())
    good = [r for r in rows if r.quality == 1]
    bad = [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) / len(good) > 0.97
    assert sum(1 - r.predicted for r in bad) / len(bad) > 0.85


def test_scores_follow_preferences():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 3))
    good = rows[:, 0] - 2 * rows[:, 1] > 0.5
    model = learn(rows, good)
    scores = (rows - model.mean) / model.scale @ model.weights - model.border
    assert ((scores >= 0) == good).mean() > 0.97


def test_odd_rows(spark, docs_of):
    texts = [None, "", " ", "good plain words", "BAD!! BAD!!", "x" * 300000, "a " * 100000]
    docs = docs_of(*texts, (0, "good plain words")).selectExpr("*", "1 AS quality")
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (5, 1), (5, 0), (0, None), (None, 1)], "doc_id long, quality int")
    for some in (labels, labels.limit(0), labels.filter("quality = 1")):
        scores = [r[0] for r in docs.select(quality_score("text", train(docs, some))).collect()]
        assert len(scores) == 8 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_score(F.col("text"), train(docs, labels))).count() == 0
    assert np.isfinite(features(pa.array([t or "" for t in texts]))).all()
