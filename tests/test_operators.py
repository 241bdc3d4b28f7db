"""Operators on small made-up inputs: hot-key sequencing and corpus search edge cases."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from postlake.operators.search import search_corpus
from postlake.operators.sequence import sequence_within_key


def test_sequence_with_one_hot_key(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        url = "hot" if i % 3 else f"u{i % 50}"
        likes = None if i % 17 == 0 else rng.randint(0, 500)
        rows.append((url, i, datetime(2025, 1, 1) + timedelta(minutes=rng.randint(0, 10000)), likes))
    df = spark.createDataFrame(rows, "url string, page_id long, fetched_at timestamp, likes long")
    got = sequence_within_key(df, key="url", order=("fetched_at", "page_id"), carry=("likes",), partitions=12)
    parts = got.select("url").filter(F.col("url") == "hot").count()
    assert parts == 2000
    expected = {}
    by_url = {}
    for r in rows:
        by_url.setdefault(r[0], []).append(r)
    for url, rs in by_url.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        prev = None
        for n, r in enumerate(rs, 1):
            expected[r[1]] = (n, prev)
            prev = r[3]
    actual = {r.page_id: (r.seq_no, r.prev_likes) for r in got.collect()}
    assert actual == expected


def test_corpus_search_edge_cases(spark):
    # Made-up posts and requests.
    corpus = spark.createDataFrame([
        ("https://www.s.example/posts/a-1", "Spring Expo recap", "Great day", None, 10, 1),
        ("http://s.example/posts/b-2", None, "the SPRING   expo and Acme", "", 3, None),
        ("https://s.example/company/acme/posts/c-3", "Acme news", "", None, None, None),
        ("https://other.example/posts/d-4", "Spring Expo", "", None, 50, 0),
        ("https://t.example/posts/e-5", None, "春季展会今天开幕", "Offspring exposed", 1, 1),
    ], "url string, title string, content string, description string, likes long, comments long")
    requests = spark.createDataFrame([
        (1, 'site:s.example/posts "Spring Expo"', 5),
        (1, 'site:s.example/posts "spring expo" "acme"', 5),
        (1, "site:s.example/company/acme", 5),
        (2, 'site:s.example "acme"', 1),
        (2, 'site:s.example/posts "nothing here"', 5),
        (3, 'site:t.example "spring expo"', 5),
        (3, 'site:t.example "展会" ""', 5),
        (3, 'site:t.example "g"', 5),
        (3, 'site:t.example/posts/e-5/longer', 5),
    ], "campaign_id long, query string, results_per_search int")
    got = sorted(tuple(r) for r in search_corpus(corpus, requests).collect())
    assert got == sorted([
        (1, 'site:s.example/posts "Spring Expo"', 1, "https://www.s.example/posts/a-1"),
        (1, 'site:s.example/posts "Spring Expo"', 2, "http://s.example/posts/b-2"),
        (1, 'site:s.example/posts "spring expo" "acme"', 1, "http://s.example/posts/b-2"),
        (1, "site:s.example/company/acme", 1, "https://s.example/company/acme/posts/c-3"),
        (2, 'site:s.example "acme"', 1, "http://s.example/posts/b-2"),
        *[(3, f'site:t.example {phrase}', 1, "https://t.example/posts/e-5") for phrase in ('"spring expo"', '"展会" ""', '"g"')],
    ])
