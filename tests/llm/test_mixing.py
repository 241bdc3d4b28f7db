"""Targets, repetition and training order of mixed sources."""

import random

import pytest

from postlake.llm.mixing import SCHEDULES, source_targets, training_order

COLUMNS = "doc_id long, text string, source string"


def shares(sizes, weights, most):
    """Targets by handing out what full sources cannot take, until none is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / (sum(weight[s] for s in names if s not in full) or 1)
        target = {s: most * sizes[s] if s in full else level * weight[s] for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_stop_at_the_limit(spark):
    rnd = random.Random(3)
    for _ in range(8):
        sizes = {name: rnd.choice([0, 5, 40, 1000, 30_000]) for name in rnd.sample([None, "", "a", "B", "é", "z", "𝄞", "￿"], 6)}
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5.0, 2.0, 1.0), 3).collect()
        assert {r.source: r.target for r in found} == pytest.approx(shares(sizes, (5, 2, 1), 3))


@pytest.fixture(scope="module")
def order(spark):
    rnd = random.Random(8)
    docs = [(i, "w " * rnd.randint(0, 60), rnd.choice(["big"] * 8 + ["mid", "mid", "small", None])) for i in range(3000)]
    return docs, training_order(spark.createDataFrame(docs, COLUMNS).selectExpr("*", "1 AS size", "2 AS place")).collect()


def test_sources_meet_their_targets(order):
    docs, rows = order
    source = {i: s for i, _, s in docs}
    assert {r.doc_id: r.size for r in rows} == {i: len(text.split()) for i, text, _ in docs}
    for name in set(source.values()):
        own = [r for r in rows if source[r.doc_id] == name]
        taken = sum(r.size for r in own if r.position is not None)
        assert abs(taken - own[0].target) <= 30 and own[0].source_size == sum(r.size for r in own if r.copy == 0)
    for r in rows:
        assert 0 <= r.copies <= 3 and r.copy < max(r.copies, 1) and (r.position is None) == (r.copies == 0)


def test_copies_come_when_their_source_is_due(order):
    """Rows are sorted, and the words of a source up to any time follow the integral of its weight."""
    docs, rows = order
    positions = [r.position for r in rows if r.position is not None]
    assert positions == sorted(positions) and positions[-1] <= 1 and all(r.position is None for r in rows[len(positions):])
    source = {i: s for i, _, s in docs}
    for name, (a, b, c) in zip(("big", "mid", "small"), SCHEDULES):
        own = [r for r in rows if source[r.doc_id] == name and r.position is not None]
        early = sum(r.size for r in own if r.position <= 0.5) / own[0].target
        assert early == pytest.approx((a + b) / (a + 2 * b + c), abs=0.02)


def test_the_same_order_whatever_the_partitions(spark, order):
    docs, rows = order
    random.Random(1).shuffle(docs)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert training_order(spark.createDataFrame(docs, COLUMNS)).collect() == rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_odd_tables(spark):
    assert training_order(spark.createDataFrame([], COLUMNS)).count() == 0
    blank = training_order(spark.createDataFrame([(1, None, None), (1, "", "a"), (None, " ", "a")], COLUMNS)).collect()
    assert [(r.size, r.copies, r.target) for r in blank] == [(0, 0, 0.0)] * 3
    same = training_order(spark.createDataFrame([(1, "a b", "x")] * 4 + [(None, "long " * 200_000, "y")], COLUMNS)).collect()
    assert sum(r.copy == 0 for r in same) == 5
