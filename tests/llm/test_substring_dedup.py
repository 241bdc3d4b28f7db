"""Repeated passages against a direct count of every word window."""

import random
from collections import Counter

from postlake.llm.substring_dedup import remove_repeated_passages


def brute(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


def check(docs_of, texts, window):
    rows = remove_repeated_passages(docs_of(*texts), window).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == brute(texts, window)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in rows)
    assert all(a.end < b.start for r in rows for a, b in zip(r.removed, r.removed[1:]))


def test_random_texts_match_a_direct_count(docs_of):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("a b é ñu z".split()) for _ in range(rnd.randint(0, 40))) for _ in range(60)]
    check(docs_of, texts, 4)


def test_odd_rows(docs_of):
    passage = " ".join(f"w{i}" for i in range(12))
    check(docs_of, [None, "", " \t\n", "one", passage, f"x {passage} y z", "r " * 30, passage.replace(" ", "\x0b\n"),
                    " ".join("abcdefgh"), "long " + " ".join(map(str, range(300000)))], 5)


def test_empty_table(docs_of, spark):
    assert remove_repeated_passages(docs_of("a").limit(0)).count() == 0


def test_repeated_ids_and_extra_columns(docs_of):
    text = " ".join(f"w{i}" for i in range(10))
    docs = docs_of((7, text), (7, text), (None, "a b")).selectExpr("*", "1 AS chunk", "'x' AS n_words")
    rows = sorted(remove_repeated_passages(docs, 5).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.n_removed) for r in rows] == [(None, 0), (7, 10), (7, 10)]
