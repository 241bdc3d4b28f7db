"""Exact duplicates against a dictionary of normalised texts, also when hashes collide."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from postlake.llm.exact_dedup import content_hash, exact_duplicates


def plain(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", t or ""), []).append((i, t or ""))
    out = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0]))[0]
        out += [(i, keep, len(members), i == keep, hashlib.sha256(body.encode()).hexdigest()) for i, _ in members]
    return sorted(out)


@pytest.mark.parametrize("hash_text", [content_hash, lambda text: F.length(text) % 2])
def test_groups_match_normalised_texts(docs_of, hash_text):
    texts = [None, "", " \t\x0b", "a b", "ab", "a  b", "a b", "A b", "é", "é", "x" * 200000, "x " * 200000,
             "ab", "b a", "𝄞 a", "𝄞a "]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    assert sorted(map(tuple, exact_duplicates(docs_of(*rows), hash_text).collect())) == plain(rows)


def test_odd_tables(docs_of):
    assert exact_duplicates(docs_of("a").limit(0)).count() == 0
    docs = docs_of((4, "a"), (4, "a"), (None, "a  "), (None, "zz")).selectExpr("*", "1 AS hash", "2 AS body")
    rows = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, False), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]
