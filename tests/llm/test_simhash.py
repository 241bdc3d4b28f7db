"""Fingerprints and groups against a plain computation over all pairs."""

import random
import string

import xxhash

from postlake.llm.components import connected_components
from postlake.llm.simhash import fingerprint_links, first_of_each_group, near_duplicate_groups


def plain_fingerprint(text, n):
    words = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, near):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if near(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_match_all_pairs(docs_of):
    rnd = random.Random(1)
    base = [[rnd.choice("an of The Ñu x, über".split()) + rnd.choice("abc") for _ in range(90)] for _ in range(12)]
    texts = [None, "", " \n\t", "one", "two words", "One", "a b c d", "a  b\tc\nd"]
    for words in base:
        for _ in range(5):
            words = list(words)
            words[rnd.randrange(90)] = "new"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t, 4) for t in texts]
    expected = plain_groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = near_duplicate_groups(docs_of(*texts)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 20


def test_links_at_every_distance(spark):
    rnd = random.Random(2)
    for max_bits in (0, 1, 3, 4, 6):
        prints = {0, 2**64 - 1, 1 << 63}
        while len(prints) < 150:
            x = rnd.choice(sorted(prints)) if rnd.random() < 0.8 else rnd.getrandbits(64)
            for _ in range(rnd.randint(0, 6)):
                x ^= 1 << rnd.randrange(64)
            prints.add(x)
        signed = {p - 2**64 if p >> 63 else p for p in prints}
        found = {tuple(sorted(r)) for r in fingerprint_links(
            spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()}
        assert found == {(a, b) for a in signed for b in signed
                         if a < b and 0 < ((a ^ b) % 2**64).bit_count() <= max_bits}


def test_keys_of_a_small_table_are_not_broadcast(spark):
    links = fingerprint_links(spark.range(1000).selectExpr("xxhash64(id) AS fingerprint"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 99), (100, 100), (7, 3), (7, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(61)] + [(99, 99), (100, 99)]


def test_odd_tables(docs_of):
    assert near_duplicate_groups(docs_of("a").limit(0)).count() == 0
    docs = docs_of((5, "a b"), (5, "a b"), (None, "a b"), (9, "a b"), (None, "zz top")).selectExpr("*", "0 AS fingerprint")
    groups = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in groups if r.component_id) == [(-1, 5), (5, 5), (5, 5), (9, 5)]
    assert len(groups) == 5


def test_one_document_of_each_group_stays(spark, docs_of):
    docs = docs_of((3, "a b c d e"), (1, "a b c d e"), (2, "something else here"))
    kept = first_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_rows_without_an_id_stay_and_repeated_rows_count_once(spark, docs_of):
    docs = docs_of((1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (None, "a b c d e"), (3, None))
    kept = first_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "a b c d e"), (0, "a b c d e"), (1, "a b c d e")]
