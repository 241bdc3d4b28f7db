"""Leaks of benchmark items, whole, reordered and partial, and tiling against a plain search."""

import random

from postlake.llm.decontamination import benchmark_leaks, tiles, without_leaks


def plain_tiles(item, doc, least):
    """Total length marked when every longest common run is searched directly."""
    used_i, used_d, out = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and i + n not in used_i and j + n not in used_d):
                    n += 1
                if n > best[2]:
                    best = (i, j, n)
        if best[2] < least:
            return out
        i, j, n = best
        used_i |= set(range(i, i + n))
        used_d |= set(range(j, j + n))
        out.append(best)


def test_tiles_match_a_direct_search():
    rnd = random.Random(3)
    for _ in range(150):
        item = [rnd.choice("abcd") for _ in range(rnd.randint(0, 14))]
        doc = [rnd.choice("abcd") for _ in range(rnd.randint(0, 20))]
        assert tiles(item, doc, 2) == plain_tiles(item, doc, 2)


def leaks(docs, benchmark, **options):
    return {(r.doc_id, r.item_id): round(r.coverage, 2) for r in benchmark_leaks(docs, benchmark, **options).collect()}


def test_leaks(spark, docs_of):
    item = [f"w{i}" for i in range(20)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Short, one!"), (3, None), (4, " "), (1, " ".join(item))],
                                      "item_id long, text string")
    docs = docs_of(None, "", "filler " * 50 + " ".join(item).upper() + ". tail",
                   " ".join(item[10:] + ["x"] + item[:10]), " ".join(item[:15]), "a SHORT one", "short and one",
                   "x y " * 100000 + " ".join(item))
    expected = {(2, 1): 1.0, (3, 1): 1.0, (5, 2): 1.0, (7, 1): 1.0}
    assert leaks(docs, benchmark) == expected
    assert leaks(docs, benchmark, block_words=1) == expected
    assert leaks(docs, benchmark, min_coverage=0.7) == expected | {(4, 1): 0.75}
    assert leaks(docs, benchmark.limit(0)) == leaks(docs.limit(0), benchmark) == {}


def test_benchmark_stays_on_the_executors(spark, docs_of, monkeypatch, capsys):
    items = [" ".join(f"w{i}x{k}" for k in range(6)) for i in range(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs, passes = docs_of(*items, "clean"), []
    monkeypatch.setattr(type(docs), "toLocalIterator", None)
    for n in (1, 30):
        found = benchmark_leaks(docs, benchmark.filter(f"item_id < {n}"), block_words=1)
        found.explain()
        passes.append(capsys.readouterr().out.count("MapInArrow"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(n)}
    assert passes[0] == passes[1] > 0


def test_documents_with_leaks_go(spark, docs_of, tmp_path):
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs_of("so one two three four five six", "clean text", (None, "kept"), (None, "one two three four five six"))
    docs = docs.selectExpr("*", "'x' AS leak")
    kept = without_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"clean text", "kept"}
