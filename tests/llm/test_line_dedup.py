"""Repeated lines against a comparison of every line with every earlier one."""

import random

import pytest

from postlake.llm import line_dedup
from postlake.llm.line_dedup import remove_repeated_lines, without_repeated_lines


def one_word_away(a, b):
    if abs(len(a) - len(b)) > 1 or max(len(a), len(b)) < 5:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(texts):
    earlier, out = [], []
    for text in texts:
        kept = []
        lines = (text or "").split("\n")
        for line in lines:
            words = line.strip(" \t\r\x0b\x0c").split(" ")
            if words == [""] or not any(w == words or one_word_away(w, words) for w in earlier):
                kept.append(line)
            if words != [""]:
                earlier.append(words)
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def check(docs_of, texts):
    rows = remove_repeated_lines(docs_of(*texts)).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_removed, r.text) for r in rows] == plain(texts)


@pytest.mark.parametrize("broadcast_lines", [500_000, 0])
def test_random_lines_match_all_pairs(docs_of, monkeypatch, broadcast_lines):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast_lines)
    rnd = random.Random(4)
    line = lambda: " ".join(rnd.choice("ab") for _ in range(rnd.randint(0, 9)))
    check(docs_of, ["\n".join(line() for _ in range(rnd.randint(0, 4))) for _ in range(60)])


def test_odd_rows(docs_of):
    base = "this line has exactly eight words in it"
    check(docs_of, [None, "", "\n\n", base, f"  {base}\r\n{base}", base.replace("eight", "8"), base.replace("exactly ", ""),
                    base + " now", base + " right now", "short line", "short lines", "a  b", "a b", "é\nÉ\né",
                    "one two three four", "one two three four five", "w " * 50000 + "end", "w " * 50000 + "END"])


def test_tables_without_lines_and_repeated_rows(docs_of):
    assert remove_repeated_lines(docs_of("a").limit(0)).count() == 0
    docs = docs_of((2, "x\ny"), (2, "x\ny"), (3, "y\nz"), (None, "z")).selectExpr("*", "'q' AS line", "1 AS doc")
    rows = remove_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "z"), (2, "x\ny"), (2, "x\ny"), (3, "")]


def test_other_columns_stay(spark, docs_of):
    docs = docs_of("x\ny", "y\nnew").selectExpr("*", "'q' AS gone")
    kept = without_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars, r.gone) for r in kept.collect()) == [(0, "x\ny", 3, "q"), (1, "new", 3, "q")]


def test_very_many_repeated_lines_in_one_text(docs_of):
    lines = [f"line {i} of a very long list" for i in range(100_000)]
    rows = remove_repeated_lines(docs_of("\n".join(lines), "\n".join([*lines, "end"]))).orderBy("doc_id").collect()
    assert rows[1].n_lines == 100_001 and rows[1].text == "end"


def test_few_removed_lines_are_joined_like_many(docs_of):
    plan = remove_repeated_lines(docs_of("x\ny", "y\nz"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
