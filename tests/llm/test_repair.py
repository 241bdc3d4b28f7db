"""Conversation repair against a search over all edits by increasing cost.  All turns are made up for the tests."""

import heapq
import random
import re

from postlake.llm.repair import repair_conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def first_cheapest(turns):
    """Edits taken from a queue in order of cost, then letters, until the roles are in order."""
    seen, earlier = [], set()
    for turn in turns:
        text = turn[1].strip()
        seen.append("gone" if not text or turn in earlier else "cut" if text[-1] not in ".!?" else "")
        earlier.add(turn)
    queue = [(0, "", 0, "", ())]
    while True:
        cost, letters, place, roles, out = heapq.heappop(queue)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, list(out)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", place, roles + new[0], (*out, (new, ""))))
        if place < len(turns):
            (role, text), fault = turns[place], seen[place]
            heapq.heappush(queue, (cost + 4, letters + "D", place + 1, roles, out))
            if fault != "gone":
                more = 3 if fault else 0
                heapq.heappush(queue, (cost + more, letters + "K", place + 1, roles + (role[:1] or "?"), (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, letters + "R", place + 1, roles + new[0], (*out, (new, text))))


def test_random_conversations(spark):
    rnd = random.Random(5)
    texts = ["One.", "Two!", "Three?", "cut off", "", " \t\n", "four. "]
    talks = [[(ROLES[rnd.choice("suuaaax")], rnd.choice(texts)) for _ in range(rnd.randint(1, 6))] for _ in range(300)]
    rows = [(i, n, role, text) for i, talk in enumerate(talks) for n, (role, text) in enumerate(talk)]
    rnd.shuffle(rows)
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert len(found) == len(talks)
    for i, talk in enumerate(talks):
        assert (found[i].cost, found[i].audit, [tuple(t) for t in found[i].turns]) == first_cheapest(talk), talk


def test_counts_and_odd_rows(spark):
    rows = [
        (1, 3, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 7, "assistant", "Yes"), (1, None, "system", "Be kind."),
        (2, None, None, None), (2, None, None, None), (None, 1, "assistant", "No id."), (3, 1, "", "Who?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' AS audit", "1 AS rows")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert tuple(found[1])[:8] == (1, 2, 0, 1, 1, 1, 7, "KKDK")
    assert tuple(found[2]) == (2, 0, 2, 0, 0, 1, 8, "DD", [])
    assert [tuple(t) for t in found[None].turns] == [("user", ""), ("assistant", "No id.")]
    assert found[3].audit == "D" and found[3].gaps == 0
    assert repair_conversations(turns.limit(0)).count() == 0


def test_long_conversations(spark):
    """Thousands of turns of one role, and one with a very long text."""
    rows = [(1, n, "user", f"Question {n}?") for n in range(20_000)] + [(2, 0, "user", "word " * 200_000 + "."), (2, 1, "assistant", "Ok.")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[1].cost == 3 * 10_000 and len(found[1].turns) == 20_000
    assert found[2].audit == "KK"
