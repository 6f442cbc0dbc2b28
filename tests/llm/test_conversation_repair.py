"""Repair of conversations, against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from stockplan.llm.conversation_repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, turns string, cost string"
SPACES = " \t\n\x0b\f\r"


def cheapest(turns):
    """The cheapest edits, then the least letters, by trying them in order of cost and letters.
    Also what the repaired turns are."""
    seen, must_go, cut = set(), [], []
    for role, text in turns:
        bare = text.strip(SPACES)
        must_go.append(not bare or (role, text) in seen)
        cut.append(bool(bare) and bare[-1] not in ".!?")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        roles = "".join(r[:1] or "-" for r, _ in out)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if (i, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, out))
            if not must_go[i]:
                heapq.heappush(heap, (cost + 5 * cut[i], audit + "K", i + 1, (*out, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + 5 * cut[i], audit + "R", i + 1, (*out, (role, turns[i][1]))))


def test_repairs_are_the_cheapest_with_the_least_letters(spark):
    rng = random.Random(7)
    talks = {}
    for c in range(400):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(0, 6)
        turns = [(r, f"t{rng.randrange(9)}" + rng.choice(("", ".", ".", "! ", "?"))) for r in roles]
        for i in range(len(turns)):
            damage = rng.randrange(9)
            if damage < 3:
                turns[i] = ((rng.choice(["user", "assistant", "system", "tool", ""]), turns[i][1]), (turns[i][0], rng.choice(["", " \n"])), turns[i - 1])[damage]
        talks[c] = turns
    talks[400] = [("user", f"{i}.") for i in range(3000)]
    rows = [(c, i, r, t, "x", "y") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found.keys() == {c for c, turns in talks.items() if turns}
    assert found[400].cost == 1500 and found[400].audit == "KR" * 1500
    for c, r in found.items():
        if c < 400:
            assert (r.cost, r.audit, [tuple(t) for t in r.repaired]) == cheapest(talks[c]), talks[c]


def test_faults_are_counted_once_for_each_turn(spark):
    rows = [
        (1, None, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 1, "user", "Hi."),
        (1, 4, "assistant", None),
        (1, 5, None, "and then"),
        (None, None, "user", ""),
        (None, None, "user", ""),
    ]
    table = spark.createDataFrame([(*r, None, None) for r in rows], COLUMNS)
    first, nulls = sorted(repair_conversations(table).collect(), key=lambda r: r.conv_id is None)
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 1, 1, 1, 2)
    assert (nulls.gaps, nulls.blank, nulls.duplicate, nulls.cost, nulls.audit, nulls.repaired) == (0, 2, 0, 4, "DD", [])
    assert repair_conversations(table.limit(0)).count() == 0
