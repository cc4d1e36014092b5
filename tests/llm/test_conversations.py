"""Repaired conversations against an exhaustive search for the cheapest edits. All turns are made up."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from strata.llm.conversations import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, segment int, audit string"


def _search(turns, kinds):
    """(cost, audit, repaired turns) of the cheapest edits, by trying all of them in order of cost and letters."""
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, at, roles, said = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, said
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 60:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*said, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, said))
            if kinds[at] not in ("blank", "duplicate"):
                more = cost + 3 * (kinds[at] == "truncated")
                heapq.heappush(heap, (more, audit + "K", at + 1, roles + (role[:1] or "-"), (*said, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (more + 3, audit + "R", at + 1, roles + other[0], (*said, (other, text))))


def _expected(rows):
    turns = [(r[2] or "", r[3] or "") for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))]
    kinds = []
    for i, (role, text) in enumerate(turns):
        body = text.strip(" \t\n\x0b\x0c\r")
        kinds.append("blank" if not body else "duplicate" if (role, text) in turns[:i] else "truncated" if body[-1] not in ".!?" else "")
    numbers = {r[1] for r in rows if r[1] is not None}
    cost, audit, said = _search(turns, kinds)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **{k: kinds.count(k) for k in ("blank", "duplicate", "truncated")},
        "illegal": illegal, "cost": cost, "audit": audit, "sha256": sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest(),
    }


def _conversations(count, turns):
    draw = random.Random(turns)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No.", "Is it?", "a b", " ", "", None, "Fine!\n", "so", "One.", "Two.", "Three"]
    for conv in range(count):
        for turn in range(draw.randrange(1, turns)):
            row = (conv or None, draw.choice([turn, turn, turn, turn + 1, None]), draw.choice(roles), draw.choice(texts), 0, "x")
            yield from [row] * draw.choice([1, 1, 1, 1, 2])


@pytest.mark.parametrize("batch", [10_000, 2])
def test_edits_match_exhaustive_search(spark, batch):
    """With two rows a batch every conversation is split into segments."""
    rows = list(_conversations(150, 6))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
        digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(found.turns).collect()}
        got = {r["conv_id"]: r.asDict() for r in found.reports.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv in {r[0] for r in rows}:
        want = _expected([r for r in rows if r[0] == conv])
        want["sha256"] = want["sha256"] if set(want["audit"]) - {"D"} else None
        assert got[conv] | {"sha256": digests.get(conv)} == {"conv_id": conv, **want}
    assert len(got) == len({r[0] for r in rows})


def test_one_very_long_conversation(spark):
    """A sound conversation of 30,000 turns with one turn missing in the middle."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", 0, "") for i in range(30_000) if i != 15_001]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = found.reports.first()
    assert (report["gaps"], report["illegal"], report["cost"]) == (1, 1, 3)
    assert report["audit"] == "K" * 15_001 + "I" + "K" * 14_998
    assert found.turns.count() == 30_000


def test_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.reports.count() == 0 and conversation_digests(found.turns).count() == 0
