# The conversations below are made up for the tests.
import hashlib
import heapq
import random
import re

import pytest

from salescope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault string, audit string"
WHOLE = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """All edits of a short conversation, cheapest and alphabetically first ones first."""
    seen, faults = set(), []
    for _, role, text in rows:
        stripped = text.strip(SPACE)
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else
                      "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if at == len(rows) and WHOLE.fullmatch(initials):
            return cost, audit, faults, "\n".join(f"{role}:{text}" for role, text in kept)
        state = (at, initials[-1:], len(initials) == 1)
        if (audit, at) in done or not re.fullmatch(r"s?(ua)*u?", initials):
            continue
        done.add((audit, at))
        for role in ("user", "assistant"):
            if audit[-4:] != "IIII":
                heapq.heappush(heap, (cost + 2, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, kept))
            if faults[at] not in ("blank", "duplicate"):
                stays = faults[at] == "truncated"
                heapq.heappush(heap, (cost + stays, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + stays, audit + "R", at + 1, (*kept, (new, text))))
    raise AssertionError(state)


def test_repair_equals_trying_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 3)
    draw = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "well", " \n", "", "So? ", "é."]
    talks = {i: [(t, draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"Turn {t}{draw.choice('.. ')}")
                 for t in sorted(draw.sample(range(12), draw.randrange(1, 7)))] for i in range(400)}
    rows = [(i, *turn, "clash", None) for i, talk in talks.items() for turn in talk]
    draw.shuffle(rows)
    repaired = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: r for r in conversations.conversation_report(repaired).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        cost, audit, faults, text = plain_repair(talk)
        turns, initials = [t for t, _, _ in talk], [role[:1] for _, role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert tuple(got[i]) == (i, max(turns) - min(turns) + 1 - len(turns), *map(faults.count, conversations.FAULTS[1:]),
                                 illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), talk


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Ho."), (1, None, None, None), (1, 5, "user", "A."),
            (1, 5, "user", "A."), (1, 5, "assistant", "B."), (2, 1, "assistant", "x" * 3_000_000 + ".")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = conversations.repair_conversations(frame).collect()
    edits = {}
    for r in repaired:
        edits.setdefault(r.conv_id, []).append((r.role, r.fault, r.edit))
    assert edits[None] == [("user", None, "keep"), ("assistant", None, "keep")]
    assert edits[2] == [("user", None, "insert"), ("assistant", None, "keep")]
    assert sorted(edits[1], key=str)[0] == ("", "blank", "delete") and len(edits[1]) >= 4
    assert conversations.repair_conversations(frame.limit(0)).collect() == []


@pytest.mark.parametrize("turns", [200_001])
def test_long_conversation_is_carried_across_batches(spark, monkeypatch, turns):
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    frame = spark.range(turns).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat('Turn ', id, '.') as text")
    report = conversations.conversation_report(conversations.repair_conversations(frame)).collect()
    assert [(r.conv_id, r.gaps, r.cost, r.audit) for r in report] == [(7, 0, 2, "K" * turns + "I")]
