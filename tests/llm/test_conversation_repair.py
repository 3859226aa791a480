"""Conversation repair against all possible edits of short conversations."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from parcelstar.llm import conversation_repair
from parcelstar.llm.conversation_repair import repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(rows: list[tuple[str, str]], inserts: int):
    """(cost, edits, turns) of every sound outcome; ``rows`` are (role and text, fault)."""
    slots = [[()] + [c for n in range(1, inserts + 1) for c in product("ua", repeat=n)]] * (len(rows) + 1)
    edits = [["D"] if fault in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for _, fault in rows]
    names = {"u": "user", "a": "assistant"}
    for inserted in product(*slots):
        for chosen in product(*edits):
            cost, letters, turns = 0, "", []
            for before, edit, (row, fault) in zip(inserted, [*chosen, None], [*rows, (None, None)]):
                cost += 5 * len(before)
                letters += "I" * len(before)
                turns += [(names[r], "") for r in before]
                if edit is None:
                    break
                cost += {"K": 0, "R": 1, "D": 2}[edit[0]] + 5 * (fault == "truncated" and edit != "D")
                letters += edit[0]
                if edit != "D":
                    turns.append((names[edit[1]] if edit[0] == "R" else row[0], row[1]))
            if SOUND.fullmatch("".join(role[:1] for role, _ in turns)):
                yield cost, letters, turns


def plain_report(rows: list[tuple[int | None, str, str]], inserts: int = 1) -> tuple:
    """What ``repair_report`` says of rows (turn, role, text) that stand in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, left = min(all_repairs([(r[1:], f) for r, f in zip(rows, faults)], inserts), key=lambda x: x[:2])
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal,
            cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [500, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "_STRETCH", stretch)
    pick = random.Random(stretch)
    conversations = {}
    for conv_id in range(100):
        turns = sorted(pick.sample(range(9), 4 if conv_id % 20 == 0 else pick.randint(1, 3)))
        # Made-up turns, some of them blank, repeated or cut off.
        rows = [(t, pick.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
                 pick.choice(["Yes.", "No!", "Why? \n", "cut", "", " \t", "é", f"Own text {t}."])) for t in turns]
        if len(rows) < 3 and pick.random() < 0.3:
            rows.insert(1, rows[0])
        conversations[conv_id] = rows
    conversations[400] = [(None, "user", "First."), (3, "assistant", "Second.")]
    table = spark.createDataFrame([(c, *row, 0) for c, rows in conversations.items() for row in rows],
                                  "conv_id long, turn int, role string, text string, cost int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999]], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    assert len(found) == len(conversations) + 1
    for conv_id, rows in conversations.items():
        assert found[conv_id] == plain_report(rows, 2 if len(rows) < 2 else 1), rows
    assert found[999] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_odd_rows(spark):
    rows = [(1, 0, None, None), (1, 1, "user", "Hello."), (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
            *[(2, 5, "user", "same.")] * 3000, *((3, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(4001))]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in repair_report(table, table).collect()}
    assert found[1]["blank"] == 1 and found[1]["audit"] == "DD"
    assert found[None]["audit"] == "KK"
    assert found[2]["duplicate"] == 2999 and found[2]["audit"] == "D" * 3000
    assert found[3]["cost"] == 2 and found[3]["audit"] == "K" * 4000 + "D"
    assert repair_report(table.limit(0), table.limit(0)).count() == 0
