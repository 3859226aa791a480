"""Repair the structure of damaged conversations at the least cost.

A sound conversation may open with a system turn, and then user and assistant
take turns, the assistant last. Rows can be blank, repeated or cut off, and rows can be
missing. Each row is kept, given another role or deleted, and empty turns may be
inserted. The repair with the least total cost is wanted; of equally cheap ones, that
whose edits come first in the alphabet.

This is a lightest derivation in a weighted hypergraph. An item says that the
first so many rows are repaired and whose turn came last. It follows from an earlier item together
with a way to treat the next row, and its weight (cost, edits) is never less than
that of the item it came from. So an agenda that always takes the lightest
item finds the final weight of each when it is taken, and stops at the goal.

A conversation of any length is cut into stretches of rows, wherever they lie. A
stretch tells how to get from each state to each other one at the least cost,
and the same agenda then joins the stretches. Texts take no part in all this; they are
looked up for the rows that stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.storage import settled

_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
_STRETCH = 500  # rows
#: States are the initial of the last turn, or "" at the start: the turns that may follow.
_FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
_GOALS = ("", "a")

#: From each state: (next state, cost, edits) of the ways on.
Ways = dict[str, list[tuple[str, int, str]]]


def _next(state: str) -> str:
    """The role that an inserted or changed turn takes."""
    return _FOLLOWERS[state][-1]


@lru_cache
def row_ways(code: str) -> Ways:
    """Ways to treat a row. ``code`` is its role's initial, in upper case if the row is
    cut off, or ``x`` for each of some rows that have to go.

    A turn may be inserted before a row that stays. Before a deleted one it would cost the
    same as after it and come later in the alphabet, and two in a row never pay, as
    both could be left out again.
    """
    ways: Ways = {start: [(start, _DELETE * len(code), "D" * len(code))] for start in _FOLLOWERS}
    if code[0] != "x":
        for start in _FOLLOWERS:
            for state, paid, edits in ((start, 0, ""), (_next(start), _INSERT, "I")):
                cost = paid + _TRUNCATED * code.isupper()
                ways[start].append((_next(state), cost + _REROLE, edits + "R"))
                if code.lower() in _FOLLOWERS[state]:
                    ways[start].append((code.lower(), cost, edits + "K"))
    return ways


def _steps(codes: str) -> list[Ways]:
    return [row_ways(code) for code in re.findall("x+|.", codes)]


#: After the last row, a turn may be inserted.
_END: Ways = {state: [(state, 0, ""), (_next(state), _INSERT, "I")] for state in _FOLLOWERS}


def lightest(steps: Sequence[Ways], start: str, goals: Sequence[str], first_only: bool) -> dict[str, tuple[int, str]]:
    """The least (cost, edits) with which all ``steps`` lead from ``start`` to each goal, or to the first reached."""
    agenda = [(0, "", 0, start)]
    taken: set[tuple[int, str]] = set()
    found: dict[str, tuple[int, str]] = {}
    while agenda:
        cost, edits, done, state = heappop(agenda)
        if (done, state) in taken:
            continue
        taken.add((done, state))
        if done < len(steps):
            for after, more, letters in steps[done][state]:
                if (done + 1, after) not in taken:
                    heappush(agenda, (cost + more, edits + letters, done + 1, after))
        elif state in goals:
            found[state] = cost, edits
            if first_only or len(found) == len(goals):
                break
    return found


@lru_cache(100_000)
def stretch_ways(codes: str, start: str) -> tuple[tuple[str, int, str], ...]:
    """The lightest ways through a stretch of rows from ``start``."""
    found = lightest(_steps(codes), start, tuple(_FOLLOWERS), False)
    return tuple((state, *weight) for state, weight in found.items())


@lru_cache(100_000)
def whole_repair(codes: str) -> tuple[int, str]:
    """(cost, edits) of the lightest repair of all rows of a conversation."""
    return min(lightest([*_steps(codes), _END], "", _GOALS, True).values())


def joined_repair(stretches: Sequence[str]) -> tuple[int, str]:
    """The same for a conversation in several stretches."""
    if len(stretches) == 1:
        return whole_repair(stretches[0])
    steps = [{start: list(stretch_ways(codes, start)) for start in _FOLLOWERS} for codes in stretches]
    return min(lightest([*steps, _END], "", _GOALS, True).values())


def replay(edits: str, initials: str, state: str = "") -> tuple[list[tuple[int, str]], str]:
    """(row, new role) of the turns that stay, with row -1 for an inserted one and an
    empty role for an unchanged one; and the last state."""
    turns, row = [], 0
    for letter in edits:
        if letter in "IR":
            state = _next(state)
            turns.append((-1 if letter == "I" else row, _ROLES[state]))
        elif letter == "K":
            state = initials[row]
            turns.append((row, ""))
        row += letter != "I"
    return turns, state


# ------------------------------------------------------------- on Spark

_STRETCHES = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("codes", pa.string()), ("initials", pa.string()), ("copies", pa.list_(pa.int64())),
    ("turns", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64())), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64())])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into stretches of one conversation."""
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        rows = batch.to_pylist()
        found = []
        for conv_id, of_one in groupby(rows, key=lambda r: r["conv_id"]):
            of_one = list(of_one)
            for at in range(0, len(of_one), _STRETCH):
                part = of_one[at:at + _STRETCH]
                codes = ["x" if r["blank"] or r["earlier"] else r["initial"].upper() if r["truncated"] else r["initial"] for r in part]
                found.append({
                    "conv_id": conv_id, "place": place, "codes": "".join(c + "x" * (r["copies"] - 1) for c, r in zip(codes, part)),
                    "initials": "".join(r["initial"] * r["copies"] for r in part), "copies": [r["copies"] for r in part],
                    "turns": [r["turn"] for r in part], "keys": [r["key"] for r in part],
                    "blank": sum(r["copies"] for r in part if r["blank"]),
                    "duplicate": sum(r["copies"] - (not r["earlier"]) for r in part if not r["blank"]),
                    "truncated": sum(c.isupper() for c in codes)})
                place += 1
        yield pa.RecordBatch.from_pylist(found, schema=_STRETCHES)


_REPAIRS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("state", pa.string()), ("edits", pa.string()), ("report", pa.struct([
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]))])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose stretches follow one another: the edits of each stretch, and with the first a report."""
    rows = (row for batch in batches for row in batch.to_pylist())
    found = []
    for conv_id, stretches in groupby(rows, key=lambda r: r["conv_id"]):
        stretches = list(stretches)
        cost, audit = joined_repair([s["codes"] for s in stretches])
        initials = "".join(s["initials"] for s in stretches)
        legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
        turns = [(s["low"], s["high"], s["different"]) for s in stretches if s["low"] is not None]
        shared = sum(a[1] == b[0] for a, b in zip(turns, turns[1:]))  # a turn that goes on in the next stretch
        gaps = turns[-1][1] - turns[0][0] + 1 - sum(t[2] for t in turns) + shared if turns else 0
        report = {"gaps": gaps, "illegal": max(0, len(initials) - 1) - legal, "cost": cost, "audit": audit,
                  **{name: sum(s[name] for s in stretches) for name in ("blank", "duplicate", "truncated")}}
        state, at = "", 0
        for i, s in enumerate(stretches):
            end, left = at, len(s["codes"])
            while left:
                left -= audit[end] != "I"
                end += 1
            edits = audit[at:] if i == len(stretches) - 1 else audit[at:end]
            found.append({"conv_id": conv_id, "place": s["place"], "state": state, "edits": edits, "report": None if i else report})
            state, at = replay(edits, s["initials"], state)[1], end
        if len(found) > 5000:
            yield pa.RecordBatch.from_pylist(found, schema=_REPAIRS)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema=_REPAIRS)


_TURNS = pa.schema([("conv", pa.int64()), ("place", pa.int64()), ("step", pa.int32()), ("at_turn", pa.int64()),
                    ("of_key", pa.int64()), ("new_role", pa.string())])


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of repaired stretches; inserted ones have no key."""
    for batch in batches:
        found = []
        for s in batch.to_pylist():
            row_of = np.repeat(np.arange(len(s["copies"])), s["copies"])
            for step, (row, role) in enumerate(replay(s["edits"], s["initials"], s["state"])[0]):
                i = row_of[row] if row >= 0 else None
                found.append((s["conv_id"], s["place"], step, None if i is None else s["turns"][i], None if i is None else s["keys"][i], role or None))
        yield pa.RecordBatch.from_pylist([dict(zip(_TURNS.names, f)) for f in found], schema=_TURNS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's turns, which follow one another."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
    ids, digests = [], []
    for conv_id, turns in groupby(rows, key=lambda r: r[0]):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(turns):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        ids.append(conv_id)
        digests.append(digest.hexdigest())
    yield pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})


def _read(rows: DataFrame) -> DataFrame:
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")}
    return (rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text.values())
            .withColumn("key", F.xxhash64("role", "text")))


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    ``rows`` needs ``conv_id``, ``turn`` (integers), ``role`` and ``text``; other
    columns are ignored. A null role or text counts as one blank; rows without
    ``conv_id`` are one conversation. Rows stand in the order of ``turn``, null
    first, and rows of one turn in that of their roles. Each row has at most one
    fault: it is blank, repeats role and text of an earlier row, or doesn't end
    in ``.``, ``!`` or ``?``.

    The report has ``conv_id``; ``gaps``, the missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` rows; ``illegal``, neighbours whose roles may
    not follow one another; ``cost``; and ``audit``, a letter for each edit: K(eep), R(erole), D(elete)
    and I(nsert). The turns have ``conv_id``, ``place`` and ``step``, by which they are ordered, ``role`` and
    ``text``. Empty tables give empty results.
    """
    read = _read(rows)
    space = r"[\x20\x09-\x0D]"
    initial = F.substring("role", 1, 1)
    # Copies of a row in one turn are one row with a count, so no group of them is ever gathered.
    outline = settled(read.groupBy("conv_id", "turn", "key").agg(
        F.count("*").alias("copies"), F.any_value(F.when(initial.isin("s", "u", "a"), initial).otherwise("o")).alias("initial"),
        F.any_value(~F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).alias("blank"),
        F.any_value(~F.regexp_like("text", F.lit(rf"[.!?]{space}*\z"))).alias("truncated"), F.any_value("role").alias("role")))
    met = (outline.groupBy(F.col("conv_id").alias("conv"), F.col("key").alias("of_key"))
           .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns")).where("turns > 1"))
    marked = (outline.join(met, _same(F.col("conv_id"), F.col("conv")) & (F.col("key") == F.col("of_key")), "left")
              .withColumn("earlier", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))))
    order = ["conv_id", "turn", "role", "key"]
    columns = ", ".join(f"{f.name} {'array<long>' if pa.types.is_list(f.type) else 'string' if f.type == pa.string() else 'long'}" for f in _STRETCHES)
    stretches = settled(marked.select(*order, "copies", "initial", "blank", "truncated", "earlier")
                        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_stretches, columns))

    repairs = settled(
        stretches.select("conv_id", "place", "codes", "initials", "blank", "duplicate", "truncated", F.array_min("turns").alias("low"),
                         F.array_max("turns").alias("high"), F.size(F.array_distinct(F.array_compact("turns"))).alias("different"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "place")
        .mapInArrow(_repairs, "conv_id long, place long, state string, edits string, report struct<gaps:long, blank:long, "
                    "duplicate:long, truncated:long, illegal:long, cost:long, audit:string>"))
    remaining = settled(stretches.select("conv_id", "place", "initials", "copies", "turns", "keys")
                        .join(repairs.select("place", "state", "edits"), "place")
                        .mapInArrow(_remaining, "conv long, place long, step int, at_turn long, of_key long, new_role string"))
    kept = (read.join(remaining.where("of_key is not null"), _same(F.col("conv_id"), F.col("conv")) & _same(F.col("turn"), F.col("at_turn"))
                      & (F.col("key") == F.col("of_key")))
            .select("conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"), "text").dropDuplicates(["place", "step"]))
    inserted = remaining.where("of_key is null").select(F.col("conv").alias("conv_id"), "place", "step", F.col("new_role").alias("role"),
                                                        F.lit("").alias("text"))
    return repairs.where("report is not null").select("conv_id", "report.*"), kept.union(inserted)


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, of the repaired
    turns as lines ``role:text``, for each ``conv_id`` in ``conversations``.

    A conversation without rows, or without turns after the repair, has an empty text.
    """
    report, turns = repair_conversations(rows)
    digests = (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
               .mapInArrow(_digests, "conv_id long, repaired_sha256 string"))
    whole = conversations.select(F.col("conv_id").cast("long").alias("conv")).distinct()
    for part in (report, digests):
        whole = whole.join(part, _same(F.col("conv"), F.col("conv_id")), "left").drop("conv_id")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return whole.select(F.col("conv").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
