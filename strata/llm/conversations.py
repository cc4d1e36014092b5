"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Every turn is kept, given another role or
deleted, and empty turns are inserted where one is missing. Which edits are
cheapest depends on the whole conversation, but after each turn only four states
matter: nothing said yet, and the role that spoke last.

The edits are found by divide and conquer in linear space (Hirschberg). Costs
are carried forwards from the start and backwards from the end to a turn in the
middle, where the best state to cross it is chosen; then both halves are solved
alike. A conversation of any length is split into segments first. These meet at
their borders in the same way, so no task needs a long conversation as a whole.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost and edits that complete a conversation which ends in each state.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT_COST, 2 * INSERT), USER: (INSERT_COST, INSERT), ASSISTANT: (0, "")}

#: What a turn allows: 0 to 3 for its role (system, user, assistant, other), 4 more if it is truncated, or 8 if it must go.
TRUNCATED, MUST_GO = 4, 8

Vector = tuple  # for each state None, or (cost, rank of the edits so far among those of all states)


@lru_cache(maxsize=None)
def edits_of(kind: int, state: int) -> dict[int, tuple[int, str]]:
    """For every state that a turn can lead to: the least cost and its edits, first in ASCII order among equals."""
    found = {state: (DELETE_COST, DELETE)}
    if kind == MUST_GO:
        return found
    extra, role = (TRUNCATED_COST if kind >= TRUNCATED else 0), {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(kind % TRUNCATED)
    if state == START and role == SYSTEM:
        found[SYSTEM] = (extra, KEEP)
    for inserts, before in ((0, state), (1, FOLLOWS[state])):
        after, cost = FOLLOWS[before], extra + inserts * INSERT_COST
        for way in ((cost, inserts * INSERT + KEEP) if role == after else None, (cost + REROLE_COST, inserts * INSERT + REROLE)):
            if way and way < found.get(after, (np.inf, "")):
                found[after] = way
    return found


@lru_cache(maxsize=None)
def forwards(vector: Vector, kind: int) -> tuple[Vector, int]:
    """The vector after one more turn, with the least cost taken off, and that cost.

    No state's edits begin with another state's edits, so ranks stay valid
    whatever follows.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for state, (cost, rank) in ((s, v) for s, v in enumerate(vector) if v):
        for after, (more, edits) in edits_of(kind, state).items():
            best[after] = min(best.get(after, (np.inf, 0, "")), (cost + more, rank, edits))
    least, order = min(best.values())[0], sorted(best, key=lambda s: best[s][1:])
    return tuple((best[s][0] - least, order.index(s)) if s in best else None for s in range(4)), least


@lru_cache(maxsize=None)
def backwards(costs: tuple, kind: int) -> tuple:
    """Cost from each state before a turn to the end, up to a constant, from the costs after it."""
    found = [min(more + costs[after] for after, (more, _) in edits_of(kind, state).items()) for state in range(4)]
    return tuple(c - min(found) for c in found)


def cross(vector: Vector, costs: tuple) -> int:
    """The state through which the cheapest edits pass, first in ASCII order among equals."""
    return min((v[0] + costs[s], v[1], s) for s, v in enumerate(vector) if v)[2]


def only(state: int, value, other) -> tuple:
    return tuple(value if s == state else other for s in range(4))


def best_edits(kinds: list[int], start: int, end: int) -> list[str]:
    """The edits of every turn on the best way from one state to another."""
    edits, todo = [""] * len(kinds), [(0, len(kinds), start, end)]
    while todo:
        low, high, start, end = todo.pop()
        if high - low == 1:
            edits[low] = edits_of(kinds[low], start)[end][1]
        elif high > low:
            middle = (low + high) // 2
            vector, costs = only(start, (0, 0), None), only(end, 0, np.inf)
            for kind in kinds[low:middle]:
                vector, _ = forwards(vector, kind)
            for kind in reversed(kinds[middle:high]):
                costs = backwards(costs, kind)
            state = cross(vector, costs)
            todo += [(low, middle, start, state), (middle, high, state, end)]
    return edits


def segment_ways(kinds: list[int]) -> list[list[int | None]]:
    """Cost and rank of the best way through a segment, for each state before it and after it."""
    ways = []
    for start in range(4):
        vector, total = only(start, (0, 0), None), 0
        for kind in kinds:
            vector, least = forwards(vector, kind)
            total += least
        ways.append([x for v in vector for x in ((v[0] + total, v[1]) if v else (None, None))])
    return ways


def join_segments(segments: list[list[list[int | None]]]) -> tuple[list[int], int]:
    """The states at all borders of a conversation's segments, and the cost of its edits."""
    vectors = [only(START, (0, 0), None)]
    for ways in segments:
        best: dict[int, tuple[int, int, int]] = {}
        for state, (cost, rank) in ((s, v) for s, v in enumerate(vectors[-1]) if v):
            for after in range(4):
                more, order = ways[state][2 * after : 2 * after + 2]
                if more is not None:
                    best[after] = min(best.get(after, (np.inf, 0, 0)), (cost + more, rank, order))
        order = sorted(best, key=lambda s: best[s][1:])
        vectors.append(tuple((best[s][0], order.index(s)) if s in best else None for s in range(4)))
    costs = tuple(ENDINGS[s][0] for s in range(4))
    borders = [cross(vectors[-1], costs)]
    total = vectors[-1][borders[0]][0] + costs[borders[0]]
    for ways, vector in zip(reversed(segments), reversed(vectors[:-1])):
        costs = tuple(min(w[2 * after] + costs[after] for after in range(4) if w[2 * after] is not None) for w in ways)
        borders.append(cross(vector, costs))
    return borders[::-1], total


class Repaired(NamedTuple):
    """``reports``: one row per conversation; ``turns``: the turns of the repaired conversations."""

    reports: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Find and apply the cheapest edits that give every conversation a sound structure.

    Turns are taken by number, those without one first; turns of equal number by
    role and the first 64 characters of the text. Each turn has at most one fault, the first that holds:
    ``blank`` (only white space), ``duplicate`` (role and text came earlier) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
    turns are always deleted. Keeping a turn costs nothing, another role 3, a
    deletion 4, an inserted empty turn 3, and keeping a truncated turn 3 more.
    Of equally cheap edits those whose letters come first in ASCII order count.

    ``reports`` has the conversation's id, ``gaps`` (turn numbers missing between
    the first and the last), the number of turns with each fault, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``,
    the letters of all edits in order (K, R, D, I). ``turns`` has the id,
    ``place`` (orders the turns), ``edit``, ``role`` and ``text``. Null roles and
    texts count as empty, an empty role as none that may stay. Rows without an
    id form one conversation, and a conversation needs no turns left.
    """
    own = rows.select(
        F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    kind_of_id = own.schema["conv"].dataType
    id_type, id_name = to_arrow_type(kind_of_id), kind_of_id.simpleString()
    digest = lambda *parts: F.unhex(F.md5(F.concat_ws("\0", *(F.coalesce(F.col(p).cast("string"), F.lit("\1")) for p in parts))))
    own = own.withColumn("said", digest("role", "text")).withColumn("row", digest("conv", "turn", "role", "text"))
    body = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    facts = {
        "opening": F.left("text", F.lit(64)),
        "blank": body == "",
        "cut": ~F.right(body, F.lit(1)).isin(".", "!", "?"),
        "spoken": F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))) - 1, F.lit(-1)).cast("int"),
    }
    # everything but the texts: a few bytes a turn, copies counted
    turns = stored(own.withColumns(facts).groupBy("conv", "turn", "role", "opening", "said", "row", "blank", "cut", "spoken").agg(F.count(F.lit(1)).alias("copies")), "turns")
    again = turns.groupBy("conv", "said").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    again = again.select(F.col("conv").alias("of"), F.col("said").alias("what"), F.col("first.turn").alias("first"), F.lit(True).alias("repeated"))
    repeated = F.coalesce(F.col("repeated") & ~F.col("first").eqNullSafe(F.col("turn")), F.lit(False))
    order = ["conv", "turn", "role", "opening", "row"]
    ordered = (
        turns.join(again, F.col("conv").eqNullSafe(F.col("of")) & (F.col("said") == F.col("what")), "left")
        .select(*order, "blank", repeated.alias("repeated"), "cut", "spoken", "copies")
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )

    def cut_segments(batches):
        """One row for every run of turns of one conversation, with the ways through it."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            conv = batch["conv"].to_pylist()
            starts = [i for i in range(len(conv)) if i == 0 or conv[i] != conv[i - 1]]
            blank, repeated, cut, spoken, copies, turn = (batch[c].to_pylist() for c in ("blank", "repeated", "cut", "spoken", "copies", "turn"))
            kinds = [MUST_GO if b or r else s % TRUNCATED + TRUNCATED * c for b, r, c, s in zip(blank, repeated, cut, spoken)]
            found = []
            for low, high in zip(starts, [*starts[1:], len(conv)]):
                spare = sum(copies[low:high]) - (high - low)
                numbers = [t for t in turn[low:high] if t is not None]
                found.append(
                    {
                        "conv": conv[low], "segment": number, "ways": segment_ways(kinds[low:high]), "spare": spare,
                        "blank": sum(copies[i] for i in range(low, high) if blank[i]),
                        "duplicate": sum(copies[i] if repeated[i] else copies[i] - 1 for i in range(low, high) if not blank[i]),
                        "truncated": sum(1 for i in range(low, high) if kinds[i] in range(TRUNCATED, MUST_GO)),
                        "illegal": spare + sum((spoken[i - 1], spoken[i]) not in ((0, 1), (1, 2), (2, 1)) for i in range(low + 1, high)),
                        "speakers": [spoken[low], spoken[high - 1]], "numbers": [numbers[0], numbers[-1], len(set(numbers))] if numbers else None,
                        "kinds": kinds[low:high], "copies": copies[low:high], "rows": batch["row"][low:high].to_pylist(),
                    }
                )
                number += 1
            yield pa.RecordBatch.from_pylist(found, schema=segment_schema)

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    segment_fields = {
        "conv": (id_type, id_name), "segment": (pa.int64(), "long"), "ways": (pa.list_(longs), "array<array<long>>"), "spare": (pa.int64(), "long"),
        **{c: (pa.int64(), "long") for c in ("blank", "duplicate", "truncated", "illegal")},
        "speakers": (ints, "array<int>"), "numbers": (longs, "array<long>"), "kinds": (ints, "array<int>"), "copies": (longs, "array<long>"), "rows": (pa.list_(pa.binary()), "array<binary>"),
    }
    segment_schema = pa.schema([(c, t) for c, (t, _) in segment_fields.items()])
    segments = stored(ordered.mapInArrow(cut_segments, ", ".join(f"{c} {t}" for c, (_, t) in segment_fields.items())), "segments")

    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    joined_schema = pa.schema([("conv", id_type), ("segment", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_()), *((c, pa.int64()) for c in counted)])

    def join_borders(batches):
        """The states before and after every segment; a conversation's figures stand at its last segment."""
        every = (row for batch in batches for row in batch.to_pylist())
        found = []
        for conv, group in groupby(every, key=lambda row: row["conv"]):
            parts = list(group)
            borders, cost = join_segments([p["ways"] for p in parts])
            figures = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")}
            figures["illegal"] += sum((a["speakers"][1], b["speakers"][0]) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(parts, parts[1:]))
            numbers = [p["numbers"] for p in parts if p["numbers"]]
            shared = sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:]))
            figures["gaps"] = numbers[-1][1] - numbers[0][0] + 1 - sum(n[2] for n in numbers) + shared if numbers else 0
            figures["cost"] = cost + DELETE_COST * sum(p["spare"] for p in parts)
            found += [
                {"conv": conv, "segment": p["segment"], "start": a, "end": b, "last": p is parts[-1], **(figures if p is parts[-1] else {})}
                for p, a, b in zip(parts, borders, borders[1:])
            ]
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist(found, schema=joined_schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema=joined_schema)

    borders = (
        segments.drop("kinds", "copies", "rows").repartition("conv").sortWithinPartitions("conv", "segment")
        .mapInArrow(join_borders, f"conv {id_name}, segment long, start int, end int, last boolean, " + ", ".join(f"{c} long" for c in counted))
    )

    edit_type = pa.struct([("at", pa.int32()), ("edit", pa.string()), ("role", pa.string()), ("row", pa.binary())])
    edited_schema = pa.schema([("segment", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit_type))])

    def apply_edits(batches):
        for batch in batches:
            found = []
            for part in batch.to_pylist():
                state, edits, audit = part["start"], [], []
                each = best_edits(part["kinds"], part["start"], part["end"])
                for letters, kind, copies, row in zip(each, part["kinds"], part["copies"], part["rows"]):
                    for letter in letters:
                        if letter != DELETE:
                            state = SYSTEM if letter == KEEP and kind % TRUNCATED == 0 else FOLLOWS[state]
                            edits.append({"at": len(edits), "edit": letter, "role": None if letter == KEEP else ROLES[state], "row": None if letter == INSERT else row})
                    audit.append(letters + DELETE * (copies - 1))
                if part["last"]:
                    for letter in ENDINGS[state][1]:
                        state = FOLLOWS[state]
                        edits.append({"at": len(edits), "edit": letter, "role": ROLES[state], "row": None})
                        audit.append(letter)
                found.append({"segment": part["segment"], "audit": "".join(audit), "edits": edits})
            yield pa.RecordBatch.from_pylist(found, schema=edited_schema)

    met = stored(borders, "borders")
    edited = stored(
        segments.select("segment", "kinds", "copies", "rows").join(met.select("segment", "start", "end", "last"), "segment")
        .mapInArrow(apply_edits, "segment long, audit string, edits array<struct<at:int,edit:string,role:string,row:binary>>")
        .join(met.select("segment", "conv"), "segment"),
        "edits",
    )
    audits = edited.groupBy(F.col("conv").alias("of")).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("segment", "audit"))), lambda s: s["audit"]), "").alias("audit"))
    reports = met.where("last").join(audits, F.col("conv").eqNullSafe(F.col("of"))).select(F.col("conv").alias(conversation), *counted, "audit")

    texts = own.groupBy("row").agg(F.first("role").alias("own_role"), F.first("text").alias("text"))
    places = edited.select("conv", "segment", F.explode("edits").alias("e")).select("conv", F.struct("segment", "e.at").alias("place"), "e.edit", "e.role", "e.row")
    said = places.join(texts, "row").select("conv", "place", "edit", F.coalesce("role", "own_role").alias("role"), "text")
    inserted = places.where("row is null").select("conv", "place", "edit", "role", F.lit("").alias("text"))
    repaired = said.union(inserted).withColumnRenamed("conv", conversation)
    return Repaired(reports, repaired)


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(id, sha256) of each conversation's ``role:text`` lines, to compare repaired conversations between systems.

    Turns pass in order and are not collected.
    """
    kind = turns.schema[conversation].dataType

    def digest(batches):
        lines = ((c, r, t) for b in batches for c, r, t in zip(*(b[x].to_pylist() for x in ("conv", "role", "text"))))
        found = []
        for conv, group in groupby(lines, key=lambda line: line[0]):
            total, between = sha256(), ""
            for _, role, text in group:
                total.update(f"{between}{role}:{text}".encode())
                between = "\n"
            found.append({"conv": conv, "sha256": total.hexdigest()})
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("conv", to_arrow_type(kind)), ("sha256", pa.string())])
    rows = turns.select(F.col(conversation).alias("conv"), "place", "role", "text").repartition("conv").sortWithinPartitions("conv", "place")
    return rows.mapInArrow(digest, f"conv {kind.simpleString()}, sha256 string").withColumnRenamed("conv", conversation)
