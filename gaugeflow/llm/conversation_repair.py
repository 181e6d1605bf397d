"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. Blank turns and repeated ones must go;
turns that break off count against whoever keeps them. Each turn may be kept,
given another role or deleted, and empty turns may be inserted. Among the
cheapest ways the one whose edit letters come first in ASCII order is taken.

What the rest of a conversation will cost depends on the turns to come, so the
costs are worked out from its end. They are stored only at checkpoints that lie
ever further apart, about twice the square root of the distance from the end.
The way forward then works out the costs between two checkpoints again and emits
the edits, so that neither way holds a whole conversation.

The way back reads small marks of the turns, not their texts; identical turns
are counted before they move. The way forward reads the texts of a conversation
in order, as a stream: its output is a running text, which no two tasks can
write at once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# States of a sound conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
# Which turns may be kept, by initial, and the state that they lead to.
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The state after a new or changed turn; its role follows from it.
_NEXT = (2, 2, 3, 2)
_NEW_ROLE = {2: "user", 3: "assistant"}
_INFINITE = 1 << 40
_SOUND_PAIRS = {"su", "ua", "au"}

# Rows of a conversation in order. Texts of one turn and role go by their start, then by digest.
_ORDER = ["conv_id", "turn", "role", "head", "digest"]

EDITS = "conv_id long, turn long, role string, fault string, edit string, cost long, new_role string, text string"


def _with_inserts(costs: Iterable[int]) -> tuple[int, ...]:
    costs = tuple(costs)
    for _ in range(2):
        costs = tuple(min(cost, INSERT_COST + costs[_NEXT[state]]) for state, cost in enumerate(costs))
    return costs


# Cost to go in each state once all turns are read.
_END = _with_inserts((0, _INFINITE, _INFINITE, 0))


def _choices(initial: str, fault: str | None, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn that are open to a state: letter, cost and the state after it."""
    found = [(DELETE, DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        kept = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial in _KEPT[state]:
            found.append((KEEP, kept, _KEPT[state][initial]))
        found.append((REROLE, REROLE_COST + kept, _NEXT[state]))
    return found


def _costs_before(after: tuple[int, ...], initial: str, fault: str | None, memo: dict) -> tuple[tuple[int, ...], int]:
    """Costs to go before a turn from those after it, less their least, and that least cost.

    Costs of different states never lie far apart, so few different cases occur and ``memo`` holds them.
    """
    key = after, initial, fault
    if key not in memo:
        costs = _with_inserts(min(cost + after[then] for _, cost, then in _choices(initial, fault, state)) for state in range(4))
        memo[key] = tuple(cost - min(costs) for cost in costs), min(costs)
    return memo[key]


def _edit(after: tuple[int, ...], initial: str, fault: str | None, state: int, memo: dict) -> list[tuple[str, int, int]]:
    """The ASCII-least tight edits from a state up to and with those of a turn: letter, cost and state after each."""
    key = after, initial, fault, state
    if key not in memo:
        costs, least = _costs_before(after, initial, fault, memo)
        edits = []
        while not edits or edits[-1][0] == INSERT:
            togo = costs[state] + least
            tight = [choice for choice in _choices(initial, fault, state) if choice[1] + after[choice[2]] == togo]
            if INSERT_COST + costs[_NEXT[state]] + least == togo:
                tight.append((INSERT, INSERT_COST, _NEXT[state]))
            edits.append(min(tight))
            state = edits[-1][2]
        memo[key] = edits
    return memo[key]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _add_checkpoints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of turns, last turn first, with the costs to go after some of them."""
    memo: dict = {}
    costs, conv_id, distance = _END, None, 0
    for batch in batches:
        kept = []
        for row in batch.select(["conv_id", "initial", "fault"]).to_pylist():
            if distance == 0 or row["conv_id"] != conv_id:
                costs, conv_id, distance = _END, row["conv_id"], 0
            kept.append(list(costs) if math.isqrt(distance) ** 2 == distance else None)
            costs, _ = _costs_before(costs, row["initial"], row["fault"], memo)
            distance += 1
        yield batch.append_column("costs", pa.array(kept, pa.list_(pa.int64())))


def _edits_of(rows: list[dict], state: int, memo: dict) -> Iterator[tuple[dict, int]]:
    """Edits of the turns up to a checkpoint, each with the state after it."""
    after = [tuple(rows[-1]["costs"])]
    for row in reversed(rows[1:]):
        after.append(_costs_before(after[-1], row["initial"], row["fault"], memo)[0])
    for row in rows:
        for letter, cost, state in _edit(after.pop(), row["initial"], row["fault"], state, memo):
            yield _edited(row, letter, cost, state), state
        # Further copies of a turn are blank or duplicates: deleting them is always tight and comes first.
        for _ in range(row["copies"] - 1):
            yield _edited(row | {"fault": row["fault"] if row["fault"] == BLANK else DUPLICATE}, DELETE, DELETE_COST, state), state


def _edited(row: dict, letter: str, cost: int, state: int) -> dict:
    if letter == INSERT:
        return {"conv_id": row["conv_id"], "edit": letter, "cost": cost, "new_role": _NEW_ROLE[state], "text": ""}
    role = {KEEP: row["role"], REROLE: _NEW_ROLE.get(state), DELETE: None}[letter]
    text = None if letter == DELETE else row["text"]
    return {**{name: row[name] for name in ("conv_id", "turn", "role", "fault")}, "edit": letter, "cost": cost, "new_role": role, "text": text}


def _walk_forward(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Edits in order from marks and texts, each mark just before the texts of its turn."""
    memo: dict = {}

    def edits() -> Iterator[dict]:
        block, state, conv_id = [], 0, None
        for row in _rows(batches):
            if row["copies"] is None:
                if block[-1]["text"] is None:
                    block[-1]["text"] = row["text"]
                continue
            if block and block[-1]["costs"] is not None:
                for edit, state in _edits_of(block, state, memo):
                    yield edit
                block = []
                if row["conv_id"] != conv_id:
                    yield from _closing_turns(conv_id, state)
                    state = 0
            conv_id = row["conv_id"]
            block.append(row)
        if block:
            for edit, state in _edits_of(block, state, memo):
                yield edit
            yield from _closing_turns(conv_id, state)

    yield from _batches(edits(), schema)


def _closing_turns(conv_id: int | None, state: int) -> Iterator[dict]:
    while state not in (0, 3):
        state = _NEXT[state]
        yield _edited({"conv_id": conv_id}, INSERT, INSERT_COST, state)


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1_000, text_size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += len(row.get("text") or "")
        if len(held) >= size or length >= text_size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of ``conv_id, turn, role, text``, in order within each conversation.

    ``turn, role, fault`` are those of the edited turn, null for an inserted one;
    ``new_role, text`` are the repaired turn, null for a deleted one. All rows
    of a conversation lie together and in order in one partition.

    Turns are taken by ``turn``, null ones first; turns of equal number go by
    role and text. Roles and texts that are null count as one space, so such a
    turn is blank or has no place in a sound conversation. Rows without a
    ``conv_id`` form one conversation. Identical rows are repeated turns: one
    stays. Further columns are ignored.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.substring(text, 1, 64).alias("head"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"),
    )
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED)
    marks = rows.withColumn("fault", fault).groupBy(*_ORDER, "fault").agg(F.count("*").alias("copies"))
    by_text = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    repeated = (F.row_number().over(by_text) > 1) & ~F.col("fault").eqNullSafe(F.lit(BLANK))
    marks = marks.repartition("conv_id").withColumn("fault", F.when(repeated, DUPLICATE).otherwise(F.col("fault")))
    marks = marks.withColumn("initial", F.substring("role", 1, 1))
    backwards = marks.sortWithinPartitions(*[F.desc(name) for name in _ORDER])
    checked = backwards.mapInArrow(_add_checkpoints, T.StructType([*backwards.schema.fields, T.StructField("costs", T.ArrayType(T.LongType()))]))
    both = checked.unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions(*_ORDER, F.col("copies").isNull())
    schema = pa.schema([(part.split()[0], pa.int64() if part.split()[1] == "long" else pa.string()) for part in EDITS.split(", ")])
    return ordered.mapInArrow(lambda batches: _walk_forward(batches, schema), EDITS)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    conversation = None
    for row in _rows(batches):
        if conversation is None or conversation["conv_id"] != row["conv_id"]:
            if conversation is not None:
                yield _finished(conversation)
            conversation = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "turns"), 0)
            conversation |= {"conv_id": row["conv_id"], "audit": [], "hash": hashlib.sha256(), "lines": 0, "initial": None, "first": None, "last": None}
        conversation["audit"].append(row["edit"])
        conversation["cost"] += row["cost"]
        if row["edit"] != INSERT:
            if row["fault"]:
                conversation[row["fault"]] += 1
            initial = row["role"][:1]
            if conversation["initial"] is not None and conversation["initial"] + initial not in _SOUND_PAIRS:
                conversation["illegal"] += 1
            conversation["initial"] = initial
            if row["turn"] is not None and row["turn"] != conversation["last"]:
                conversation["first"] = row["turn"] if conversation["first"] is None else conversation["first"]
                conversation["last"] = row["turn"]
                conversation["turns"] += 1
        if row["edit"] != DELETE:
            line = f"{row['new_role']}:{row['text']}"
            conversation["hash"].update(("\n" * (conversation["lines"] > 0) + line).encode("utf-8", "surrogatepass"))
            conversation["lines"] += 1
    if conversation is not None:
        yield _finished(conversation)


def _finished(conversation: dict) -> dict:
    span = conversation["last"] - conversation["first"] + 1 - conversation["turns"] if conversation["turns"] else 0
    return conversation | {"gaps": span, "audit": "".join(conversation["audit"]), "repaired_sha256": conversation["hash"].hexdigest()}


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: what was wrong with its turns, the cost and letters of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles don't follow each other. The digest is of the repaired
    ``role:text`` lines, joined by line feeds.
    """
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    schema = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(({name: row[name] for name in names} for row in _summaries(batches)), schema)

    return repair_conversations(turns).mapInArrow(summarize, SUMMARY)
