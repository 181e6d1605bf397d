"""Conversation repair against a search of all edits, cheapest and ASCII-least first."""

import hashlib
import heapq
import random

import pytest

from gaugeflow.llm.conversation_repair import repair_conversations, summarize_repairs

SOUND = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SCHEMA = "conv_id long, turn long, role string, text string, lang string"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def searched(rows):
    """Cost, letters and lines of the best repair of ``role, text`` rows."""
    marks, done = faults(rows), set()
    heap = [(0, "", 0, 0, ())]
    while True:
        cost, letters, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in (0, 3):
            return cost, letters, lines
        for role in ("user", "assistant"):
            if after := SOUND.get((state, role[0])):
                heapq.heappush(heap, (cost + 5, letters + "I", at, after, (*lines, f"{role}:")))
        if at == len(rows):
            continue
        heapq.heappush(heap, (cost + 2, letters + "D", at + 1, state, lines))
        if marks[at] in ("blank", "duplicate"):
            continue
        kept = 5 * (marks[at] == "truncated")
        for letter, price, role in (("K", 0, rows[at][0]), ("R", 1, "user"), ("R", 1, "assistant")):
            if after := SOUND.get((state, role[:1])):
                heapq.heappush(heap, (cost + kept + price, letters + letter, at + 1, after, (*lines, f"{role}:{rows[at][1]}")))


def made_up(seed, length):
    """Made-up turns, many of them faulty."""
    rng = random.Random(seed)
    texts = ["", " \n", "Yes.", "No!", "Who?", "cut sho", *(f"Text {i}." for i in range(length))]
    return [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]), rng.choice(texts)) for _ in range(length)]


def test_repairs_match_a_search(spark):
    conversations = {seed: made_up(seed, seed % 23) for seed in range(1, 160)} | {500: made_up(500, 1500)}
    rows = [(conv, turn * 2, role, text, "x") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = {row["conv_id"]: row for row in summarize_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(found) == {conv for conv, turns in conversations.items() if turns}
    for conv, row in found.items():
        turns = conversations[conv]
        cost, letters, lines = searched(turns)
        marks = faults(turns)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (row["cost"], row["audit"], row["illegal"], row["gaps"]) == (cost, letters, illegal, len(turns) - 1)
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(map(marks.count, ("blank", "duplicate", "truncated")))
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_odd_rows(spark):
    long = "word " * 200_000 + "end."
    rows = [
        (1, None, "user", "First.", None), (1, 0, "assistant", "Second.", None), (1, 0, "assistant", "Second.", None),
        (2, 0, None, "No role.", None), (2, 1, "user", None, None),
        (None, 0, "user", long, None), (None, 5, "assistant", "Answer.", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {row["conv_id"]: row for row in summarize_repairs(turns).collect()}
    assert (found[1]["audit"], found[1]["duplicate"], found[1]["gaps"]) == ("KKD", 1, 0)
    assert (found[2]["audit"], found[2]["blank"], found[2]["cost"]) == ("DD", 1, 4)
    assert (found[None]["audit"], found[None]["gaps"]) == ("KK", 4)
    assert found[None]["repaired_sha256"] == hashlib.sha256(f"user:{long}\nassistant:Answer.".encode()).hexdigest()
    assert summarize_repairs(turns.limit(0)).collect() == []


def test_edits_keep_the_turn_they_change(spark):
    turns = spark.createDataFrame([(1, 3, "assistant", "Hello.", ""), (1, 4, "assistant", "There.", "")], SCHEMA)
    rows = [(row["turn"], row["role"], row["edit"], row["new_role"], row["text"]) for row in repair_conversations(turns).collect()]
    assert rows == [(3, "assistant", "R", "user", "Hello."), (4, "assistant", "K", "assistant", "There.")]


@pytest.mark.parametrize("copies", [1, 3000])
def test_copies_of_a_turn_are_deleted(spark, copies):
    rows = [(1, 0, "user", "Hi.", "")] * copies + [(1, 1, "assistant", "Ho.", "")]
    row = summarize_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row["audit"], row["cost"]) == ("K" + "D" * (copies - 1) + "K", 2 * (copies - 1))
