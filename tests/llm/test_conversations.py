"""Repair of conversations, and their prefix trie. All turns are invented for these tests, faults included."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import conversation_repair, prefix_trie
from quarry.llm.conversation_repair import repair_summary, repaired_turns
from quarry.llm.prefix_trie import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, edit string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns, found, i=0, state="", inserted=0):
    """The least (cost, audit) of all edits, and the repaired lines, by trying each."""
    ways = [(0, "", [])] if i == len(turns) and state in ("", "a") else []

    def go(cost, edit, line, *rest):
        further = cheapest(turns, found, *rest)
        if further:
            ways.append((cost + further[0], edit + further[1], line + further[2]))

    others = [x for x in NEXT[state] if x != "s"]
    for initial in others if inserted < 2 else ():
        go(2, "I", [f"{NAMES[initial]}:"], i, initial, inserted + 1)
    if i < len(turns):
        _, role, text = turns[i]
        go(3, "D", [], i + 1, state)
        if found[i] not in ("blank", "duplicate"):
            cut = int(found[i] == "truncated")
            if role[:1] in NEXT[state]:
                go(cut, "K", [f"{role}:{text}"], i + 1, NEXT[state][role[:1]])
            for initial in others:
                go(2 + cut, "R", [f"{NAMES[initial]}:{text}"], i + 1, initial)
    return min(ways, default=None)


def some_conversations(count, rng):
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", "é 中.", "it is so", "Then."]
    return [(c, turn, rng.choice(["user", "assistant", "system", "tool", "user", "assistant"]), rng.choice(texts), "old")
            for c in range(count) for turn in sorted(rng.sample(range(9), rng.randint(1, 6)))]


def test_repairs_are_the_cheapest(spark):
    rows = some_conversations(150, random.Random(2))
    want = {}
    for c in range(150):
        turns = [(turn, role, text) for conversation, turn, role, text, _ in rows if conversation == c]
        found = faults(turns)
        cost, audit, lines = cheapest(turns, found)
        numbers, roles = [x[0] for x in turns], [x[1][0] for x in turns]
        want[c] = (max(numbers) - min(numbers) + 1 - len(set(numbers)), *(found.count(x) for x in ("blank", "duplicate", "truncated")),
                   sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    got = repair_summary(repaired_turns(spark.createDataFrame(rows, TURNS))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == want


def test_odd_turns_are_repaired(spark):
    rows = [(1, None, None, None, "old"), (1, None, "user", "Hi.", "old"), (1, 3, "user", "Hi.", "old"), (None, 0, "user", "So?", "old"), (2, 0, "assistant", "x" * 200_000 + ".", "old")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in repair_summary(repaired_turns(turns)).collect()}
    assert (got[1].blank, got[1].duplicate, got[1].gaps, got[1].cost, got[1].audit) == (1, 1, 0, 8, "DKDI")
    assert got[None].audit == "KI"
    assert got[2].audit == "IK"
    assert repair_summary(repaired_turns(turns.limit(0))).count() == 0


def test_long_conversations_wait_on_disk(spark, monkeypatch):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "old") for i in range(30_000)] + [(1, 30_000, "user", "And", "old")]
    turns = spark.createDataFrame(rows, TURNS)
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", 100_000)
    repaired = repaired_turns(turns)
    edits = repaired.where("edit <> 'K'").collect()
    assert [(x.turn, x.edit, x.fault) for x in edits] == [(30_000, "D", "truncated")]
    lines = "\n".join(f"{role}:{text}" for _, _, role, text, _ in rows[:-1])
    assert repair_summary(repaired).first().repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def brute_nodes(conversations):
    members = {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    found = {}
    for path in sorted(members, key=len, reverse=True):
        below = [x for x in members if len(x) == len(path) + 1 and x[:-1] == path]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        found[path] = (members[path][0], len(path), members[path[:-1]][0] if path else None, len(members[path]), len(below),
                       sum(found[x][5] for x in below) or 1, own + sum(found[x][6] for x in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=lambda x: x[:2])


@pytest.mark.parametrize(("conversations", "turns"), [(4096, 1 << 17), (5, 7), (3, 1)])
def test_trie_equals_brute_force(spark, monkeypatch, conversations, turns):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", conversations)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns)
    rng = random.Random(5)
    own = {c: tuple((rng.choice("ua"), rng.choice(["é", "b", ""])) for _ in range(rng.randint(0, 6))) for c in range(60)}
    own |= {c: own[3] for c in range(60, 90)} | {90: (("u", "b"),) * 40, 91: (("u", "b"),) * 38}
    rows = [(c, i, role, text or None, "old") for c, some in own.items() for i, (role, text) in enumerate(some)]
    rows += [(None, 0, "user", "nobody", "old")]
    rng.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in own], "conv_id long")
    got = trie(spark.createDataFrame(rows, TURNS), every).drop("node", "parent").collect()
    assert sorted((tuple(x) for x in got), key=lambda x: x[:2]) == brute_nodes(own)


def test_trie_of_nothing(spark):
    assert trie(spark.createDataFrame([], TURNS)).count() == 0
    assert trie(spark.createDataFrame([(1, None, None, None, "")], TURNS).where(F.lit(True))).count() == 2
