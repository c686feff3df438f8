"""The conversation trie against a plain dictionary of prefixes, for any number of ranges."""

from __future__ import annotations

import hashlib
import random

import pytest

from genefold.llm import turn_tries

SCHEMA = "conv_id long, turn int, role string, text string, ids int, range string"


def made_up_turns() -> list[tuple]:
    """Invented chat turns with shared beginnings, equal conversations, empty and null parts, and one long conversation."""
    pick = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(pick.randrange(1, 7)):
            rows.append((conv, turn, pick.choice(["user", "bot"]), pick.choice(["hi", "hé?", ""]), 1, "r"))
    rows += [(500 + i, t, "user", "same", None, None) for i in range(60) for t in range(3)]
    rows += [(900, t, "user", str(t), 1, "r") for t in range(1500)]
    rows += [(901, 5, None, None, 1, "r"), (902, None, "user", "first", 1, "r"), (902, 1, "user", "second", 1, "r"), (None, 1, "user", "lost", 1, "r"),
             (903, 0, "us", "er", 1, "r"), (904, 0, "u", "ser", 1, "r")]
    return rows


def plain_trie(paths: dict[int, tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in sorted(members.items(), key=lambda m: -len(m[0])):
        leaves[node] += not children[node]
        saved[node] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if paths[c] == node).encode()).hexdigest())
                  for node, convs in members.items())


@pytest.mark.parametrize("turns_per_range", [40, 700, 200_000])
def test_trie_equals_a_dictionary_of_prefixes(spark, turns_per_range):
    rows = made_up_turns()
    paths: dict[int, list] = {}
    for conv, _, role, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        paths.setdefault(conv, []).append((role or "", text or ""))
    turns = turn_tries.conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = turn_tries.prefix_trie(turns, turns_per_range).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == plain_trie({c: tuple(p) for c, p in paths.items()})


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(3, None), (11, []), (2, []), (7, [(1, 5)])]
    conversations = spark.createDataFrame(rows, "conv_id long, turns array<struct<id: bigint, bytes: bigint>>")
    got = sorted(map(tuple, turn_tries.prefix_trie(conversations).select("conv_id", "depth", "n_convs", "saved_tokens", "ends_sha256").collect()))
    assert got == [(2, 0, 4, 0, hashlib.sha256(b"2,3,11").hexdigest()), (7, 1, 1, 0, hashlib.sha256(b"7").hexdigest())]
    assert turn_tries.prefix_trie(conversations.limit(0)).count() == 0


def test_ids_are_hashed_in_order_across_blocks(spark):
    convs = [*range(0, 30_000, 7), -5, -5000]
    conversations = spark.createDataFrame([(c, []) for c in convs], "conv_id long, turns array<struct<id: bigint, bytes: bigint>>").repartition(6)
    got = turn_tries.prefix_trie(conversations).collect()
    assert [(r.conv_id, r.n_convs) for r in got] == [(-5000, len(convs))]
    assert got[0].ends_sha256 == hashlib.sha256(",".join(map(str, sorted(convs))).encode()).hexdigest()
