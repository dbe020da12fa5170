"""The trie of conversations against one that is built by writing every conversation out."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinfold.llm import conversation_trie

TURNS, FORKS = "conv_id long, turn int, role string, text string, depth string", "conv_id long, base_id long, head int"


def written_out(turns: list[tuple], forks: list[tuple]) -> set[tuple]:
    """The same table from whole conversations held in memory."""
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in turns:
        if conv_id is not None:
            own[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    own = {conv_id: [turn[1:] for turn in sorted(found)] for conv_id, found in own.items()}
    plans = {conv_id: (base_id, head) for conv_id, base_id, head in forks if base_id is not None and head is not None}
    whole = {}
    for conv_id, found in own.items():
        base_id, head = plans.get(conv_id, (conv_id, 0))
        whole[conv_id] = tuple(own.get(base_id, [])[:head] + found[head:])
    members = defaultdict(list)
    for conv_id in sorted(whole):
        for depth in range(len(whole[conv_id]) + 1):
            members[whole[conv_id][:depth]].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[child] for child in children[node])
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(i) for i in ids if whole[i] == node).encode()).hexdigest())
        for node, ids in members.items()
    }


@pytest.fixture(scope="module")
def conversations() -> tuple[list[tuple], list[tuple]]:
    """Made-up chats: few distinct turns, one very long conversation, odd and repeated rows, and forks of all kinds."""
    chance = random.Random(4)
    said = [("user", "hello"), ("assistant", "hi"), ("user", "été ✓"), (None, "hi"), ("user", None), ("", "")]
    turns = [(conv_id, turn, *chance.choice(said[:3] if turn < 2 else said), "clash") for conv_id in range(300) for turn in range(chance.randrange(1, 9))]
    turns += [(777, turn, "user", f"line {turn % 3}", None) for turn in range(3000)]
    turns += [(888, turn, "user", f"line {turn % 3}", None) for turn in range(2990)]
    turns += [(-5, None, "user", "first", None), (-5, 0, "user", "second", None), (None, 0, "user", "lost", None), turns[0], turns[0]]
    forks = [(conv_id, conv_id - conv_id % 10, conv_id % 6) for conv_id in range(0, 300, 2)]
    forks += [(1, 777, 2000), (3, 4444, 2), (5, None, 1), (7, 0, None), (888, 777, 2950), (4321, 0, 1)]
    return turns, forks


def test_beginnings_and_forks(spark, conversations, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 40)
    turns, forks = conversations
    table = spark.createDataFrame(turns, TURNS).repartition(5)
    got = [tuple(row) for row in conversation_trie.prefix_nodes(table, spark.createDataFrame(forks, FORKS)).collect()]
    want = written_out(turns, forks)
    assert len(got) == len(want) and set(got) == want


def test_shared_fingerprints_are_found_out(spark, conversations, monkeypatch):
    """The first seeds give different turns one number, then different beginnings one fingerprint."""
    turns = [row for row in conversations[0] if row[0] is not None and row[0] < 60]
    named = conversation_trie._reference
    back = conversation_trie._BACK - (1 << 64) if conversation_trie._BACK >> 63 else conversation_trie._BACK
    weak = {
        0: F.length("text").cast("long"),
        # a, b and c, a have one product: a * base + b = c * base + a
        1: F.when((F.col("text") == "hello") & (F.col("role") == "user"), 0).when(F.col("text") == "hi", F.lit(1)).otherwise(named(1)),
        2: F.when(F.col("text") == "hello", F.lit(0)).when(F.col("role") == "assistant", F.lit(1)).when(F.col("text") == "été ✓", F.lit(back)).otherwise(named(2)),
    }
    asked = []

    def reference(seed: int):
        asked.append(seed)
        return weak.get(seed, named(seed))

    monkeypatch.setattr(conversation_trie, "_reference", reference)
    got = conversation_trie.prefix_nodes(spark.createDataFrame(turns, TURNS), spark.createDataFrame([], FORKS)).collect()
    assert {tuple(row) for row in got} == written_out(turns, []) and asked == [0, 1, 2, 3]


def test_no_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], TURNS), spark.createDataFrame([], FORKS)).count() == 0
