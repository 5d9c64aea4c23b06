"""The prefix trie against a plain count of every opening, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridiron.llm.conversation_trie import prefix_trie
from gridiron.plans.storage import new_workspace

SCHEMA = "conv_id long, turn long, role string, text string, depth int, shard string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the trie from whole conversations, by listing every opening of each."""
    members = defaultdict(list)
    for c, own in conversations.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        gain = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += gain
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node], digest(node))
        for node, own in members.items()
    }


def _conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    say = lambda n: [("user" if i % 2 == 0 else "assistant", rng.choice(["hi", "Grüße", "", "why?"])) for i in range(n)]
    found = {i: say(rng.randint(0, 5)) for i in range(0, 300)}
    found |= {i: [("user", "hello"), ("assistant", "yes")] for i in range(300, 450)}  # a third are alike
    found |= {i: [("user", "hello"), ("assistant", "yes"), ("user", f"{i}")] for i in range(450, 470)}
    found[500] = [("user", f"turn {i}") for i in range(700)]
    found[501] = found[500][:650] + [("user", "else")]
    return found


@pytest.mark.parametrize("shard_turns", [10**6, 150, 12])
def test_trie_equals_plain_count(spark, shard_turns):
    conversations = _conversations()
    rows = [(c, None if i == 0 else i, r or None, t or None, 1, "x") for c, own in conversations.items() for i, (r, t) in enumerate(own)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "no id", 1, "x"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, new_workspace(spark, "test"), ids, shard_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none, new_workspace(spark, "test")).count() == 0
    silent = spark.range(3).select(F.col("id").alias("conv_id"))
    found = [tuple(r) for r in prefix_trie(none, new_workspace(spark, "test"), silent).collect()]
    assert found == [(0, 0, None, 3, 0, 1, 0, hashlib.sha256(b"0,1,2").hexdigest())]
