"""The prefix trie against a plain count over all beginnings. The chats are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from shoplog.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, above string, node string"


def chats(seed: int) -> dict[int, list[tuple]]:
    """Conversations that often begin alike; some are equal, silent or long."""
    draw = random.Random(seed)
    found = {i: [(j % 2 and "user" or None, draw.choice(["hi", "é", "", None, "ok"])) for j in range(draw.randrange(7))] for i in range(150)}
    long = [("user", str(i)) for i in range(120)]
    found |= {500 + i: long[: 100 + i % 4] + [("bot", str(i % 3))] for i in range(9)}
    found |= {i: found[1] for i in range(900, 960)}
    return found


def by_hand(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    plain = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in conversations.items()}
    members = defaultdict(list)
    for c in sorted(plain):
        for depth in range(len(plain[c]) + 1):
            members[plain[c][:depth]].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        children[node[:-1]] += bool(node)
        cost = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += cost
    for node in members:
        if not children[node]:
            for depth in range(len(node) + 1):
                leaves[node[:depth]] += 1
    found = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(plain[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found[convs[0], len(node)] = (
            parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()
        )
    return found


def trie_of(spark, conversations, container_turns):
    rows = [(c, j if j else None, r, t, 1, "x", "y") for c, turns in conversations.items() for j, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", 1, "x", "y")]
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS), ids, container_turns).collect()
    found = {(n.conv_id, n.depth): tuple(n)[2:] for n in nodes}
    assert len(found) == len(nodes)
    return found


@pytest.mark.parametrize("container_turns", [1 << 16, 40, 1])
def test_nodes(spark, container_turns):
    conversations = chats(container_turns)
    assert trie_of(spark, conversations, container_turns) == by_hand(conversations)


def test_few_conversations(spark):
    assert trie_of(spark, {}, 10) == {}
    assert trie_of(spark, {7: []}, 0) == by_hand({7: []})
