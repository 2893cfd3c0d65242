import hashlib
import random
from collections import defaultdict

import pytest

from gradeline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def turn_rows(spark, conversations):
    """``conversations`` maps ids to lists of (role, text); two columns clash with names used inside."""
    return spark.createDataFrame(
        [(conv_id, i, role, text, "x", 1) for conv_id, turns in conversations.items()
         for i, (role, text) in enumerate(turns)], SCHEMA)


def expected(conversations):
    """The tree by plain dictionaries."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1] or "") if path else 0
        leaves[path] = sum(leaves[child] for child in children[path]) or 1
        saved[path] = own + sum(saved[child] for child in children[path])
        ending = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        rows.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                  len(children[path]), leaves[path], saved[path],
                  hashlib.sha256(",".join(map(str, ending)).encode()).hexdigest()))
    return rows


def found(*args, **kwargs):
    rows = [tuple(row) for row in prefix_trie(*args, **kwargs).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_tree_equals_plain_grouping(spark, block_turns):
    # Chats of three random words, so that many start alike. They are made up for the test.
    pick = random.Random(block_turns)
    conversations = {
        pick.randrange(10_000): [(pick.choice(["user", "assistant"]), pick.choice(["a", "bb", "\U0001f600"]))
                                 for _ in range(pick.randrange(1, 11))] for _ in range(120)}
    copies = {20_000 + i: [("user", "the same question"), ("assistant", "the same answer")] * 3 for i in range(40)}
    conversations |= copies
    assert found(turn_rows(spark, conversations), block_turns=block_turns) == expected(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    conversations = {3: [("user", "Hello")], 7: [], 5: []}
    ids = spark.createDataFrame([(3,), (7,), (5,), (5,), (None,)], "conv_id long")
    assert found(turn_rows(spark, conversations), ids) == expected(conversations)
    assert found(turn_rows(spark, {3: []}), ids.where("conv_id = 7")) == expected({7: []})


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", "x", 1), (1, 0, None, None, "x", 1), (1, 0, None, None, "x", 1),
            (2, 5, "user", "first", None, None), (2, 9, "", "", None, None), (None, 0, "user", "nobody's", "x", 1),
            (3, 1, "user", "long " * 100_000, "x", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(turns) == expected({
        1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], 3: [("user", "long " * 100_000)]})
    assert found(turns.limit(0)) == set()


def test_ids_of_many_copies_are_hashed_in_order(spark):
    copies = spark.range(0, 30_000, 3).selectExpr("id conv_id", "0 turn", "'user' role", "'hi' text")
    root, node = sorted(prefix_trie(copies).collect(), key=lambda row: row.depth)
    assert node.ends_sha256 == hashlib.sha256(",".join(map(str, range(0, 30_000, 3))).encode()).hexdigest()
    assert (node.n_convs, node.saved_tokens, root.saved_tokens) == (10_000, 19_998, 19_998)
