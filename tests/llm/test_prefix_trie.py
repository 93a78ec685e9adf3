"""The tree of shared openings against one built in plain Python.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from saldo.llm.prefix_trie import prefix_trie

TURN = "conv_id long, turn long, role string, text string, depth string, node string"


def _expected(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, ids in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(ids) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted(
        (
            min(ids), len(p), min(members[p[:-1]]) if p else -1, len(ids), children[p], leaves[p], saved[p],
            hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p)).encode()).hexdigest(),
        )
        for p, ids in members.items()
    )


def _found(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


def test_tree_equals_one_built_in_memory(spark):
    chosen = random.Random(7)
    turns = [("user", "é"), ("user", ""), ("tool", "abc")]
    conversations = {-3: (), 5: ()}
    for c in range(60):
        conversations[7 * c + 6] = tuple(chosen.choices(turns, [6, 2, 1], k=chosen.randint(1, 12)))
    long = tuple(chosen.choices(turns, k=150))
    conversations |= {1000: long, 1001: long, 1002: long[:100] + (turns[0],), 1003: long[:64]}
    rows = [(c, 3 * d, r or None, t or None, "x", "y") for c, ts in conversations.items() for d, (r, t) in enumerate(ts)]
    chosen.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _found(prefix_trie(spark.createDataFrame(rows, TURN), ids)) == _expected(conversations)


def test_null_turns_come_first_and_rows_without_conversation_are_left_out(spark):
    rows = [(1, 0, "a", "second"), (1, None, "a", "first"), (2, 4, "a", "first"), (None, 0, "a", "first"), (2, 5000, "a", "x"), (2, 5000, "a", "x")]
    same = {1: (("a", "first"), ("a", "second")), 2: (("a", "first"), ("a", "x"), ("a", "x"))}
    assert _found(prefix_trie(spark.createDataFrame([(*r, "", "") for r in rows], TURN))) == _expected(same)


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], TURN)).count() == 0
