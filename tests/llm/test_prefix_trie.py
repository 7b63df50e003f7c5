"""The trie of conversations against one built from all their beginnings."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from borderlake.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string, node string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
        if node:
            children[node[:-1]].append(node)
    return {
        (min(m), len(n)): (
            min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n, m in members.items()
    }


@pytest.fixture(scope="module")
def chats() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats that often begin alike; a third are the same one, and one is very long."""
    pick = random.Random(6)
    said = [("user", "hello there"), ("user", "a b c"), ("assistant", "a b c"), ("", ""), ("user", "one\ttwo \n é"), ("user1", ":x")]
    chats = {i: [pick.choice(said) for _ in range(pick.randint(1, 6))] for i in range(-3, 150)}
    chats |= {i: said[:3] for i in range(150, 225)} | {400: said[:3] * 60, 401: said[:2] * 40, 402: [], 403: []}
    return chats


@pytest.mark.parametrize("size", [{}, {"conversations": 4, "rows": 7}])
def test_trie_equals_all_beginnings(spark, chats, size):
    rows = [(c, t if t else None, r or None, x or None, "d", "n") for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "d", "n")], COLUMNS)
    silent = spark.createDataFrame([(402,), (403,)], "conv_id long")
    out = prefix_trie(table, silent, **size)
    assert out.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    got = out.collect()
    want = _expected(chats)
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in got} == want


def test_no_conversations_no_root(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_repeated_rows_are_repeated_turns(spark):
    table = spark.createDataFrame([(1, 1, "user", "again", "", "")] * 2, COLUMNS)
    assert sorted((r["depth"], r["n_convs"]) for r in prefix_trie(table).collect()) == [(0, 1), (1, 1), (2, 1)]
