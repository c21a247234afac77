"""The trie of conversation beginnings against one built in Python; the turns are made up for the test."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tillstar.llm import list_ranking
from tillstar.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, n int, k1 string"


def expected(said):
    """``said`` maps every conversation to its turns in order."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = {n: ",".join(str(c) for c in sorted(members[n]) if said[c] == n) for n in members}
    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("rest", [100_000, 5])
def test_trie_equals_one_built_in_python(spark, monkeypatch, rest):
    monkeypatch.setattr(list_ranking, "REST", rest)
    hello, help_ = ("user", "hello there"), ("assistant", "how can I\thelp ?")
    said = {
        10: (hello, help_, ("user", "a b c")), 11: (hello, help_, ("user", "a b")), 2: (hello, help_), 9: (hello, help_),
        5000: (hello, help_), 7: (("assistant", "hello there"),), 8: (("", ""), ("", "")), 30: (hello, hello, hello), 31: (), 1: (("user", "x " * 5000),),
    }
    rows = [(c, i, r or None, t or None, 1, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rows = [(c, None if i == 0 else i, *rest_) for c, i, *rest_ in rows] + [(None, 1, "user", "nobody", 1, "x")]
    ids = spark.createDataFrame([(31,), (10,), (31,)], "conv_id bigint")
    got = prefix_trie(spark.createDataFrame(rows[::-1], SCHEMA), ids).collect()
    assert Counter(map(tuple, got)) == expected(said)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_before_each_entry(spark):
    order = [(i * 7919) % 1009 + 1 for i in range(1, 200)]
    entries = spark.createDataFrame([(a, b, a, 1) for a, b in zip(order, [*order[1:], 0])], "id bigint, next bigint, x bigint, one bigint")
    got = {r.id: (r.x, r.one) for r in list_ranking.sums_before(entries, ["x", "one"], rest=20).collect()}
    assert got == {a: (sum(order[:i]), i) for i, a in enumerate(order)}
