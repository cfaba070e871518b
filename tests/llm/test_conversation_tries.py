"""The trie of conversation openings against a plain Python trie."""

import collections
import hashlib
import random

import pytest

from kiln.llm import conversation_tries as tries


def expected(turns, ids=()):
    """Nodes by (smallest member, depth), from a dictionary of all openings."""
    by_conv = collections.defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text in turns:
        if conv is not None:
            by_conv[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple((r, t) for _, r, t in sorted(rows)) for c, rows in by_conv.items()}
    members = collections.defaultdict(list)
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
    return {
        (m[0], len(p)): (
            members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
            hashlib.sha256(",".join(str(c) for c in m if paths[c] == p).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def found(df):
    return {(r.conv_id, r.depth): tuple(r)[2:] for r in df.collect()}


def frame(spark, turns):
    return spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string")


# Made-up chat turns.
ODD = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 1, "assistant", "hello"), (2, 0, "user", "hi"),
    (3, None, None, None), (3, 0, "user", "hi"), (4, 0, "", ""), (4, 0, "", ""), (5, 0, "us", "erhi"),
    (None, 0, "user", "hi"), (6, 0, "user", "é" * 100_000), (-7, 0, "user", "hi"), (8, 2, "b", "tie"), (8, 2, "a", "tie"),
]


def test_odd_rows(spark):
    ids = [*range(1, 9), 10, 11]
    extra = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    assert found(tries.conversation_trie(frame(spark, ODD), extra)) == expected(ODD, ids)
    assert found(tries.conversation_trie(frame(spark, []))) == {}


@pytest.mark.parametrize("shard, memory", [(1000, 500_000), (7, 3), (3, 10)])
def test_shards_and_spills_change_nothing(spark, monkeypatch, shard, memory):
    monkeypatch.setattr(tries, "SHARD_MEMBERS", shard)
    rng = random.Random(5)
    turns = [
        (c, t, "user" if t % 2 == 0 else "assistant", f"text {0 if c % 3 == 0 else rng.randrange(3)}")
        for c in range(0, 9000, 30) for t in range(rng.randrange(1, 9) if c % 3 else 5)
    ]
    turns += [(5, t, "user", "long") for t in range(120)]
    assert found(tries.conversation_trie(frame(spark, turns), memory=memory)) == expected(turns)


def test_queue_keeps_order_beyond_its_memory():
    rng = random.Random(1)
    queue, rows, out = tries.SpillingQueue(10), [(rng.randrange(50), i) for i in range(500)], []
    for row in rows:
        queue.push(row)
    while queue.first():
        out.append(queue.pop())
    assert out == sorted(rows)
