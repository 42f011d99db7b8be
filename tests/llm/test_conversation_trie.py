"""Conversation tries of made-up chats, against a version that lists every prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from martforge.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(chats):
        for d in range(len(chats[c]) + 1):
            members[tuple(chats[c][:d])].append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(chats[c]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture
def small_shards(monkeypatch):
    """Tasks read the size from the module, so it is set before the functions are sent."""
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", 7)


def chats() -> dict[int, list[tuple[str, str]]]:
    r = random.Random(3)
    return {c: [(r.choice("ua"), "hé" * r.choice([0, 1, 1, 3])) for _ in range(r.choice([0, 1, 2, 3, 5]))] for c in r.sample(range(10_000), 80)} | {
        20_000: [("u", "long")] * 300, 20_001: [("u", "long")] * 299}


def test_every_prefix_is_a_node(spark):
    given = chats()
    rows = [(c, None if t == 0 else t, role or None, text or None, "clash") for c, turns in given.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "u", "no id", "clash")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in given] * 2, "conv_id long")
    found = [tuple(r) for r in trie.conversation_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(given)
    assert {r[1] for r in map(tuple, trie.conversation_trie(turns).collect())} == set(range(301))


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shard_tries_split_anywhere(small_shards):
    """The same trie, whatever conversations a shard holds: checked on the parts of one task."""
    import pyarrow as pa

    rows = [(c, True, i, hash(turn) & 0xFFFF, 0, len(turn[1])) for c, turns in sorted(chats().items()) for i, turn in enumerate(turns)]
    table = pa.table(dict(zip(["conv_id", "is_turn", "turn", "h", "g", "chars"], map(list, zip(*rows)))))
    shards = list(trie._build(iter(table.to_batches(max_chunksize=13))))
    assert len(shards) > 5
    roots = [s.to_pylist()[0] for s in shards]
    assert sum(r["members"] for r in roots) == len({r[0] for r in rows})
    assert all(a["low_id"] < b["low_id"] for a, b in zip(roots, roots[1:]))
