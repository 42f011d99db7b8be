"""Prefix trie of conversations, from vertical bitmaps per shard.

Conversations that start with the same turns share a path from the root; a node stands for
one sequence of first turns. Conversations are sorted by id and handled in shards of
consecutive ids:

* Each shard indexes (position, turn) to a bitmap of its conversations. Descending from the
  root, a node's bitmap is intersected with the postings of the next position, which yields
  its children, their sizes and the conversations that end there.
* Shards are then matched by path. A node that only one shard has is complete there. The few
  that several shards have are added up; even the root has only one row per shard.

Only hashes and lengths of turns are shuffled, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.tables import Workspace
from martforge.llm.words import mix

#: A shard is closed after this many conversations, or this many turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 2048, 1 << 18

_NODE = ["parent", "path", "path2", "depth", "low_id", "members", "chars", "has_children", "ends"]
_LOCAL = (
    "shard long, node int, parent int, path long, path2 long, depth int, low_id long, members long, chars long, has_children boolean, ends string"
)
_SUMMED = (
    "path long, path2 long, shards long, low_id long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends string"
)
_RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _shard_trie(ids: np.ndarray, first: np.ndarray, turns: np.ndarray, chars: np.ndarray) -> list[tuple]:
    """The nodes of one shard, parents before children, with the columns of ``_NODE``.

    Conversation i has the turns ``first[i] : first[i + 1]``. Conversations lie in order of
    their ids, so the lowest bit of a bitmap is the smallest id.
    """
    length = np.diff(first)
    position = np.arange(len(turns)) - np.repeat(first[:-1], length)
    order = np.lexsort((turns[:, 1], turns[:, 0], position))
    keys = np.column_stack([position.astype(np.uint64), turns])[order]
    opens = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])[: len(keys)]
    posting = np.empty(len(turns), np.int64)
    posting[order] = np.cumsum(opens) - 1
    owners = np.split(np.repeat(np.arange(len(ids)), length)[order], np.flatnonzero(opens)[1:])
    bitmaps = {}
    for p, held in enumerate(owners):
        if len(held) > 1:
            bits = np.zeros(len(ids), bool)
            bits[held] = True
            bitmaps[p] = np.packbits(bits)

    nodes: list[tuple] = []
    open_nodes = [(np.packbits(np.ones(len(ids), bool)), -1, np.zeros(2, np.uint64), 0, 0)]
    while open_nodes:
        bitmap, parent, path, depth, size = open_nodes.pop()
        members = np.flatnonzero(np.unpackbits(bitmap))
        ended = length[members] == depth
        here, going = len(nodes), members[~ended]
        nodes.append((parent, *path, depth, ids[members[0]], len(members), size, len(going) > 0, ",".join(map(str, ids[members[ended]]))))
        for p, i in zip(*np.unique(posting[first[going] + depth], return_index=True)):
            conversation, turn = going[i], first[going[i]] + depth
            below = mix(path * np.uint64(3) + turns[turn])
            child = bitmap & bitmaps[p] if p in bitmaps else None
            if child is not None and np.bitwise_count(child).sum() > 1:
                open_nodes.append((child, here, below, depth + 1, chars[turn]))
                continue
            above, last = here, first[conversation + 1] - 1
            for t in range(turn, last + 1):  # one conversation alone: its turns follow one another
                below = below if t == turn else mix(below * np.uint64(3) + turns[t])
                nodes.append((above, *below, depth + 1 + t - turn, ids[conversation], 1, chars[t], t < last, "" if t < last else str(ids[conversation])))
                above = len(nodes) - 1
    return nodes


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, full) -> Iterator[pa.Table]:
    """Blocks of sorted rows that never split a value of ``column``, passed on once ``full(block)``."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if len(held) and full(held):
            value = held[column].to_numpy()
            cut = int(np.searchsorted(value, value[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held is not None and len(held):
        yield held


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of all shards in a range of conversations."""

    def full(block: pa.Table) -> bool:
        return len(block) >= SHARD_TURNS or len(np.unique(block["conv_id"].to_numpy())) > SHARD_CONVERSATIONS

    for block in _whole_groups(batches, "conv_id", full):
        all_ids, start = np.unique(block["conv_id"].to_numpy(), return_index=True)
        for a in range(0, len(all_ids), SHARD_CONVERSATIONS):
            ids = all_ids[a : a + SHARD_CONVERSATIONS]
            rows = block.slice(start[a], (np.append(start, len(block))[a + len(ids)]) - start[a])
            turns = rows.filter(rows["is_turn"])
            first = np.searchsorted(turns["conv_id"].to_numpy(), np.append(ids, ids[-1] + 1))
            hashes = np.column_stack([turns[n].to_numpy().view(np.uint64) for n in ("h", "g")])
            columns = list(zip(*_shard_trie(ids, first, hashes, turns["chars"].to_numpy())))
            for i in (1, 2):
                columns[i] = np.array(columns[i], np.uint64).view(np.int64)
            nodes = dict(zip(_NODE, columns), shard=np.full(len(columns[0]), ids[0]), node=np.arange(len(columns[0])))
            schema = {"shard": pa.int64(), "node": pa.int32(), "parent": pa.int32(), "depth": pa.int32(), "has_children": pa.bool_(), "ends": pa.string()}
            names = ["shard", "node", *_NODE]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[n], schema.get(n, pa.int64())) for n in names], names)


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up every node's subtree within its shard.

    A node that several shards have counts only in the one that holds its smallest member.
    """
    for block in _whole_groups(batches, "shard", lambda held: len(held) >= SHARD_TURNS):
        shard, node = block["shard"].to_numpy(), block["node"].to_numpy()
        parent, depth = block["parent"].to_numpy().astype(np.int64), block["depth"].to_numpy()
        parent = np.where(parent < 0, -1, parent + np.arange(len(node)) - node)  # nodes are numbered from 0 in each shard
        conv_id, n_convs = block["conv_id"].to_numpy(), block["n_convs"].to_numpy()
        home = conv_id == block["low_id"].to_numpy()
        saved = np.where(home, (n_convs - 1) * block["chars"].to_numpy(), 0)
        leaves = (home & ~block["inner"].to_numpy()).astype(np.int64)
        children = np.bincount(parent[home & (parent >= 0)], minlength=len(node))
        order = np.argsort(-depth, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
            level = level[parent[level] >= 0]
            np.add.at(saved, parent[level], saved[level])
            np.add.at(leaves, parent[level], leaves[level])
        yield pa.RecordBatch.from_arrays([
            *(block[n].combine_chunks() for n in ("path", "path2", "shards", "low_id", "conv_id")), pa.array(depth.astype(np.int64)),
            pa.array(conv_id[parent], mask=parent < 0), *map(pa.array, (n_convs, children, leaves, saved)), block["ends"].combine_chunks(),
        ], [c.split()[0] for c in _SUMMED.split(", ")])


def _add_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node over its shards, reading their lists of ends one after another."""
    last, total, digest, joined = None, None, None, False

    def row():
        return pa.RecordBatch.from_pylist([dict(zip(_RESULT, total), ends_sha256=digest.hexdigest())], schema)

    schema = pa.schema([*((n, pa.int64()) for n in _RESULT), ("ends_sha256", pa.string())])
    for batch in batches:
        for r in batch.to_pylist():
            if (r["path"], r["path2"]) != last:
                if last:
                    yield row()
                last, total, digest, joined = (r["path"], r["path2"]), [r[n] for n in _RESULT], hashlib.sha256(), False
            else:
                for i in range(_RESULT.index("n_children"), len(_RESULT)):
                    total[i] += r[_RESULT[i]]
            if r["ends"]:
                digest.update(("," if joined else "").encode() + r["ends"].encode())
                joined = True
    if last:
        yield row()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, with what its subtree would save if shared.

    Needs ``conv_id`` (a long), ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, nulls first, equal ones in a fixed order of their content;
    a repeated row is a turn of its own. Null roles and texts are empty. ``conversations``
    may name further ``conv_id`` values that count as members of the root without any turn.
    Rows without a ``conv_id`` are left out.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree (characters of last turns
    times further members) and ``ends_sha256``, a digest of the ids that end at the node in
    ascending order. No conversations give no rows.
    """
    work = Workspace(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(n).cast("string"), F.lit("")) for n in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), "turn", F.xxhash64(role, text).alias("h"),
        F.xxhash64(text, F.lit(1), role).alias("g"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "h", "g")
    local = work.stage(rows.drop("turn").mapInArrow(_build, _LOCAL), "shards")

    path = Window.partitionBy("path", "path2")
    known = local.select("*", F.count("*").over(path).alias("shards"), F.min("low_id").over(path).alias("conv_id"),
                         F.sum("members").over(path).alias("n_convs"), F.max("has_children").over(path).alias("inner"))
    summed = work.stage(known.repartition("shard").sortWithinPartitions("shard", "node").mapInArrow(_sum_subtrees, _SUMMED), "subtrees")
    alone = summed.where("shards = 1").select(*_RESULT, F.sha2("ends", 256).alias("ends_sha256"))
    shared = summed.where("shards > 1").repartition("path").sortWithinPartitions("path", "path2", "low_id")
    return alone.unionByName(shared.mapInArrow(_add_shards, ", ".join(f"{n} long" for n in _RESULT) + ", ends_sha256 string"))
