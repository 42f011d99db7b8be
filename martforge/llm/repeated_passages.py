"""Repeated passages across documents, by prefix-partitioned suffix trees over words.

Every word position starts a suffix. Suffixes are spread over tasks by their leading
words: ranges of variable-length prefixes, as short as possible where few suffixes
share them and longer where many do, so that each group fits a task. A group in
sorted order is a subtree; its internal nodes at a depth of 20 words are the passages
that occur more than once.

Most suffixes are unique and never leave their task. Every run of 20 words holds an
anchor, the ten words of smallest hash in it, and equal runs hold equal anchors. A
first pass counts the anchors, and a blocked Bloom filter of those that occur twice
tells which suffixes may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bloom import BlockedBloom
from martforge.llm.tables import Workspace, read_table
from martforge.llm.words import SPACED, Words, run_hashes, split_words, text_slices

WINDOW, ANCHOR = 20, 10


def _sliding(least: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """``least`` over every ``n`` consecutive values."""
    size, out = 1, values
    while 2 * size <= n:
        out = least(out[:-size], out[size:])
        size *= 2
    return least(out[: len(out) - (n - size)], out[n - size :]) if n > size else out


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the anchor hash of each, and the hash at each place that is an anchor."""
    starts = np.arange(max(0, len(words.hash) - WINDOW + 1))
    starts = starts[starts + WINDOW <= np.repeat(words.first[1:], words.counts)[: len(starts)]]
    if not len(starts):
        return starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    width = WINDOW - ANCHOR + 1
    short = run_hashes(words.hash, ANCHOR)
    lowest = _sliding(np.minimum, short, width)
    inside = np.zeros(len(short) + width - 1, np.uint64)
    inside[starts + width - 1] = lowest[starts]
    return starts, lowest[starts], short[_sliding(np.maximum, inside, width) == short]


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in text_slices(batch["text"]):
            anchors, times = np.unique(_anchors(split_words(batch["text"].slice(at, to - at), SPACED, lower=False))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(times)], ["anchor", "n"])


def _suffixes(bloom):
    """The suffixes that may repeat, with hashes of their first 2, 5 and 20 words."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch["text"]):
                words = split_words(batch["text"].slice(at, to - at), SPACED, lower=False)
                starts, anchors, _ = _anchors(words)
                starts = starts[bloom.value.may_hold(anchors)]
                if not len(starts):
                    continue
                head = (run_hashes(words.hash, 2)[starts] >> np.uint64(32) << np.uint64(32)) | (run_hashes(words.hash, 5)[starts] >> np.uint64(32))
                window, owner = run_hashes(words.hash, WINDOW)[starts], words.documents()[starts]
                # Within a document, later equal windows repeat for sure; only the first can be the first of all.
                order = np.lexsort((starts, window, owner))
                again = np.zeros(len(starts), bool)
                again[order[1:]] = (window[order[1:]] == window[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
                head[again], window[again] = window[again] * np.uint64(2 * ANCHOR + 1) + starts[again].astype(np.uint64), starts[again]
                yield pa.RecordBatch.from_arrays([
                    pa.array(head.view(np.int64)), pa.array(window.view(np.int64)),
                    batch["doc_id"].take(pa.array(owner + at)), pa.array((starts - words.first[owner]).astype(np.int32)), pa.array(again),
                ], ["head", "window", "doc_id", "start", "again"])

    return suffixes


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the leaves of a subtree in order and give all leaves below a deep node but the first."""
    node = first = None
    for batch in batches:
        if not len(batch):
            continue
        path = np.column_stack([batch["head"].to_numpy(), batch["window"].to_numpy()])
        place = np.column_stack([batch["doc_id"].to_numpy(), batch["start"].to_numpy()])
        opens = np.concatenate([[node is None or (path[0] != node).any()], (path[1:] != path[:-1]).any(axis=1)])
        firsts = np.maximum.accumulate(np.where(opens, np.arange(len(path)), -1))
        origin = np.where(firsts[:, None] >= 0, place[firsts], place[:1] if first is None else first)
        node, first = path[-1], origin[-1]
        repeated = (origin != place).any(axis=1) | batch["again"].to_numpy(zero_copy_only=False)
        yield batch.select(["doc_id", "start"]).filter(pa.array(repeated))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of repeated windows out of each text."""
    for batch in batches:
        texts, counts, removed = [], [], []
        for at, to in text_slices(batch["text"]):
            part = batch.slice(at, to - at)
            words = split_words(part["text"], SPACED, lower=False)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(part["text"]), 0).to_numpy() + 1)])
            for d, starts in enumerate(part["starts"]):
                own, n = slice(words.first[d], words.first[d + 1]), int(words.counts[d])
                counts.append(n)
                if not starts.is_valid:
                    texts.append(part["text"][d].as_py())
                    removed.append(0)
                    continue
                change = np.zeros(n + 1, np.int64)
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, starts.values.to_numpy() + WINDOW, -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                begins = np.append(words.start[own], ends[d + 1] - 1)  # a passage goes with the white space after it
                pieces, done = [], ends[d]
                for a, b in edges.reshape(-1, 2):
                    pieces.append(words.data[done : begins[a]].tobytes())
                    done = begins[b]
                pieces.append(words.data[done : ends[d + 1] - 1].tobytes())
                texts.append(b"".join(pieces).decode())
                removed.append(int(gone.sum()))
        columns = [batch[name] for name in batch.schema.names if name not in ("text", "starts")]
        names = [name for name in batch.schema.names if name not in ("text", "starts")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*names, "text", "n_words", "n_removed"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word in a run of 20 words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one;
    all runs are judged on the texts as given. Needs ``doc_id`` (a long) and ``text``;
    other columns are dropped. Returns ``doc_id``, the remaining ``text`` with its white
    space, ``n_words`` and ``n_removed``. Null texts stay null. Rows with one id count as
    one document, and rows with a null id stay as they are.
    """
    work = Workspace(documents.sparkSession, "repeated-passages")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = documents.where("doc_id is not null")
    anchors = named.mapInArrow(_count_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    bloom = BlockedBloom.build(work.stage(anchors.where("n > 1").select("anchor"), "repeated-anchors"), "anchor")
    suffixes = named.mapInArrow(_suffixes(documents.sparkSession.sparkContext.broadcast(bloom)), "head long, window long, doc_id long, start int, again boolean")
    leaves = suffixes.repartitionByRange("head", "window").sortWithinPartitions("head", "window", "doc_id", "start")
    repeats = leaves.mapInArrow(_repeats, "doc_id long, start int")
    starts = repeats.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return documents.join(starts, "doc_id", "left").mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated passages, with a digest of the words that stay."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
