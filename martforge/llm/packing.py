"""Packing of tokenised documents into training windows, best fit decreasing.

Documents longer than a window are first cut into full windows. What is left of
them, and all shorter documents, are placed from long to short, each in the open
window that it fills best. A segment tree over the remaining capacities finds that
window in a few steps.

Each task packs the documents that it reads, in blocks of bounded size; windows of
a block that are not well filled are packed again with the next block.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table

WINDOW = 1024
#: Tokens that a task holds at once.
BLOCK_TOKENS = 4_000_000
#: A window of a block with more than this share free is packed again with the next block,
#: unless such windows fill more than half a block.
LOOSE = 0.01

#: How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from its rank file (a base64 token and its id on each line).

    Tokens added to the vocabulary, such as an end-of-text mark, are listed in the tokenizer
    definition of the same name (``.json``); a vocabulary without that file has none.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added, definition = {}, os.path.splitext(path)[0] + ".json"
    if os.path.exists(definition):
        with open(definition, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occurs = [False] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, capacity: int, occurs: bool) -> None:
        node = self.leaves + capacity
        self.occurs[node] = occurs
        while node > 1:
            node //= 2
            now = self.occurs[2 * node] or self.occurs[2 * node + 1]
            if now == self.occurs[node]:
                break
            self.occurs[node] = now

    def add(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        if len(self.windows[capacity]) == 1:
            self._mark(capacity, True)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``size``, and that capacity."""
        node = self.leaves + size
        while not self.occurs[node]:
            while node & 1:  # a right child: what lies further right belongs to an ancestor's sibling
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.occurs[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            self._mark(capacity, False)
        return window, capacity


def best_fit_decreasing(sizes: list[int], window: int) -> list[list[int]]:
    """Place items of at most ``window`` tokens; returns the items of each window in order."""
    packed: list[list[int]] = []
    still_open = OpenWindows(window)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = still_open.take_tightest(sizes[item])
        at, capacity = found or (len(packed), window)
        if not found:
            packed.append([])
        packed[at].append(item)
        if capacity > sizes[item]:
            still_open.add(at, capacity - sizes[item])
    return packed


def windows_to_reopen(filled: list[int], window: int, most_tokens: int) -> set[int]:
    """The windows that are worth packing again: those with room, emptiest first, up to ``most_tokens`` in all."""
    chosen, held = set(), 0
    for at in sorted(range(len(filled)), key=filled.__getitem__):
        held += filled[at]
        if filled[at] >= (1 - LOOSE) * window or held > most_tokens:
            break
        chosen.add(at)
    return chosen


def _pack(path: str, window: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        next_id = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []  # doc_id, start, ids, tokens of the document
        held = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal next_id, pieces, held
            rows, loose = [], []
            packed = best_fit_decreasing([len(p[2]) for p in pieces], window)
            reopened = windows_to_reopen([sum(len(pieces[i][2]) for i in items) for items in packed], window, 0 if last else BLOCK_TOKENS // 2)
            for at, items in enumerate(packed):
                if at in reopened:
                    loose += [pieces[i] for i in items]
                    continue
                offset = 0
                for i in items:
                    doc_id, start, ids, tokens = pieces[i]
                    rows.append((doc_id, start, len(ids), ids.tobytes(), tokens, next_id, offset))
                    offset += len(ids)
                next_id += 1
            pieces, held = loose, sum(len(p[2]) for p in loose)
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            types = [pa.binary() if name == "ids" else pa.int64() for name in names]
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at : at + 10_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                pieces += [(doc_id, at, ids[at : at + window], len(ids)) for at in range(0, len(ids), window)]
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield from flush(last=False)
        yield from flush(last=True)

    return pack


def pack_documents(documents: DataFrame, rank_file: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Each document is its
    token ids followed by ``end_id``, so null and empty texts are one token. An added
    token spelled out in a text is that one token. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Repeated rows are packed as often as they occur.
    """
    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(_pack(rank_file, window, end_id), PIECE_SCHEMA)


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum for each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), default_rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
