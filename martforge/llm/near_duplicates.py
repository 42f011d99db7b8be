"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every document is the set of its 5-word shingles and gets a signature of 96
MinHash values. The signatures are sorted in 24 orders, each of which starts with
other values. Documents that share the three leading values of an order are
compared by four bits of every value.

Few documents that share them are compared pair by pair. Of many, some hundred
neighbours at a time are, and the strongest pairs that connect them are candidates.
Two edited copies of one text may differ by more than the limit although both are
close to the original, so the most central documents meet all that follow.

Candidates are confirmed on the full shingle sets, and confirmed links are merged
into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.tables import Workspace, read_table, sent_if_small
from martforge.llm.words import SPACED, mix, run_hashes, split_words, text_slices, window_starts

SHINGLE = 5
VALUES = 96
ORDERS = 24
#: Signature values in a sort key, and how many of them neighbours must share.
DEPTH, SHARED = 8, 3
#: Documents with equal leading values that are compared pair by pair.
FEW = 8
#: Beyond that, how many are compared at once, and how many central ones are compared with the next.
CROWD, CENTRAL = 512, 64
#: Further candidates of a document there whose strongest link may turn out to be below the limit.
FURTHER = 6
#: How far below the limit an estimated similarity may lie (over three standard errors).
SLACK = 0.15

_SEEDS = mix(np.arange(1, 2 * VALUES + 1, dtype=np.uint64))
_COLUMNS = (np.arange(ORDERS)[:, None] * (VALUES // ORDERS) + np.arange(DEPTH)) % VALUES


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a slice."""
    words = split_words(texts, SPACED, lower=True)
    shingles, short = run_hashes(words.hash, SHINGLE), words.counts < SHINGLE
    sets = []
    for d, (at, to) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if short[d]:
            padded = np.concatenate([words.hash[at:to], np.zeros(SHINGLE, np.uint64)])[:SHINGLE]
            sets.append(run_hashes(padded, SHINGLE)[: int(to > at)])
        else:
            sets.append(np.unique(shingles[at : to - SHINGLE + 1]))
    return sets


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to in text_slices(batch["text"]):
            sets = _shingle_sets(batch["text"].slice(at, to - at))
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            lowest = np.zeros((to - at, VALUES), np.uint16)
            keys = np.zeros((to - at, 2), np.uint64)
            if len(filled):
                shingles = np.concatenate(sets)
                begins = (np.cumsum(sizes) - sizes)[filled]
                keys[filled, 0] = np.add.reduceat(mix(shingles), begins)
                keys[filled, 1] = np.bitwise_xor.reduceat(shingles, begins)
                for i in range(VALUES):
                    least = np.minimum.reduceat((shingles ^ _SEEDS[i]) * (_SEEDS[VALUES + i] | np.uint64(1)), begins)
                    lowest[filled, i] = mix(least) >> np.uint64(48)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(at, to - at), pa.array(sizes, pa.int64()),
                pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                pa.array([row.tobytes() for row in lowest], pa.binary()),
            ], ["doc_id", "n_shingles", "sum_key", "xor_key", "signature"])


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sort key for each document and order: the order's number and its leading values."""
    for batch in batches:
        signatures = _matrix(batch["signature"], np.uint16, VALUES)
        bits = ((signatures[:, ::2] & 15) << 4 | signatures[:, 1::2] & 15).astype(np.uint8)
        bits = pa.array([b.tobytes() for b in bits], pa.binary())
        for order, columns in enumerate(_COLUMNS):
            leading = np.ascontiguousarray(signatures[:, columns].astype(">u2")).view(np.uint8).reshape(-1, 2 * DEPTH)
            keys = np.concatenate([np.full((len(leading), 1), order, np.uint8), leading], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in keys], pa.binary()), batch["doc_id"], bits], ["key", "doc_id", "bits"])


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many values two signatures agree, as far as four bits of each tell."""
    differing = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.uint8)
    for i in range(a.shape[-1]):
        x = a[..., i] ^ b[..., i]
        x |= x >> np.uint64(1)
        x |= x >> np.uint64(2)
        differing += np.bitwise_count(x & np.uint64(0x1111111111111111))
    return VALUES - differing


def _strongest_links(agreed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of greatest agreement that connect all rows of a square table."""
    best, nearest = agreed[0].astype(np.int16), np.zeros(len(agreed), np.int64)
    waiting = np.ones(len(agreed), bool)
    waiting[0], best[0] = False, -1
    for _ in range(len(agreed) - 1):
        row = int(best.argmax())
        waiting[row], best[row] = False, -1
        closer = waiting & (agreed[row] > best)
        best[closer], nearest[closer] = agreed[row][closer], row
    return np.arange(1, len(agreed)), nearest[1:]


def _crowd_pairs(bits: np.ndarray, certain: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that connect many documents, and the most central documents.

    Documents without a link of ``certain`` agreement get several candidates.
    """
    central, first, second = np.empty(0, np.int64), [], []
    for at in range(0, len(bits), CROWD):
        rows = np.concatenate([central, np.arange(at, min(at + CROWD, len(bits)))])
        agreed = _agreement(bits[rows, None], bits[None, rows])
        a, b = _strongest_links(agreed)
        first.append(rows[a])
        second.append(rows[b])
        others = agreed - np.diag(np.diag(agreed))
        doubtful = np.flatnonzero(others.max(axis=1) < certain)
        strongest = np.argsort(others[doubtful], axis=1)[:, -FURTHER:]
        first.append(np.repeat(rows[doubtful], strongest.shape[1]))
        second.append(rows[strongest.ravel()])
        central = rows[np.argsort(-agreed.sum(axis=1, dtype=np.int64), kind="stable")[:CENTRAL]]
    return np.concatenate(first), np.concatenate(second), central


def _neighbours(similarity: float):
    """Pairs of documents that share the leading values of an order and seem similar enough."""
    # One in 16 unequal values agrees in its four bits.
    least, certain = (VALUES * (1 + 15 * s) / 16 for s in (similarity - SLACK, min(1, similarity + SLACK)))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, bits = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty((0, VALUES // 16), np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                leading = np.ascontiguousarray(_matrix(batch["key"], np.uint8, 1 + 2 * DEPTH)[:, : 2 + 2 * SHARED]).view(">u8")[:, 0]
                keys = np.concatenate([keys, leading.astype(np.uint64) >> np.uint64(8)])
                ids = np.concatenate([ids, batch["doc_id"].to_numpy()])
                bits = np.concatenate([bits, _matrix(batch["bits"], np.uint64, VALUES // 16)])
            begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[: len(keys)]
            sizes = np.diff(np.append(begins, len(keys)))
            kept = np.arange(begins[-1] if len(begins) else 0, len(keys))  # more of the last ones may follow
            if batch is not None and len(kept) <= CROWD:
                begins, sizes = begins[:-1], sizes[:-1]
            first, second = [], []
            few = np.repeat(sizes <= FEW, sizes)
            for gap in range(1, FEW):
                at = np.flatnonzero(few[: max(0, len(few) - gap)])
                at = at[keys[at] == keys[at + gap]]
                first.append(at)
                second.append(at + gap)
            for begin, size in zip(begins[sizes > FEW], sizes[sizes > FEW], strict=True):
                a, b, central = _crowd_pairs(bits[begin : begin + size], certain)
                first.append(begin + a)
                second.append(begin + b)
                if begin == kept[0]:
                    kept = begin + np.sort(central)
            a, b = np.concatenate(first), np.concatenate(second)
            agreed = _agreement(bits[a], bits[b])
            a, b, agreed = ids[a[agreed >= least]], ids[b[agreed >= least]], agreed[agreed >= least]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(agreed.astype(np.int32))], ["a", "b", "agreed"])
            keys, ids, bits = keys[kept], ids[kept], bits[kept]

    return neighbours


def _linked(similarity: int):
    """Keep the pairs of texts whose shingle sets are similar enough, in percent."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch["text_a"]):
                part = batch.slice(at, to - at)
                first, second, keep = _shingle_sets(part["text_a"]), [], []
                for i, j in text_slices(part["text_b"]):
                    second += _shingle_sets(part["text_b"].slice(i, j - i))
                for x, y in zip(first, second, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= similarity * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _confirm(pairs: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(_linked(similarity), "a long, b long")


def near_duplicate_groups(documents: DataFrame, similarity: int = 75) -> DataFrame:
    """Group documents whose 5-word shingle sets overlap by ``similarity`` percent or more.

    Needs ``doc_id`` (unique) and ``text``; other columns are ignored. Words are
    split at ASCII white space after A-Z are lower-cased; a text of fewer than five
    words is one shingle. Returns per document ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true for
    that document alone). Null and blank texts have no shingles and stay alone. Equal
    sets are one document to the search, however often they occur. Rows with a null
    id join a group of equal texts, but are never its smallest id.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = work.stage(
        documents.mapInArrow(_signatures, "doc_id long, n_shingles long, sum_key long, xor_key long, signature binary"), "signatures"
    )
    keys = ["n_shingles", "sum_key", "xor_key"]
    firsts = work.stage(signed.where("n_shingles > 0").groupBy(keys).agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    wanted = firsts.where("first_id is not null").select(F.col("first_id").alias("doc_id"))
    signatures = work.stage(signed.select("doc_id", "signature").join(wanted, "doc_id").dropDuplicates(["doc_id"]), "distinct-signatures")

    # Equal keys come in another sequence in each order, so each document meets others there.
    ordered = signatures.mapInArrow(_sort_keys, "key binary, doc_id long, bits binary").withColumn("turn", F.xxhash64("key", "doc_id"))
    ordered = ordered.repartitionByRange("key", "turn").sortWithinPartitions("key", "turn").drop("turn")
    pairs = ordered.mapInArrow(_neighbours(similarity / 100), "a long, b long, agreed int")
    candidates = work.stage(pairs.where("a != b").distinct(), "candidates")

    involved = candidates.select(F.col("a").alias("doc_id")).unionByName(candidates.select(F.col("b").alias("doc_id"))).distinct()
    involved = sent_if_small(work.stage(involved, "involved"))
    texts = work.stage(documents.join(involved, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")

    # Most documents of a group are joined by their most similar candidate; only pairs between groups are left to check.
    sides = candidates.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"), "agreed")
    nearest = sides.groupBy("doc_id").agg(F.max_by(F.struct("a", "b"), F.struct("agreed", -F.col("a"), -F.col("b"))).alias("p"))
    links = work.stage(_confirm(nearest.select("p.a", "p.b").distinct(), texts, similarity), "links")
    groups = work.stage(connected_components(links, work), "groups")
    rest = candidates.select("a", "b")
    for side in "ab":
        rest = rest.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    rest = rest.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    links = links.unionByName(work.stage(_confirm(rest, texts, similarity), "links"))
    groups = connected_components(links, work)

    return (
        signed.select("doc_id", *keys)
        .join(firsts, keys, "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(documents: DataFrame, similarity: int = 75) -> DataFrame:
    """Keep one document of each near-duplicate group; rows with a null id stay."""
    groups = near_duplicate_groups(documents, similarity).where("doc_id is not null and not kept")
    copies = Workspace(documents.sparkSession, "near-duplicates").stage(groups.select("doc_id").distinct(), "copies")
    return documents.join(sent_if_small(copies), "doc_id", "left_anti").select(documents.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
