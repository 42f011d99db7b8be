"""Repeated byte strings across documents, by external induced sorting of suffixes.

Sorting every suffix of a corpus would take many times its size on disk, so only sampled
suffixes are sorted and all others are induced from them:

1. Sample: of the 24-byte runs in every 100 bytes, the one of smallest hash. Equal strings
   hold equal samples at equal places, so a repeat is never missed. A Bloom filter of the
   samples that occur twice holds the others back.
2. Samples with the same 100 bytes after and 76 bytes before them are reduced to the first.
3. The remaining suffixes go through Spark's external sort as tuples: the bytes that follow,
   and the bytes before. Neighbours give the lengths of their common prefixes.
4. The suffixes one byte earlier are induced: a stable sort by the byte before keeps the
   order, and each common prefix grows by one or ends. After 76 such steps every string of
   100 bytes around a sample has been seen next to its equals.

A sample with very many different surroundings would crowd one task. Its strings are
grouped by hash instead, which combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bloom import BlockedBloom
from martforge.llm.tables import Workspace, read_table, sent_if_small
from martforge.llm.words import mix, text_slices

LENGTH, CORE = 100, 24
BEFORE = LENGTH - CORE
#: Suffixes of one sample that are sorted in one task; a sample with more is grouped by hash.
MOST_SORTED = 20_000
_SLICE_BYTES = 1 << 18
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]

_KEY = "doc_id long, part int"


def _sliding(choose: np.ufunc, values: np.ndarray, n: int) -> np.ndarray:
    """The least or greatest of every ``n`` consecutive values."""
    size, out = 1, values
    while 2 * size <= n:
        out = choose(out[:-size], out[size:])
        size *= 2
    return choose(out[: len(out) - (n - size)], out[n - size :]) if n > size else out


@dataclass
class Samples:
    """Sampled places of consecutive documents; documents lie in ``data`` with zero bytes between."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    at: np.ndarray
    document: np.ndarray
    core: np.ndarray
    before: np.ndarray
    after: np.ndarray
    around: np.ndarray


def sample_suffixes(texts: pa.Array) -> Samples:
    """Sample the suffixes of a slice of documents.

    ``core`` is a hash of the sampled run, ``around`` one of everything that strings of
    100 bytes holding it can cover; ``before`` and ``after`` are how far those reach.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    lengths = np.diff(offsets)
    begin = offsets[:-1] - offsets[0] + LENGTH * np.arange(1, len(texts) + 1)
    end = begin + lengths
    data = np.zeros(end[-1] + LENGTH, np.uint8)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for a, b, o in zip(begin, end, offsets):
        data[a:b] = raw[o : o + b - a]
    eight = mix(np.ndarray(len(data) - 7, "<u8", data, 0, (1,)).copy())
    runs = mix(eight[:-8] * _FACTORS[0] + eight[8:])
    runs = mix(runs[:-8] * _FACTORS[1] + eight[16:]) | np.uint64(1)
    opens = np.zeros(len(data) + 1, np.int32)
    long = lengths >= LENGTH
    opens[begin[long]] += 1
    opens[end[long] - LENGTH + 1] -= 1
    width = BEFORE + 1
    lowest = _sliding(np.minimum, runs, width)
    inside = np.zeros(len(runs) + BEFORE, np.uint64)
    inside[BEFORE : BEFORE + len(lowest)] = np.where(np.cumsum(opens[: len(lowest)]) > 0, lowest, 0)
    at = np.flatnonzero(_sliding(np.maximum, inside, width) == runs)
    document = np.searchsorted(begin, at, "right") - 1
    before, after = np.minimum(BEFORE, at - begin[document]), np.minimum(LENGTH, end[document] - at)
    around = mix(before.astype(np.uint64) * _FACTORS[0] + after.astype(np.uint64))
    for place in (-76, -52, -28, -4, 20, 44, 68, 76):
        around = mix(around * _FACTORS[2] + runs[at + place])
    return Samples(data, begin, end, at, document, runs[at], before, after, around)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Samples]]:
    for at, to in text_slices(batch["text"], _SLICE_BYTES):
        part = batch.slice(at, to - at)
        yield part, sample_suffixes(part["text"])


def _count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found in _slices(batch):
            cores, times = np.unique(found.core, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cores.view(np.int64)), pa.array(times)], ["core", "n"])


def _places(bloom):
    """Samples that may occur twice; of equal ones in one document the first."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _slices(batch):
                kept = np.flatnonzero(bloom.value.may_hold(found.core))
                kept = kept[np.unique(mix(found.around[kept] + found.document[kept].astype(np.uint64)), return_index=True)[1]]
                owner = pa.array(found.document[kept])
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.core[kept].view(np.int64)), pa.array(found.around[kept].view(np.int64)),
                    part["doc_id"].take(owner), part["part"].take(owner), pa.array((found.at - found.begin[found.document])[kept].astype(np.int32)),
                ], ["core", "around", "doc_id", "part", "at"])

    return places


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted places of each text with the bytes before and after them."""
    for batch in batches:
        for part, found in _slices(batch):
            wanted = part["places"]
            document = np.repeat(np.arange(len(part)), pc.list_value_length(wanted).to_numpy())
            places = wanted.flatten()
            start = places.field("at").to_numpy()
            at = found.begin[document] + start
            around = found.data[at[:, None] + np.arange(-BEFORE, LENGTH)]
            owner = pa.array(document)
            yield pa.RecordBatch.from_arrays([
                places.field("core"), places.field("crowded"), part["doc_id"].take(owner), part["part"].take(owner), pa.array(start),
                pa.array(np.minimum(BEFORE, start).astype(np.int16)),
                pa.array(np.minimum(LENGTH, (found.end - found.begin)[document] - start).astype(np.int16)),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(BEFORE + LENGTH), len(around), [None, pa.py_buffer(around)]).cast(pa.binary()),
            ], ["core", "crowded", "doc_id", "part", "at", "before", "after", "around"])


def _induce(common: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the suffixes one byte earlier, and give their common prefixes.

    ``common[i]`` is the common prefix of sorted suffixes i - 1 and i; ``byte`` comes before
    each. Suffixes with the same byte before them keep their order, and what two of them have
    in common is one more than the least common prefix between them.
    """
    order = np.argsort(byte, kind="stable")
    least = [common]
    while 2 << (len(least) - 1) <= len(common):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    low, high = order[:-1] + 1, order[1:]
    same = byte[order[1:]] == byte[order[:-1]]
    grown = np.zeros(len(common), common.dtype)
    low, high, at = low[same], high[same], np.flatnonzero(same) + 1
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    for k in np.unique(level):
        on = level == k
        grown[at[on]] = np.minimum(least[k][low[on]], least[k][high[on] - (1 << k) + 1]) + 1
    return order, grown


def _repeated_strings(rows: pa.Table) -> pa.RecordBatch:
    """Spans of strings around sorted suffixes that start earlier around another one."""
    around = np.frombuffer(b"".join(rows["around"].to_pylist()), np.uint8).reshape(len(rows), -1)
    suffix = around[:, BEFORE:]
    before, after, at = (rows[n].to_numpy() for n in ("before", "after", "at"))
    keys = np.column_stack([rows["doc_id"].to_numpy(), rows["part"].to_numpy(), at])
    sort = np.lexsort(keys.T[::-1])
    place = np.empty(len(rows), np.int64)  # rows of a repeated document share their places
    place[sort] = np.cumsum(np.concatenate([[False], (keys[sort[1:]] != keys[sort[:-1]]).any(axis=1)]))
    differ = suffix[1:] != suffix[:-1]
    common = np.zeros(len(rows), np.int16)
    common[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    order, repeated = np.arange(len(rows)), np.zeros((len(rows), BEFORE + 3), np.int8)
    for back in range(BEFORE + 1):
        if back:
            step, common = _induce(common, around[order, BEFORE - back])
            order = order[step]
        opens = common < LENGTH
        if opens.all():
            continue
        whole = (before[order] >= back) & (after[order] >= LENGTH - back)
        own = np.where(whole, place[order], len(rows))
        first = np.minimum.reduceat(own, np.flatnonzero(opens))
        repeated[order[whole & (own > first[np.cumsum(opens) - 1])], back + 1] = 1
    edges = np.diff(repeated, axis=1)
    row, near = np.nonzero(edges == 1)
    far = np.nonzero(edges == -1)[1]
    owner = pa.array(row)
    return pa.RecordBatch.from_arrays([
        rows["doc_id"].combine_chunks().take(owner), rows["part"].combine_chunks().take(owner),
        pa.array((at[row] - far + 1).astype(np.int32)), pa.array((at[row] - near + LENGTH).astype(np.int32)),
    ], ["doc_id", "part", "at", "to"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Induce in blocks of whole samples, so that memory stays bounded."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < MOST_SORTED:
            continue
        block = pa.Table.from_batches(held)
        core = block["core"].to_numpy()
        cut = int(np.searchsorted(core, core[-1]))
        if cut:
            yield _repeated_strings(block.slice(0, cut))
        held, rows = block.slice(cut).to_batches(), len(block) - cut
    if rows:
        yield _repeated_strings(pa.Table.from_batches(held))


def _repeats_by_hash(tuples: DataFrame) -> DataFrame:
    """The same spans for crowded samples: every string by two hashes, all but its first place."""
    strings = tuples.where(f"before + after >= {LENGTH}").withColumn("skip", F.explode(F.expr(f"sequence({BEFORE} - before, after - {CORE})")))
    string = F.expr(f"substring(around, skip + 1, {LENGTH})")
    strings = strings.select(F.struct("doc_id", "part", (F.col("at") + F.col("skip") - BEFORE).alias("at")).alias("place"),
                             F.xxhash64(string).alias("h"), F.xxhash64(F.lit(1), string).alias("g")).distinct()
    first = strings.groupBy("h", "g").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    return strings.join(first.select("h", "g", "first"), ["h", "g"]).where("place != first").select(
        "place.*", (F.col("place.at") + LENGTH).alias("to"))


def _cut(bloom):
    """Take the repeated bytes out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in _slices(batch):
                marks = part["marks"]
                document = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(marks), 0).to_numpy())
                at, to = (marks.flatten().field(n).to_numpy() for n in ("at", "to"))
                at, first = at + found.begin[document], to < 0
                later = bloom.value.may_hold(found.core) & ~np.isin(found.at, at[first]) & (found.before + found.after >= LENGTH)
                later &= part["doc_id"].is_valid().to_numpy(zero_copy_only=False)[found.document]
                change = np.zeros(len(found.data) + 1, np.int32)
                np.add.at(change, np.concatenate([at[~first], (found.at - found.before)[later]]), 1)
                np.add.at(change, np.concatenate([(to + found.begin[document])[~first], (found.at + found.after)[later]]), -1)
                gone = np.cumsum(change[:-1]) > 0
                edges = np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))
                starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
                first_span = np.searchsorted(starts, np.append(found.begin, len(gone)))
                owner = np.searchsorted(found.begin, starts, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array((x - found.begin[owner]).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
                kept = [found.data[a:b][~gone[a:b]].tobytes() for a, b in zip(found.begin, found.end)]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array(kept, pa.binary()), pa.array(found.end - found.begin),
                    pa.ListArray.from_arrays(pa.array(first_span.astype(np.int32)), spans),
                ], ["doc_id", "kept", "n_bytes", "spans"])

    return cut


def remove_repeated_bytes(documents: DataFrame, most_sorted: int = MOST_SORTED) -> DataFrame:
    """Remove every byte of a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one;
    overlapping occurrences count, and strings are judged on the texts as given. Needs
    ``doc_id`` (a long) and ``text``, read as UTF-8; other columns are dropped. Returns
    ``doc_id``, the bytes ``kept`` (a cut may split a character), ``n_bytes`` of the text and
    the removed ``spans``. A null text counts as empty. Rows with one id and the same text
    count as one document, those with another text as documents of their own. Rows without
    an id lose nothing and cause no removal.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "suffix-repeats")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("part", F.hash("text"))
    named = documents.where("doc_id is not null")
    cores = named.select("text").mapInArrow(_count_cores, "core long, n long").groupBy("core").agg(F.sum("n").alias("n"))
    bloom = spark.sparkContext.broadcast(BlockedBloom.build(work.stage(cores.where("n > 1").select("core"), "repeated-cores"), "core"))
    places = named.mapInArrow(_places(bloom), f"core long, around long, {_KEY}, at int")
    first = places.groupBy("core", "around").agg(F.min(F.struct("doc_id", "part", "at")).alias("place")).select("core", "place.*")
    first = work.stage(first, "first-places")
    many = first.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core", (F.col("n") > most_sorted).alias("crowded"))
    many = work.stage(many, "shared-cores")
    wanted = first.join(sent_if_small(many), "core").groupBy("doc_id", "part").agg(F.collect_list(F.struct("core", "at", "crowded")).alias("places"))
    tuples = named.join(wanted, ["doc_id", "part"]).mapInArrow(
        _tuples, f"core long, crowded boolean, {_KEY}, at int, before short, after short, around binary")
    spans = tuples.where("not crowded").repartition("core").sortWithinPartitions("core", F.substring("around", BEFORE + 1, LENGTH)).mapInArrow(_walk, f"{_KEY}, at int, to int")
    if many.where("crowded").head(1):
        spans = spans.unionByName(_repeats_by_hash(tuples.where("crowded")))
    marks = spans.unionByName(first.select("doc_id", "part", "at", F.lit(-1).alias("to")))
    marks = marks.groupBy("doc_id", "part").agg(F.collect_list(F.struct("at", "to")).alias("marks"))
    return documents.join(marks, ["doc_id", "part"], "left").mapInArrow(
        _cut(bloom), "doc_id long, kept binary, n_bytes long, spans array<struct<start: int, end: int>>")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated strings of 100 bytes, with a digest of the bytes that stay."""
    cut = remove_repeated_bytes(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
