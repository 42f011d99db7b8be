"""Text quality by a factorisation machine.

A text becomes a sparse vector of hashed words, structure statistics and metadata.
The model adds a weight for each feature and an interaction for each pair of
features, the inner product of two short vectors. The sum over all pairs follows from
the square of the sum minus the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import read_table
from martforge.llm.words import SPACED, split_words, text_slices

#: Buckets of hashed words, and length of the interaction vectors.
BUCKETS, FACTORS = 1 << 14, 8
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 8_000
#: Least score of a document that counts as good.
GOOD = 0.3

_KINDS = np.zeros((256, 5), bool)  # letters in upper and lower case, digits, other ASCII signs, bytes beyond ASCII
_KINDS[65:91, 0] = _KINDS[97:123, 1] = _KINDS[48:58, 2] = _KINDS[128:, 4] = True
_KINDS[33:127, 3] = ~_KINDS[33:127, :3].any(axis=1)
STATISTICS = 12


@dataclass
class Features:
    """Sparse rows: ``first[d] : first[d + 1]`` are the features of document d; ``dense`` are its statistics."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def text_features(texts: pa.Array, lengths: np.ndarray) -> Features:
    """Features of a slice of documents; ``lengths`` is their metadata, NaN where it is missing."""
    words = split_words(texts, SPACED, lower=False)
    documents, count = len(texts), np.maximum(words.counts, 1)
    owner = words.documents()
    lowered = split_words(texts, SPACED, lower=True)
    keys, times = np.unique(owner * BUCKETS + (lowered.hash % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    rows, value = keys // BUCKETS, np.log1p(times)
    norm = np.sqrt(np.bincount(rows, value * value, documents))
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64) + 1)
    totals = np.concatenate([np.zeros((1, 5)), np.cumsum(_KINDS[words.data], axis=0)])[np.concatenate([[0], ends])]
    kinds = np.diff(totals, axis=0)
    size = np.maximum(kinds.sum(axis=1), 1)
    new_lines = np.concatenate([[0], np.cumsum(words.data == 10)])[np.concatenate([[0], ends])]
    dense = np.column_stack([
        kinds / size[:, None],
        np.log1p(words.counts),
        size / count / 10,
        np.bincount(rows, minlength=documents) / count,  # different words
        np.bincount(rows, times == 1, documents) / count,  # words that occur once
        np.diff(new_lines) / count,
        np.log1p(np.bincount(rows, (times / count[rows]) ** 2, documents) * 100),  # how much few words dominate
        np.log1p(np.nan_to_num(lengths, nan=0.0).clip(0)),
    ])
    return Features(np.searchsorted(rows, np.arange(documents + 1)), keys % BUCKETS, value / norm[rows], dense)


@dataclass
class FactorisationMachine:
    """Weights and interaction vectors of words and of standardised statistics."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def rows(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, feature number and value of every feature that is not zero."""
        dense = ((x.dense - self.mean) / self.spread).clip(-4, 4) / np.sqrt(STATISTICS)
        documents = len(dense)
        owner = np.concatenate([np.repeat(np.arange(documents), np.diff(x.first)), np.repeat(np.arange(documents), STATISTICS)])
        index = np.concatenate([x.index, np.tile(np.arange(BUCKETS, BUCKETS + STATISTICS), documents)])
        return owner, index, np.concatenate([x.value, dense.ravel()])

    def logits(self, owner: np.ndarray, index: np.ndarray, value: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each document's sum of weighted interaction vectors."""
        total = self.bias + np.bincount(owner, self.weight[index] * value, documents)
        sums = np.empty((documents, FACTORS))
        for f in range(FACTORS):
            parts = self.factor[index, f] * value
            sums[:, f] = np.bincount(owner, parts, documents)
            total += 0.5 * (sums[:, f] ** 2 - np.bincount(owner, parts * parts, documents))
        return total, sums

    def scores(self, x: Features) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-self.logits(*self.rows(x), len(x.dense))[0].clip(-30, 30)))


def _stack(parts: list[Features]) -> Features:
    shifts = np.cumsum([0] + [len(p.index) for p in parts])
    first = np.concatenate([[0], *(p.first[1:] + s for p, s in zip(parts, shifts, strict=False))])
    return Features(first, *(np.concatenate([getattr(p, name) for p in parts]) for name in ("index", "value", "dense")))


def fit(x: Features, labels: np.ndarray, steps: int = 900, batch: int = 128, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Fit by logistic loss with adaptive gradient steps; always the same result for the same rows.

    The rarer label weighs more, by the square root of how much rarer it is.
    """
    random = np.random.default_rng(3)
    size = BUCKETS + STATISTICS
    model = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.05, (size, FACTORS)), x.dense.mean(axis=0), x.dense.std(axis=0) + 1e-3)
    seen = np.full((size, 1 + FACTORS), 1e-2)
    share = labels.mean().clip(0.01, 0.99)
    weights = np.where(labels == 1, 1.0, np.sqrt(share / (1 - share)))
    for _ in range(-(-steps * batch // len(labels))):
        order = random.permutation(len(labels))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            picked = np.concatenate([np.arange(x.first[r], x.first[r + 1]) for r in rows])
            first = np.concatenate([[0], np.cumsum(np.diff(x.first)[rows])])
            owner, index, value = model.rows(Features(first, x.index[picked], x.value[picked], x.dense[rows]))
            logits, sums = model.logits(owner, index, value, len(rows))
            error = (1 / (1 + np.exp(-logits.clip(-30, 30))) - labels[rows]) * weights[rows] / len(rows)
            slope = error[owner] * value
            used, at = np.unique(index, return_inverse=True)
            step = np.empty((len(used), 1 + FACTORS))
            step[:, 0] = np.bincount(at, slope)
            for f in range(FACTORS):
                step[:, 1 + f] = np.bincount(at, slope * (sums[owner, f] - model.factor[index, f] * value))
            step += decay * np.column_stack([model.weight[used], model.factor[used]])
            seen[used] += step * step
            step *= rate / np.sqrt(seen[used])
            model.weight[used] -= step[:, 0]
            model.factor[used] -= step[:, 1:]
            model.bias -= rate * error.sum()
    return model


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Features]]:
    for batch in batches:
        for at, to in text_slices(batch["text"]):
            part = batch.slice(at, to - at)
            yield part, text_features(part["text"], part["n_chars"].to_numpy(zero_copy_only=False))


def _length(documents: DataFrame) -> Column:
    """The length that comes with a document, as metadata; null if there is none."""
    return (F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)).cast("double")


def train_quality_model(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> FactorisationMachine | None:
    """Fit on at most ``most`` labelled documents, picked by a hash of their ids.

    ``documents`` needs ``doc_id`` and ``text`` and may have ``n_chars``; ``labels`` needs
    ``doc_id`` and ``quality`` (1 good, 0 not; null is ignored). Gives None without labels.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _sliced(batches):
            spans = list(zip(x.first[:-1], x.first[1:], strict=True))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["quality"].cast(pa.int32()),
                pa.array([x.index[a:b].astype(np.int32).tobytes() for a, b in spans], pa.binary()),
                pa.array([x.value[a:b].astype(np.float32).tobytes() for a, b in spans], pa.binary()),
                pa.array([row.tobytes() for row in x.dense], pa.binary()),
            ], ["doc_id", "quality", "index", "value", "dense"])

    joined = documents.select("doc_id", F.col("text").cast("string"), _length(documents).alias("n_chars")).join(picked, "doc_id").dropDuplicates(["doc_id"])
    rows = joined.mapInArrow(features, f"doc_id {joined.schema['doc_id'].dataType.simpleString()}, quality int, index binary, value binary, dense binary").toArrow().sort_by("doc_id")
    if not len(rows):
        return None
    index = [np.frombuffer(r, np.int32) for r in rows["index"].to_pylist()]
    x = Features(
        np.concatenate([[0], np.cumsum([len(r) for r in index])]), np.concatenate(index),
        np.frombuffer(b"".join(rows["value"].to_pylist()), np.float32), np.frombuffer(b"".join(rows["dense"].to_pylist())).reshape(-1, STATISTICS),
    )
    return fit(x, rows["quality"].to_numpy())


def score_quality(documents: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to all documents; other columns stay.

    Null and empty texts get the score that their statistics give. Without a model every
    score is 1, so that nothing is rejected.
    """
    documents = documents.drop("score")
    if model is None:
        return documents.withColumn("score", F.lit(1.0))
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(text, n_chars):
        texts, lengths = pa.array(text, pa.string(), from_pandas=True), n_chars.to_numpy(float, na_value=np.nan)
        return pd.Series(np.concatenate([
            sent.value.scores(text_features(texts.slice(at, to - at), lengths[at:to])) for at, to in text_slices(texts)
        ]))

    return documents.withColumn("score", score(F.col("text").cast("string"), _length(documents)))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of their ids, from which no label is learned."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, by a model that has not seen the labels of the held-out fifth."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality_model(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
