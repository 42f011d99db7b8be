"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are grouped into lists around centres. A query looks into the lists with the
nearest centres. There, all vectors are rotated by the same random rotation and
scanned in blocks of columns. After each block, the distance over the columns so far
predicts the whole one; candidates that can hardly be among the nearest any more
are abandoned. What remains is scored exactly on the original vectors.

Lists of any length are cut into tiles of bounded size, and so are the queries that
look into them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.tables import Workspace, read_table

#: Vectors on which the centres are fitted.
SAMPLE = 20_000
#: Most lists; the number grows with the square root of the vectors up to here.
MOST_LISTS = 1024
#: Share of the lists that a query looks into, and the least number. So many lists are needed where
#: vectors spread evenly over all directions; vectors in clusters do with far fewer.
PROBED, LEAST_PROBED = 0.85, 12
TILE_VECTORS, TILE_QUERIES = 1024, 256
COLUMNS = 16
#: Standard deviations by which a candidate's columns may fall short before it is abandoned.
CONFIDENCE = 3.0

_USABLE = "exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme values in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of a sample of unit vectors by k-means."""
    random = np.random.default_rng(0)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def scan_tile(asked: np.ndarray, offered: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector rows that may be among the ``k`` nearest of the query.

    Both are rotated unit vectors, so their distance follows from the inner product. After a
    random rotation, each column holds an equal share of it but for chance; a pair goes when
    its columns so far hold less than a pair at the limit would. Equal vectors pass or fail
    together.
    """
    size = asked.shape[1]
    first = asked[:, :COLUMNS] @ offered[:, :COLUMNS].T
    if len(offered) <= k or size <= COLUMNS:
        return np.nonzero(np.ones_like(first, bool))
    promising = first >= np.partition(first, -k, axis=1)[:, -k, None] - 1e-12
    q, v = np.nonzero(promising)  # their whole products set the limit of each query
    whole = (asked[q] * offered[v]).sum(axis=1)
    order = np.lexsort((-whole, q))
    limit = whole[order][np.searchsorted(q, np.arange(len(asked))) + k - 1] - 1e-12

    def least(seen: int) -> np.ndarray:
        share = seen / size
        return limit * share - CONFIDENCE * np.sqrt(share * (1 - share) * (1 + limit**2) / size)

    q, v = np.nonzero(promising | (first >= least(COLUMNS)[:, None]))
    sure, partial = promising[q, v], first[q, v]
    for at in range(COLUMNS, size - COLUMNS, COLUMNS):
        seen = at + COLUMNS
        partial = partial + (asked[q, at:seen] * offered[v, at:seen]).sum(axis=1)
        keep = sure | (partial >= least(seen)[q])
        q, v, sure, partial = q[keep], v[keep], sure[keep], partial[keep]
    return q, v


def _once(rows: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a tile and their vectors; extreme values are scaled so that squares stay in range."""
    ids, first = np.unique(rows[key].to_numpy(), return_index=True)
    vectors = _matrix(rows["vector"]).astype(np.float64)[first]
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return ids, vectors / np.where((largest > 1e-100) & (largest < 1e100), 1.0, largest)


def _nearest(k: int, rotation: np.ndarray):
    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        found = [empty, empty, empty.astype(float)]
        if len(queries) and len(vectors):
            (query_ids, asked), (ids, offered) = _once(queries, "query_id"), _once(vectors, "vec_id")
            q, v = scan_tile(_unit(asked) @ rotation, _unit(offered) @ rotation, k + 1)  # one more: the query itself may be among them
            other = query_ids[q] != ids[v]
            q, v = q[other], v[other]
            lengths = [np.sqrt((rows * rows).sum(axis=1)) for rows in (asked, offered)]
            scores = (asked[q] * offered[v]).sum(axis=1) / (lengths[0][q] * lengths[1][v])
            order = np.lexsort((ids[v], -scores, q))
            place = np.arange(len(order)) - np.searchsorted(q[order], q[order])
            best = order[place < k]
            found = [query_ids[q[best]], ids[v[best]], scores[best]]
        return pa.table([pa.array(column) for column in found], ["query_id", "vec_id", "score"])

    return nearest


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A row is
    never its own neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties by smaller ``vec_id``; a query gets fewer rows only if there are
    fewer candidates. Vectors take no part if they are null, empty, all zero, hold a null
    or non-finite value, or differ in length from most others. Rows that repeat a
    ``vec_id`` count once.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "vector-search")
    tables = [t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null").where(_USABLE) for t in (vectors, queries)]
    lengths = tables[0].groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = lengths
    usable, asked = (t.where(F.size("vector") == size) for t in tables)

    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    different = np.unique(_unit(_matrix(sample["vector"])), axis=0)  # copies would draw centres to one place
    centres = fit_centres(different, int(min(MOST_LISTS, max(1, total**0.5))))
    rotation = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size)))[0]

    def to_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = (_unit(_matrix(batch["vector"])) @ centres.T).argmax(axis=1)
                yield batch.append_column("list", pa.array(nearest, pa.int32()))

    listed = work.stage(usable.mapInArrow(to_list, "vec_id long, vector array<double>, list int"), "lists")
    held = np.zeros(len(centres), np.int64)
    for number, count in listed.groupBy("list").count().collect():  # one row per list
        held[number] = count
    filled = np.flatnonzero(held)

    def to_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = min(len(filled), max(LEAST_PROBED, int(PROBED * len(filled))))
        for batch in batches:
            if len(batch):
                order = filled[np.argsort(-(_unit(_matrix(batch["vector"])) @ centres[filled].T), axis=1)]
                enough = (held[order].cumsum(axis=1) <= k).sum(axis=1) + 1  # lists until there are k others
                probes = [o[: max(least, n)].astype(np.int32) for o, n in zip(order, enough, strict=True)]
                yield batch.append_column("list", pa.array(probes, pa.list_(pa.int32())))

    probes = asked.mapInArrow(to_probes, "vec_id long, vector array<double>, list array<int>")
    probes = work.stage(probes.select(F.col("vec_id").alias("query_id"), "vector", F.explode("list").alias("list")), "probes")
    tiles = probes.groupBy("list").agg(F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("query_tiles"))
    shape = listed.groupBy("list").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("vector_tiles")).join(tiles, "list")
    shape = F.broadcast(shape)  # one row per list

    def tiled(rows: DataFrame, own: str, other: str, key: str) -> DataFrame:
        rows = rows.join(shape, "list").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("query_tiles", "vector_tiles")

    keys = ["list", "query_tile", "vector_tile"]
    asked = tiled(probes, "query_tile", "vector_tile", "query_id").groupBy(*keys)
    offered = tiled(listed, "vector_tile", "query_tile", "vec_id").groupBy(*keys)
    found = asked.cogroup(offered).applyInArrow(_nearest(k, rotation), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of every fiftieth vector of ``embeddings``, among all others."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
