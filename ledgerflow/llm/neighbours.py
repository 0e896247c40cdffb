"""Approximate nearest neighbours by cosine, with balanced posting lists.

Vectors are spread over lists around centroids.  A vector near a boundary is copied to every list whose
centroid is almost as near as the nearest.  There is a greatest number of centroids, so they go to every
task, and each vector and query is compared with all of them: following links from one centroid to the
next ends far from the nearest where vectors form clusters.  A query reads as many of the nearest lists as
hold the true neighbours of trial queries, which are compared with every vector of the table first.

Lists are kept even: one with many vectors or queries is cut into parts that separate tasks compare.
Equal vectors are indexed once with their smallest ids, since no others can be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.relational import materialize
from ledgerflow.sources.tables import table_path

SAMPLE = 20_000  # vectors on which the centroids are fitted, at most
FITTED = 16  # vectors of the sample for each centroid, at least
LIST_SIZE = 256  # vectors for each centroid, until the sample allows no more of them
COPIES = 4  # lists that hold a vector, at most
COPY_RATIO = 1.2  # a copy goes where the distance is within this ratio of the least
TRIALS = 200  # queries that are compared with every vector
RECALL = 0.95  # share of the trial queries' neighbours that the lists read must hold
PART = 4096  # vectors or queries of a list in one task


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Unit vectors at the centres of the lists: spherical k-means from a spread of the sample's vectors."""
    lists = min(lists, len(sample))
    points = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(rows @ points.T, axis=1) for rows in np.array_split(
            sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(points)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        points = np.where(length > 0, sums / np.maximum(length, 1e-300), points)
    return points


def nearest_lists(rows: np.ndarray, points: np.ndarray, least: int, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and list: the ``least`` nearest lists, and up to ``most`` within ``ratio`` of the nearest."""
    score = rows @ points.T
    most = min(most, len(points))
    lists = np.argpartition(-score, most - 1, axis=1)[:, :most]
    lists = np.take_along_axis(lists, np.argsort(-np.take_along_axis(score, lists, 1), axis=1, kind="stable"), 1)
    distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(score, lists, 1), 0))
    row, at = np.nonzero((distance <= ratio * distance[:, :1]) | (np.arange(most) < least))
    return row, lists[row, at]


def usable(vector: str) -> Column:
    """A vector has a direction: not null, not zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _listed(rows: DataFrame, centroids, least: int, most: int, ratio: float) -> DataFrame:
    """Copy ``id, vector`` to its lists."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                row, found = nearest_lists(_unit(_matrix(part.column("vector"))), centroids.value, least, most, ratio)
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), part.column("vector").take(
                    pa.array(row)), pa.array(found.astype(np.int32))], ["id", "vector", "list"])

    return rows.mapInArrow(compute, "id bigint, vector array<double>, list int")


def _probes(posted: DataFrame, asked: DataFrame, points: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must read, by the true neighbours of trial queries."""
    trials = asked.select("id", "vector").orderBy(F.xxhash64("id")).limit(TRIALS).toArrow()
    if not len(trials):
        return 1
    ids, queries = trials["id"].to_numpy(), _unit(_matrix(trials["vector"]))
    # The place of each list in the order of each query.
    places = np.argsort(np.argsort(-(queries @ points.T), axis=1), axis=1).T.astype(np.int32)
    shared = posted.sparkSession.sparkContext.broadcast((ids, queries, places))
    most = k * COPIES

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, places = shared.value
        best = [np.zeros((0, len(ids)), kind) for kind in (np.float64, np.int64, np.int32)]
        for batch in batches:
            own = batch.column("id").to_numpy()[:, None]
            score = np.where(own == ids, -np.inf, _unit(_matrix(batch.column("vector"))) @ queries.T)
            new = score, np.broadcast_to(own, score.shape), places[batch.column("list").to_numpy()]
            best = [np.concatenate(x) for x in zip(best, new)]
            keep = np.argsort(-best[0], axis=0, kind="stable")[:most]
            best = [np.take_along_axis(x, keep, 0) for x in best]
        query = np.broadcast_to(ids, best[0].shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (query, *best)], ["query", "score", "id", "place"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = (posted.mapInArrow(compare, "query bigint, score double, id bigint, place int").where("score >= -2")
            .groupBy("query", "id").agg(F.max("score").alias("score"), F.min("place").alias("place"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    found = np.sort([r.place for r in true.select("place").collect()])
    return int(found[int(np.ceil(RECALL * len(found))) - 1]) + 1 if len(found) else 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds.

    Returns ``query_id, rank`` (from 1), ``id_col`` and ``score``, the cosine in double precision;
    equal scores are ordered by id.  Unusable vectors (see ``usable``), those with a null id and those
    of another length than most take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        is_query.alias("query"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id bigint, rank int, `{id_col}` bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == sizes["size"])
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    first = Window.partitionBy("vector").orderBy("id")
    index = materialize(rows.select("id", "vector").withColumn("place", F.row_number().over(first))
                        .where(F.col("place") <= k + 1).drop("place"))
    asked = rows.where("query").groupBy("vector").agg(F.min("id").alias("id"))
    total = index.count()
    sample = _unit(_matrix(index.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]))
    lists = max(min(total // LIST_SIZE, len(sample) // FITTED), 1)
    points = fit_centroids(sample, lists)
    centroids = spark.sparkContext.broadcast(points)

    posted = materialize(_listed(index, centroids, 1, COPIES, COPY_RATIO))
    probes = _probes(posted, asked, points, k)
    wanted = materialize(_listed(asked.select("id", "vector"), centroids, probes, probes, 1))

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("list").agg(F.ceil(F.count("*") / PART).alias(name))

    cells = parts(posted, "vector_parts").join(parts(wanted, "query_parts"), "list")

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """A row goes to its own part and meets all parts of the other side there."""
        return (side.join(F.broadcast(cells), "list")
                .withColumn(own, F.pmod(F.xxhash64("id"), own)).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("id", "vector", "list", "vector_parts", "query_parts"))

    def compare(queries: pa.Table, posts: pa.Table) -> pa.Table:
        ids, found = posts["id"].to_numpy(), []
        if len(ids) and len(queries):
            unit = _unit(_matrix(posts["vector"]))
            for query, row in zip(queries["id"].to_pylist(), _unit(_matrix(queries["vector"]))):
                # A row-wise product gives equal vectors equal scores, whatever stands beside them.
                score = np.clip(np.einsum("nd,d->n", unit, row), -1, 1)
                best = np.flatnonzero(score >= np.partition(score, -(k + 1))[-(k + 1)]) if len(score) > k + 1 else (
                    np.arange(len(score)))
                best = best[np.lexsort((ids[best], -score[best]))][:k + 1]
                found += [(query, ids[i], score[i]) for i in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    key = ["list", "vector_parts", "query_parts"]
    pairs = (spread(wanted, "query_parts", "vector_parts").groupBy(*key)
             .cogroup(spread(posted, "vector_parts", "query_parts").groupBy(*key))
             .applyInArrow(compare, "query bigint, id bigint, score double")
             .groupBy("query", "id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    # Every query with the same vector takes these answers, but for itself.
    members = rows.where("query").select(F.col("id").alias("query_id"), "vector").join(
        asked.withColumnRenamed("id", "query"), "vector").select("query_id", "query")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (members.join(answers, "query").where("query_id <> id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
