"""Exact top-k search by integer inner product, selected through histograms of all scores.

Every query is scored against every row.  Tasks count the scores of each query in bins of equal width,
and the counts of all tasks are added.  The bin that holds the k-th greatest score is split again, in
another pass, until few rows lie above its lower end.  A last pass returns only those rows, and equal
scores are ordered by id.

A task passes on no bins below its own k-th greatest score, since the k-th of all rows is never lower.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.integer_vectors import QueryBlocks, greatest, integer_rows, meet_queries, store_queries
from ledgerflow.llm.mapped import read_arrays, write_arrays
from ledgerflow.sources.tables import table_path

BIN_BITS = 10  # a pass splits a bin into 2^10
ENOUGH = 4  # the last pass begins when no query has more than this many times k rows left


def inner_products(queries: np.ndarray, rows: np.ndarray, length: float) -> np.ndarray:
    """Exact inner products of integer vectors no longer than ``length``.

    No partial sum exceeds the product of two lengths, so the narrowest number type that holds this exactly is used.
    """
    kind = np.float32 if length ** 2 < 1 << 23 else np.float64 if length ** 2 < 1 << 52 else np.int64
    return (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _histogram(scores: np.ndarray, allowed: np.ndarray, need: np.ndarray, high: np.ndarray,
               shift: int) -> tuple[np.ndarray, ...]:
    """Row, bin and count of the bins down to the one that holds the ``need``-th greatest allowed score of each row.

    Bins are 2^shift wide and numbered downwards from ``high``.
    """
    n, width = len(scores), (2 << BIN_BITS) + 1
    bins = np.where(allowed, (high[:, None] - 1 - scores) >> shift, width - 1) + np.arange(n)[:, None] * width
    counts = np.bincount(bins.ravel(), minlength=n * width).reshape(n, width)[:, :-1]
    above = np.cumsum(counts, axis=1) - counts
    row, place = np.nonzero((counts > 0) & (above < need[:, None]))
    return row, place, counts[row, place]


def _bounds(queries: QueryBlocks, step: int, block: int, places: np.ndarray) -> dict[str, np.ndarray]:
    """For some queries of a block the ends of the bin that holds the k-th score, and the number of scores above."""
    if step:
        return {name: x[places] for name, x in read_arrays(f"{queries.folder}/bounds-{step}-{block}").items()}
    most = np.full(len(places), 1 << _bits(queries))
    return {"low": -most, "high": most, "above": np.zeros_like(most)}


def _bits(queries: QueryBlocks) -> int:
    """All scores are below this power of two, and above its negative."""
    return int(queries.length ** 2).bit_length() + 1


def _split_bins(rows: DataFrame, queries: QueryBlocks, k: int, step: int, shift: int) -> int:
    """Count scores in bins of 2^shift and write the bounds of the next step; returns the most rows left to a query."""
    def count(block: int, part: dict, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> dict:
        scores = inner_products(part["vector"], vectors, queries.length)
        own = _bounds(queries, step, block, part["place"])
        inside = (scores >= own["low"][:, None]) & (scores < own["high"][:, None]) & (part["id"][:, None] != ids)
        row, bins, counts = _histogram(scores, inside, k - own["above"], own["high"], shift)
        return {"block": np.full(len(row), block), "place": part["place"][row], "bin": bins, "count": counts}

    def choose(key: tuple, found: pa.Table) -> pa.Table:
        block = key[0].as_py()
        bounds = _bounds(queries, step, block, np.arange(len(queries.read(block)["id"])))
        found = found.filter(pc.field("count") > 0).sort_by([("place", "ascending"), ("bin", "ascending")])
        place, bins, counts = (found[name].to_numpy() for name in ("place", "bin", "count"))
        before = np.cumsum(counts) - counts
        above = bounds["above"][place] + before - before[np.searchsorted(place, place)]
        # The last bin with fewer than k scores above it holds the k-th, or else the lowest.
        at = np.flatnonzero(above < k)
        at = at[np.diff(place[at], append=-1) != 0]
        high = bounds["high"][place[at]] - (bins[at] << shift)
        for name, value in (("low", high - (1 << shift)), ("high", high), ("above", above[at])):
            bounds[name][place[at]] = value
        write_arrays(f"{queries.folder}/bounds-{step + 1}-{block}", bounds)
        return pa.table({"left": [int((above + counts)[at].max(initial=0))]})

    counts = meet_queries(rows, queries, lambda x: x, count, "block bigint, place bigint, bin bigint, count bigint")
    # An empty bin for each block makes sure that its bounds are written.
    each = rows.sparkSession.range(queries.blocks).selectExpr("id AS block", "0L AS place", "0L AS bin", "0L AS count")
    summed = counts.unionByName(each).groupBy("block", "place", "bin").agg(F.sum("count").alias("count"))
    return summed.groupBy("block").applyInArrow(choose, "left bigint").agg(F.max("left")).first()[0]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
               vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the greatest inner products for each row for which ``is_query`` holds.

    Returns ``query_id, rank`` (from 1), ``id_col`` and ``score``, the inner product of the components times
    ``scale``, rounded down.  Ties go to the smaller id.  A query given twice is answered twice.  See
    ``integer_vectors`` for the rows that take part.
    """
    rows = integer_rows(vectors, is_query, scale, id_col, vector_col)
    queries = store_queries(rows, scale)
    if queries is None:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, `{id_col}` bigint, score bigint")
    step, shift, left = 0, _bits(queries), None
    while left is None or (left > ENOUGH * k and shift):
        shift = max(shift - BIN_BITS, 0)
        left = _split_bins(rows, queries, k, step, shift)
        step += 1

    def choose(block: int, part: dict, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> dict:
        scores = inner_products(part["vector"], vectors, queries.length)
        least = _bounds(queries, step, block, part["place"])["low"]
        row, column = greatest(scores, (scores >= least[:, None]) & (part["id"][:, None] != ids), k)
        return {"block": np.full(len(row), block), "place": part["place"][row], "query_id": part["id"][row],
                "id": ids[column], "score": scores[row, column]}

    found = meet_queries(rows, queries, lambda x: x, choose,
                         "block bigint, place bigint, query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def top_embedding_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the greatest inner products with every hundredth."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return top_scores(vectors, F.col("vec_id") % 100 == 0)
