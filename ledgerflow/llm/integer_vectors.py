"""Exact integer scores of a set of query vectors against every row of a table.

Components are scaled and rounded down, so an inner product is a whole number and ties are real ties.
The query vectors lie in files of bounded size in the shared folder.  A task holds some rows of the
table at a time and meets all queries block by block, so neither side is ever whole in one place.

Vectors that are null or hold a null or non-finite component take no part, nor do those whose scaled
squares sum to 2^62 or more, as their scores needn't fit in a long.  A short vector counts as followed
by zeros.  Rows that share an id are separate rows, but none of them answers a query with that id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.mapped import read_arrays, shared_folder, write_arrays

BLOCK = 2048  # queries in one file
HELD = 4_000_000  # components of table rows that a task holds at once
SCORES = 2_000_000  # scores that a task holds at once


@dataclass
class QueryBlocks:
    """Query vectors in numbered files, and what all vectors of the table have in common."""

    folder: str
    blocks: int
    scale: int
    width: int  # greatest number of components
    largest: int  # greatest absolute component
    length: float  # greatest Euclidean length

    def read(self, block: int) -> dict[str, np.ndarray]:
        """``id``, ``label``, ``place`` in the block and ``vector`` of each query."""
        held = read_arrays(f"{self.folder}/{block}")
        return held | {"place": np.arange(len(held["id"])), "vector": held["vector"].reshape(-1, self.width)}


def integer_rows(vectors: DataFrame, is_query: Column, scale: int, id_col: str, vector_col: str,
                 label: Column | None = None) -> DataFrame:
    """``id, vector, label, query`` of the rows that take part."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          (F.lit(0) if label is None else label).cast("long").alias("label"),
                          F.coalesce(is_query, F.lit(False)).alias("query"))
    squares = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + F.pow(scale * x, F.lit(2.0)))
    # A null or NaN component makes the sum null or NaN, which is above all numbers.
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (squares < 2.0 ** 62))


def integer_matrix(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The scaled components of each vector, rounded down; held as doubles."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
    return out


def store_queries(rows: DataFrame, scale: int) -> QueryBlocks | None:
    """Write the query vectors among ``rows`` to the shared folder; None if there are none."""
    largest = F.array_max(F.transform("vector", lambda x: F.abs(F.floor(scale * x))))
    squares = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(scale * x), F.lit(2.0)))
    asked, width, most, length = rows.agg(F.count_if("query"), F.max(F.size("vector")), F.max(largest),
                                          F.sqrt(F.max(squares))).first()
    if not asked:
        return None
    spark = rows.sparkSession
    queries = QueryBlocks(shared_folder(spark, "queries"), -(-asked // BLOCK), scale, max(width, 1), most or 0, length)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId()
        held = [(b.column("id").to_numpy(), b.column("label").to_numpy(),
                 integer_matrix(b.column("vector"), queries.width, scale)) for b in batches]
        none = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, queries.width))
        ids, labels, vectors = map(np.concatenate, zip(none, *held))
        write_arrays(f"{queries.folder}/{block}", {"id": ids, "label": labels, "vector": vectors.ravel()})
        yield pa.record_batch([pa.array([len(ids)])], ["rows"])

    rows.where("query").drop("query").repartition(queries.blocks).mapInArrow(write, "rows bigint").agg(F.sum("rows")).collect()
    return queries


def held_rows(batches: Iterator[pa.RecordBatch], queries: QueryBlocks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of many rows at once, by ascending id."""
    most, held, size = HELD // queries.width + 1, [], 0
    for batch in batches:
        held.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(),
                     integer_matrix(batch.column("vector"), queries.width, queries.scale)))
        size += batch.num_rows
        if size >= most:
            yield _by_id(held)
            held, size = [], 0
    if size:
        yield _by_id(held)


def _by_id(held: list[tuple]) -> tuple[np.ndarray, ...]:
    columns = [np.concatenate(x) for x in zip(*held)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(x[order] for x in columns)


def meet_queries(rows: DataFrame, queries: QueryBlocks, prepare: Callable, compare: Callable, schema: str) -> DataFrame:
    """Bring all queries to all rows.

    ``prepare(vectors)`` makes of some rows' vectors what ``compare(block, part, prepared, ids, labels)``
    needs.  ``part`` has the arrays of some queries of a block, and the columns of the result are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, vectors in held_rows(batches, queries):
            prepared, step = prepare(vectors), SCORES // len(ids) + 1
            for block in range(queries.blocks):
                held = queries.read(block)
                for start in range(0, len(held["id"]), step):
                    part = {name: values[start:start + step] for name, values in held.items()}
                    found = compare(block, part, prepared, ids, labels)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found.values()], list(found))

    return rows.select("id", "label", "vector").mapInArrow(run, schema)


def greatest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row, ties to the first column."""
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        more, equal = scores > least, (scores == least) & allowed
        crowded = np.flatnonzero(equal.sum(1) > k - more.sum(1))
        equal[crowded] &= np.cumsum(equal[crowded], axis=1) <= k - more[crowded].sum(1, keepdims=True)
        allowed = more | equal
    return np.nonzero(allowed)
