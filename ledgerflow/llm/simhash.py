"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits; a bit is set when over half of the document's shingle hashes set it.  To
find all pairs within ``max_bits`` differing bits, the 64 bits are cut into ``max_bits + 2`` blocks.
At most ``max_bits`` blocks of a close pair differ, so the pair agrees on at least two blocks whole:
fingerprints are grouped by every two blocks, and only members of a group are compared.

Copies share a fingerprint and are linked before any grouping.  A group returns the edges of a
spanning forest instead of all its close pairs, and a group too large for one task is cut into
chunks, every two of which are compared in a task of their own.  No link is lost either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, with_least
from ledgerflow.llm.words import Words, shingle_hashes, split_words, text_slices
from ledgerflow.operators.relational import materialize
from ledgerflow.sources.tables import table_path

# Fingerprints in one chunk of a large group; a task compares two chunks.
CHUNK = 4096


def fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    """The SimHash of each text as an unsigned 64-bit integer; zero for a text without words."""
    hashes, runs = shingle_hashes(words, shingle_words)
    out = np.zeros(len(runs), np.uint64)
    filled = runs > 0
    if filled.any():
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = (np.cumsum(runs) - runs)[filled]
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
        majority = 2 * ones > runs[filled][:, None]
        out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return out


def simhash_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``id, bits`` for every row: its fingerprint as a signed 64-bit integer.

    A null text counts as empty; an empty text has fingerprint zero.  Equal or null ids keep their rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                prints = fingerprints(split_words(part.column("text")), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(prints.view(np.int64))], ["id", "bits"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, bits bigint")


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks, as signed 64-bit integers."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges between close members that connect all the members that close pairs connect."""
    edges, left = [], np.unique(members)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found = left[near]
            edges += [(int(at), int(x)) for x in found]
            queue.extend(found)
            left = left[~near]
    return edges


def close_edges(prints: DataFrame, max_bits: int, chunk: int = CHUNK) -> DataFrame:
    """Edges ``a, b`` that connect distinct fingerprints (column ``bits``) within ``max_bits`` bits."""
    masks = F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits)])
    keyed = prints.select("bits", F.posexplode(masks).alias("blocks", "shared"))
    group = ["blocks", "shared"]
    large = (keyed.groupBy(*group).count().where(F.col("count") > chunk)
             .select(*group, F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.hash("bits"), F.col("chunks"))
    other = F.explode(F.when(F.col("chunks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), F.col("own"))))
    cells = (keyed.join(large, group, "left").withColumn("own", own).withColumn("other", other)
             .groupBy(*group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("bits").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            values = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            begins = np.concatenate([[0], ends[:-1]])
            two = ends - begins == 2
            a, b = values[begins[two]], values[begins[two] + 1]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
            more = [edge for i, j in zip(begins[~two], ends[~two])
                    for edge in forest(values[i:j].view(np.uint64), max_bits)]
            more = np.array(more, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a[near], more[:, 0]])),
                                              pa.array(np.concatenate([b[near], more[:, 1]]))], ["a", "b"])

    return cells.mapInArrow(link, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links between fingerprints
    of at most ``max_bits`` differing bits, its own id included.  Null and empty texts share
    fingerprint zero.  Rows with equal ids are kept; a null id is never a component id unless the
    component has no other.  Other columns are ignored.
    """
    prints = materialize(simhash_fingerprints(docs, shingle_words, id_col, text_col))
    nodes = materialize(prints.groupBy("bits").agg(F.min("id").alias("least")))
    linked = connected_components(close_edges(nodes.select("bits"), max_bits))
    nodes = nodes.join(linked.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    nodes = with_least(nodes.withColumnRenamed("least", "own"), "component", "own").select(
        "bits", F.col("least").alias("component_id"))
    return prints.join(nodes, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its near-duplicate component."""
    return simhash_groups(spark.read.parquet(table_path(tables_dir, "documents")))
