"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the ``size`` smallest distinct shingle hashes of a text, ascending, as 16 hex digits
each.  Equal texts have equal fingerprints, and the fingerprint of a text cut into parts is the
merger of its parts' fingerprints.  From two fingerprints follow estimates of resemblance (Jaccard
likeness), containment and the number of distinct shingles; they are exact while the shingles number
at most ``size``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.words import shingle_hashes, split_words, text_slices

# The standard error of a resemblance estimate is at most 0.5 / sqrt(SIZE), here 0.03.
SIZE = 256
SHINGLE_WORDS = 5


def sketches(texts: pa.Array, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The ``size`` smallest distinct shingle hashes of each text, ascending."""
    hashes, runs = shingle_hashes(split_words(texts), shingle_words)
    ends = np.cumsum(runs)
    found = []
    for start, end in zip(ends - runs, ends):
        own = hashes[start:end]
        # Repeats may hide distinct hashes among the smallest; take more until enough are distinct.
        take = 2 * size
        while len(own) > take and len(np.unique(np.partition(own, take)[:take])) < size:
            take *= 4
        found.append(np.unique(np.partition(own, take)[:take] if len(own) > take else own)[:size])
    return found


def encode(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").tobytes().hex()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts' shingles together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all distinct ones; 1 for two texts without words."""
    both = merged(a, b, size)
    if not len(both):
        return 1.0
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.count_nonzero(common <= both[-1]) / len(both))


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    if len(sketch) < size:
        return float(len(sketch))
    return (size - 1) / ((float(sketch[size - 1]) + 1) / 2.0**64)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of ``a``'s distinct shingles that ``b`` has; 1 if ``a`` has none."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size))


def fingerprint_texts(rows: DataFrame, fingerprints: Mapping[str, str],
                      likeness: Mapping[str, tuple[str, str]] | None = None, size: int = SIZE,
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text columns by fingerprints and likenesses.

    ``fingerprints`` names the new column of a text column.  ``likeness`` names new columns that hold
    the resemblance of two text columns.  The text columns named in either are dropped, all others
    stay.  Null texts count as empty, and an empty text has an empty fingerprint.
    """
    likeness = likeness or {}
    texts = sorted(set(fingerprints) | {c for pair in likeness.values() for c in pair})
    others = [f for f in rows.schema.fields if f.name not in texts]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others]
                       + [f"`{c}` string" for c in fingerprints.values()] + [f"`{c}` double" for c in likeness])
    names = [f.name for f in others] + [*fingerprints.values(), *likeness]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, texts[0]):
                made = {c: sketches(part.column(c), size, shingle_words) for c in texts}
                columns = [part.column(f.name) for f in others]
                columns += [pa.array([encode(s) for s in made[c]], pa.string()) for c in fingerprints]
                columns += [pa.array([resemblance(x, y, size) for x, y in zip(made[a], made[b])], pa.float64())
                            for a, b in likeness.values()]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(compute, schema)


def merge_fingerprints(rows: DataFrame, keys: Sequence[str], fingerprint: str = "fingerprint",
                       size: int = SIZE) -> DataFrame:
    """One fingerprint for each key, as if its rows' texts had been sketched together.

    Each task passes on at most ``size`` hashes of a key.  A key whose fingerprints are all null or
    empty gets an empty one.
    """
    smallest = Window.partitionBy(*keys).orderBy(F.col("hash").asc_nulls_last())
    return (rows.select(*keys, F.explode_outer(F.regexp_extract_all(fingerprint, F.lit("(.{16})"))).alias("hash"))
            .distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= size)
            .groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_list("hash")), "").alias(fingerprint)))
