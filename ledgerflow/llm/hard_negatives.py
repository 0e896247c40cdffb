"""Hard negatives by exact integer inner product, with several rows multiplied at once.

For each anchor the best rows of its own label are positives.  A hard negative of a positive is a row
of another label that scores as high as the positive or a little lower.

Components of several rows, made non-negative by adding a bias, lie in separate bit fields of one wide
integer.  An anchor's component is multiplied with it once, which multiplies all the rows' components,
and the sums over all components hold the rows' scores side by side.  Fields are wide enough that none
runs over into the next, so taking the biases off again gives exact scores.  The wide integers are
below 2^53, which doubles hold exactly, so the matrix product of doubles does the arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.integer_vectors import QueryBlocks, greatest, integer_rows, meet_queries, store_queries
from ledgerflow.llm.mapped import read_arrays, write_arrays

WIDE = 53  # bits of an integer that a double holds exactly


@dataclass
class PackedRows:
    """Vectors of whole numbers from -bias to bias, several of them in each column of wide integers."""

    wide: np.ndarray
    sums: np.ndarray  # the sum of each vector's components
    bias: int
    bits: int  # width of a field

    @classmethod
    def pack(cls, vectors: np.ndarray, bias: int) -> PackedRows:
        bias = max(bias, 1)
        bits = (vectors.shape[1] * (2 * bias) ** 2).bit_length()
        fields = WIDE // bits
        if not fields:  # too large for a double: multiplied one by one as 64-bit integers
            return cls(vectors.astype(np.int64), vectors.sum(1), bias, bits)
        columns = -(-len(vectors) // fields)
        wide = np.zeros((columns, vectors.shape[1]))
        for field in range(fields):
            own = vectors[field * columns:(field + 1) * columns]
            wide[:len(own)] += (own + bias) * 2.0 ** (field * bits)
        return cls(wide, vectors.sum(1), bias, bits)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of each anchor with each packed vector."""
        if self.bits > WIDE:
            return anchors.astype(np.int64) @ self.wide.T
        sums = ((anchors + self.bias) @ self.wide.T).astype(np.int64)
        mask = (1 << self.bits) - 1
        fields = [sums >> (field * self.bits) & mask for field in range(WIDE // self.bits)]
        # (a + b)(c + b) = ac + b(a + c + b), summed over all components.
        added = self.bias * (anchors.sum(1)[:, None] + self.sums + anchors.shape[1] * self.bias)
        return np.hstack(fields)[:, :len(self.sums)] - added.astype(np.int64)


def _positives(rows: DataFrame, anchors: QueryBlocks, count: int) -> DataFrame:
    """``block, place, rank, positive_id, positive_score`` of each anchor's best rows with its label."""
    def best(block: int, part: dict, packed: PackedRows, ids: np.ndarray, labels: np.ndarray) -> dict:
        scores = packed.scores(part["vector"])
        row, column = greatest(scores, (part["label"][:, None] == labels) & (part["id"][:, None] != ids), count)
        return {"block": np.full(len(row), block), "place": part["place"][row], "positive_id": ids[column],
                "positive_score": scores[row, column]}

    found = meet_queries(rows, anchors, lambda x: PackedRows.pack(x, anchors.largest), best,
                         "block bigint, place bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("block", "place").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """The hardest negatives of each anchor's positives.

    Anchors are the rows for which ``is_anchor`` holds.  An anchor's positives are the ``positives`` other rows
    of its label with the greatest scores.  A positive's negatives are the ``negatives`` rows of other labels with
    the greatest scores between ``percent`` per cent of the positive's score and that score itself.  The score is
    the inner product with the anchor of the components times ``scale``, rounded down; ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``.  Rows with
    a null label take no part, nor do those that ``integer_vectors`` names.  An anchor without positives, or a
    positive without negatives, has no row.  An anchor given twice is answered twice.
    """
    rows = integer_rows(vectors, is_anchor, scale, id_col, vector_col, F.col(label_col))
    anchors = store_queries(rows, scale)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if anchors is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def keep(key: tuple, found: pa.Table) -> pa.Table:
        """Write the positives of a block of anchors where all tasks can read them."""
        block, found = key[0].as_py(), found.filter(pc.field("turn") > 0)
        ids, scores = np.zeros((2, len(anchors.read(block)["id"]), positives), np.int64)
        held = np.zeros(ids.shape, bool)
        at = found["place"].to_numpy(), found["turn"].to_numpy() - 1
        ids[at], scores[at], held[at] = found["positive_id"].to_numpy(), found["positive_score"].to_numpy(), True
        write_arrays(f"{anchors.folder}/positives-{block}", {"id": ids.ravel(), "score": scores.ravel(), "held": held.ravel()})
        return pa.table({"rows": [len(found)]})

    # A row without a positive for each block makes sure that its file is written.
    each = vectors.sparkSession.range(anchors.blocks).selectExpr(
        "id AS block", "0L AS place", "0L AS positive_id", "0L AS positive_score", "0 AS turn")
    _positives(rows, anchors, positives).unionByName(each).groupBy("block").applyInArrow(keep, "rows bigint").agg(
        F.sum("rows")).collect()

    def mine(block: int, part: dict, packed: PackedRows, ids: np.ndarray, labels: np.ndarray) -> dict:
        known = {name: x.reshape(-1, positives)[part["place"]] for name, x in read_arrays(
            f"{anchors.folder}/positives-{block}").items()}
        scores, other, found = packed.scores(part["vector"]), part["label"][:, None] != labels, []
        for turn in range(positives):
            most = known["score"][:, turn, None]
            least = most // 100 * percent - (-(most % 100 * percent) // 100)  # without a product that overflows
            near = other & known["held"][:, turn, None] & (scores <= most) & (scores >= least)
            row, column = greatest(scores, near, negatives)
            found.append((np.full(len(row), block), part["place"][row], np.full(len(row), turn), part["id"][row],
                          known["id"][row, turn], ids[column], known["score"][row, turn], scores[row, column]))
        names = ["block", "place", "turn", "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return dict(zip(names, map(np.concatenate, zip(*found))))

    found = meet_queries(rows, anchors, lambda x: PackedRows.pack(x, anchors.largest), mine,
                         "block bigint, place bigint, turn bigint, anchor_id bigint, positive_id bigint, "
                         "negative_id bigint, positive_score bigint, negative_score bigint")
    order = Window.partitionBy("block", "place", "turn").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
