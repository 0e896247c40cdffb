"""Exact integer searches against plain Python on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import integer_vectors
from ledgerflow.llm.hard_negatives import PackedRows, hard_negatives
from ledgerflow.llm.top_scores import inner_products, top_scores

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, query string, block int"


def made_up_vectors():
    """Close, equal and odd vectors: a third are copies, some can't be scored, one is short and one is huge."""
    rng = np.random.default_rng(8)
    points = rng.normal(size=(300, 8)).round(1)
    points[100:200] = points[5]
    rows = [(i, p.tolist(), i % 3) for i, p in enumerate(points)]
    rows += [(300, [1.0, 2.0], 0), (310, [], 1), (320, None, 1), (330, [None] * 8, 1), (340, [math.nan] * 8, 1),
             (350, [math.inf] * 8, 1), (360, [1e300] * 8, 1), (370, [1e5] * 8, 0), (380, [0.0] * 8, None), (None, [1.0] * 8, 1),
             (390, [3.0] * 8, 1), (390, [3.0] * 8, 1)]
    return [(*row, "x", "y", 1) for row in rows]


def scored(rows, scale, with_label=False):
    """Ids, labels and whole-number vectors of the rows that take part."""
    found = []
    for id_, vector, label, *_ in rows:
        if id_ is None or vector is None or None in vector or (with_label and label is None):
            continue
        if all(map(math.isfinite, vector)) and sum((scale * x) * (scale * x) for x in vector) < 2 ** 62:
            found.append((id_, label, [math.floor(scale * x) for x in vector]))
    return found


def by_score(rows, query):
    scores = [(-sum(a * b for a, b in zip(query[2], row[2])), row[0], row[1]) for row in rows if row[0] != query[0]]
    return [(id_, label, -score) for score, id_, label in sorted(scores)]


@pytest.mark.parametrize("k, held", [(10, None), (400, 200)])
def test_top_scores_equal_brute_force(spark, monkeypatch, k, held):
    if held:
        monkeypatch.setattr(integer_vectors, "BLOCK", 7)
        monkeypatch.setattr(integer_vectors, "HELD", held)
    rows = made_up_vectors()
    taking_part = scored(rows, 1024)
    want = [(query[0], rank + 1, id_, score) for query in taking_part if query[0] % 10 == 0
            for rank, (id_, _, score) in enumerate(by_score(taking_part, query)[:k])]
    got = top_scores(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("percent", [80, 0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, percent):
    monkeypatch.setattr(integer_vectors, "BLOCK", 9)
    rows = made_up_vectors()
    taking_part, want = scored(rows, 256, with_label=True), []
    for anchor in taking_part:
        if anchor[0] % 10 == 0:
            ordered = by_score(taking_part, anchor)
            for id_, _, score in [row for row in ordered if row[1] == anchor[1]][:5]:
                near = [row for row in ordered if row[1] != anchor[1] and percent * score <= 100 * row[2] <= 100 * score]
                want += [(anchor[0], id_, rank + 1, other, score, low) for rank, (other, _, low) in enumerate(near[:5])]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, percent=percent)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_tables_without_queries_give_no_rows(spark):
    rows = spark.createDataFrame(made_up_vectors(), SCHEMA)
    for vectors, is_query in ((rows.where("false"), F.lit(True)), (rows, F.lit(False)), (rows.where("vec_id = 10"), F.lit(True))):
        assert top_scores(vectors, is_query).count() == 0
        assert hard_negatives(vectors, is_query).count() == 0


def test_packed_rows_give_exact_products():
    rng = np.random.default_rng(3)
    for width, bias in ((1, 1), (3, 5), (64, 160), (64, 1 << 20), (5, 1 << 29)):
        rows, anchors = (rng.integers(-bias, bias + 1, (n, width)).astype(float) for n in (23, 4))
        want = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in rows] for x in anchors]
        assert PackedRows.pack(rows, bias).scores(anchors).tolist() == want
        length = max(np.linalg.norm(rows, axis=1).max(), np.linalg.norm(anchors, axis=1).max())
        assert inner_products(anchors, rows, length).tolist() == want
