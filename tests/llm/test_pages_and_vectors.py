"""Web pages, vectors and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import neighbours
from ledgerflow.llm.neighbours import nearest
from ledgerflow.llm.pages import TEXT, extract_pages, page_lines, shared_lines


def test_markup_and_neighbours_decide_what_is_text(spark):
    frame = "<p>Home of tales</p><div>{}</div><p>Write to us</p>"
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one<br>two<p>x <i>y</i>z</article><footer>end</footer>"
    pages = [(1, "http://a.b/x/1", frame.format("Story one")), (2, "http://a.b/x/2", frame.format("Story two")),
             (3, None, None), (4, "http://c.d/", ""), (5, "http://e.f/1", article), (6, "http://e.f/2", article)]
    rows = spark.createDataFrame(pages, "page_id int, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_pages(rows).collect()}
    assert got == {1: "Story one", 2: "Story two", 3: "", 4: "", 5: "A & B\none two\nx yz", 6: "A & B\none two\nx yz"}
    assert page_lines('<div class="cookie-notice">a</div><form>b</form><p hidden>c</p><script>"<p>d"</script>e')[-1] == ("e", 1)


def test_class_names_inside_an_article_delete_no_text():
    page = ('<div class="page-header">a</div><article><div class="header"><h1>Title</h1></div><p class="share-price">Up</p>'
            '<div class="share-buttons">b</div><div class="cookie-notice">c</div><div id="comments">d</div><p>End</p></article>')
    assert [text for text, state in page_lines(page) if state == TEXT] == ["Title", "Up", "End"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = (list(map(str, rng.integers(0, 5, rng.integers(0, 12)))) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        shared = shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == best[-1, -1] and all(a[i] in rest for i in sorted(shared))


def test_pages_of_very_many_equal_lines_are_aligned_quickly():
    assert len(shared_lines(["title", *["again"] * 50_000], ["other", *["again"] * 40_000])) == 40_000


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 16)).astype(np.float32)
    points[100:400] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16)]
    got = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 900, 50):
        score = np.einsum("nd,d->n", unit, unit[query])
        score[query] = -2
        want = np.lexsort((np.arange(900), -score))[:5].tolist()
        own = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & set(want))
    assert hits / 90 >= 0.9 and {r.query_id for r in got} == set(range(0, 900, 50))


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 8)
    points = np.random.default_rng(4).normal(size=(8000, 32))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest(rows, F.col("vec_id") % 50 == 0).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = {(q, int(i)) for q in range(0, 8000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(got & want) / len(want) >= 0.9


def test_recall_holds_where_vectors_form_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 16)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(300, 16))[rng.integers(0, 300, 6000)] + 0.1 * rng.normal(size=(6000, 16))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest(rows, F.col("vec_id") % 50 == 0).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    want = {(q, int(i)) for q in range(0, 6000, 50) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(got & want) / len(want) >= 0.9


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    text = " ".join(f"word{i % 37} and{i % 11}" for i in range(200))
    other = " ".join(f"tale{i % 41} or{i % 13}" for i in range(200))
    docs = spark.createDataFrame([(1, text, "en", "s", 1), (2, text, "en", "s", 1), (3, other, None, None, 1)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 3}


def test_pipeline_keeps_clashing_columns_and_resumes(spark, scratch, monkeypatch):
    text = " ".join(f"word{i % 37} and{i % 11}" for i in range(200))
    # The person and the address are made up for the test.
    docs = spark.createDataFrame([(1, f"Anna Sample wrote to anna@sample.org. {text}", "en", "s", "shift", "evidence", "kept")],
                                 "doc_id bigint, text string, lang string, source string, shift string, _evidence string, entities string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    stages = [corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each, corpus_pipeline.replace_people]
    for stage in stages:
        done = stage(spark, docs, scratch)
        assert done.columns == docs.columns and [tuple(r)[2:] for r in done.collect()] == [tuple(docs.first())[2:]]
    assert "Sample" not in done.first().text and "sample.org" not in done.first().text

    def stop(*arguments):
        raise RuntimeError("stopped")

    whole = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*whole[:2], ("personal_data", stop), whole[3]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, scratch, f"{scratch}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("quality", stop), ("near_duplicates", stop), *whole[2:]])
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch, f"{scratch}/run").collect()} == {1}
