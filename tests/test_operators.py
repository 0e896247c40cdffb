"""Generic operators on small frames built in the test, including NULLs and repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_ends_between, parse_date, slice_dates
from ledgerflow.functions.text import case_label, format_text
from ledgerflow.operators import changes, relational
from ledgerflow.plans.audit import stamp_run
from ledgerflow.schemas import DEBT_REPORT_SCHEMA


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_update_by_key_assigns_null_and_reports_changes(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "k int, s string, v int")
    upd = spark.createDataFrame([(2, None), (3, "c")], "k int, s string")
    new, changed = changes.update_by_key(table, upd, ["k"])
    assert rows(new, "k") == [(1, "a", 10), (2, None, 20), (3, "c", 30)]
    assert rows(changed, "k") == [(2, "b", None), (3, None, "c")]


def test_update_where_and_reject_rows(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, -1)], "k int, v int")
    assert rows(changes.update_where(df, F.col("v") < 0, {"v": F.lit(0)}), "k") == [(1, None), (2, 5), (3, 0)]
    valid, bad = changes.reject_rows(df, [("missing", F.col("v").isNull()), ("negative", F.col("v") < 0)])
    assert rows(valid, "k") == [(2, 5)]
    assert rows(bad, "k") == [(1, None, "missing"), (3, -1, "negative")]


def test_apply_changes_last_seq_wins(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    feed = spark.createDataFrame(
        [(5, "U", 1, "x"), (4, "U", 1, "y"), (6, "D", 2, None), (7, "I", 9, "z"), (8, "D", 9, None),
         (9, "I", 9, "w")], "seq int, op string, k int, v string")
    assert rows(changes.apply_changes(table, feed, ["k"]), "k") == [(1, "x"), (3, "c"), (9, "w")]


def test_changed_column_rows_skips_repeats_and_null_equals_null(spark):
    init = spark.createDataFrame([(1, "A"), (2, None)], "k int, job string")
    feed = spark.createDataFrame([(1, 1, "A"), (2, 1, "B"), (3, 1, "B"), (4, 2, None), (5, 2, "C")],
                                 "seq int, k int, job string")
    out = changes.changed_column_rows(feed, ["k"], "job", [F.col("seq")], initial=init)
    assert rows(out.select("seq", "prev_job", "job"), "seq") == [(2, "A", "B"), (5, None, "C")]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, None), ("y", 3, 7), ("y", 4, 7)],
                               "g string, id int, v int")
    assert rows(relational.grouped_sum(df, ["g"], "v", "s"), "g") == [("x", 5), ("y", 14)]
    top = relational.top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 1)
    assert rows(top.select("g", "id"), "g") == [("x", 1), ("y", 3)]
    assert rows(relational.partition_total(df, ["g"], "v", "t").select("id", "t"), "id") == \
        [(1, 5), (2, 5), (3, 14), (4, 14)]
    assert relational.first_row(df, [F.col("id").desc()]).collect()[0].id == 4
    parent = spark.createDataFrame([("x",), ("z",)], "g string")
    assert rows(relational.correlated_sum(parent, df, "g", "v", "s"), "g") == [("x", 5), ("z", None)]
    both = relational.union_all(df, df)
    assert both.count() == 8
    assert rows(relational.distinct_rows(both, ["g"]), "g") == [("x",), ("y",)]
    pos = relational.ordered_rows(df, [F.col("id").desc()], ["g"]).select("id", "position")
    assert rows(pos, "id") == [(1, 2), (2, 1), (3, 2), (4, 1)]
    counts = relational.affected_row_counts(df, {"has_v": F.col("v").isNotNull(), "big": F.col("v") > 6})
    assert tuple(counts.first()) == (3, 2)
    probes = spark.createDataFrame([("x",), ("y",), ("q",)], "g string")
    one = relational.lookup_exactly_one(probes, df.where("id <> 2"), ["g"])
    assert rows(one.select("g", "status"), "g") == [("q", "missing"), ("x", "found"), ("y", "ambiguous")]
    assert relational.pivot_sum(df.withColumn("lab", F.lit("a")), ["g"], "lab", "v",
                                {"a": "a_sum"}).count() == 2
    assert relational.filter_in_list(df, "g", ["y"]).count() == 2


def test_scalar_functions(spark):
    df = spark.createDataFrame([("31.12.2025", dt.date(2024, 5, 17), None)], "s string, d date, n string")
    out = df.select(parse_date(F.col("s")).alias("p"), F.inline(slice_dates(F.col("d"))),
                    format_text("a", F.col("n"), "b").alias("t"),
                    case_label([(F.col("n").isNull(), "none")], "some").alias("c"))
    got = {r.period_type: r.slice_date for r in out.collect()}
    assert got == {"R": dt.date(2024, 5, 17), "W": dt.date(2024, 5, 10), "M": dt.date(2024, 4, 30),
                   "Q": dt.date(2024, 3, 31), "Y": dt.date(2023, 12, 31)}
    first = out.first()
    assert first.p == dt.date(2025, 12, 31) and first.t == "ab" and first.c == "none"
    assert len(month_ends_between("2023-01-01", "2025-12-31")) == 36


def test_conform_rows_and_stamp_run(spark):
    df = spark.createDataFrame([("A", dt.date(2025, 1, 3), dt.date(2025, 1, 3), "R", 1, None, None)],
                               "debtor string, report_date date, slice_date date, period_type string, "
                               "debt_now int, debt_then int, debt_change int")
    out = relational.conform_rows(df, DEBT_REPORT_SCHEMA)
    assert out.schema == DEBT_REPORT_SCHEMA
    stamped = stamp_run(out, dt.date(2025, 1, 1), "tester").first()
    assert stamped.run_date == dt.date(2025, 1, 1) and stamped.run_user == "tester"


def test_distributed_rank_equals_window_rank_with_a_hot_group(spark):
    from pyspark.sql import Window

    # Made-up rows: group 1 holds most rows, with repeated values so that ties are broken by id.
    data = [(1 if i % 10 else 2 + i % 3, i % 37, i) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, v int, id int")
    order = [F.col("v").desc(), F.col("id").asc()]
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    got = relational.distributed_rank(df, ["g"], order, partitions=7)
    assert sorted(map(tuple, got.select("g", "v", "id", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "v", "id", "rank").collect()))
    sizes = got.groupBy(F.spark_partition_id()).count().count()
    assert sizes >= 1


def test_share_percent_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from ledgerflow.functions.money import line_amount, share_percent

    rng = random.Random(7)
    # Random amounts and totals made up for the test, plus a case just under a half.
    pairs = [(Decimal(rng.randint(-10**9, 10**9)) / 100, Decimal(rng.randint(1, 10**12)) / 100 * rng.choice([1, -1]))
             for _ in range(500)] + [(Decimal("1234495.00"), Decimal("10000000.00"))]
    df = spark.createDataFrame(pairs, "amount decimal(18,2), total decimal(28,2)")
    got = [r.s for r in df.select(share_percent(F.col("amount"), F.col("total")).alias("s")).collect()]
    want = [((a / t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) * 100).quantize(Decimal("0.01"))
            for a, t in pairs]
    assert got == want
    assert want[-1] == Decimal("12.34")
    lines = spark.createDataFrame([(Decimal("988.53"), Decimal("1.00"), Decimal("7.50")),
                                   (Decimal("2782.67"), Decimal("4.01"), None)],
                                  "price decimal(18,2), qty decimal(9,2), discount_pct decimal(5,2)")
    amounts = [r.a for r in lines.select(line_amount(F.col("price"), F.col("qty"), F.col("discount_pct"))
                                         .alias("a")).collect()]
    assert amounts == [Decimal("914.39025000"), None]


def test_command_line_runs_a_job(spark, scratch):
    import os

    from table_checks import tables_dir
    from ledgerflow.__main__ import jobs, main

    assert {"top_client_share", "stream_order_totals", "order_change_activity"} <= set(jobs())
    out = f"{scratch}/top"
    assert main(["run", "live_branches", "--tables", tables_dir("sf0.001"), "--out", out,
                 "--master", "local[2]"]) == 0
    assert os.path.exists(f"{out}/_SUCCESS")
