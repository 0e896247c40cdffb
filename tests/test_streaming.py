"""Streaming jobs: drained results equal the batch queries, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import as_bag, tables_dir
from ledgerflow.plans import orders, receivables, staff
from ledgerflow.schemas import INPUT_SCHEMAS
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import debt_feed, job_history, order_totals
from ledgerflow.streaming.common import read_batches


def split_table(src: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> str:
    """Write a table as ``parts`` files in stored order (oldest file first), optionally a range."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    last = parts if last is None else last
    for i in range(first, last):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def same(a, b):
    assert a.columns == b.columns
    assert as_bag(map(tuple, a.collect())) == as_bag(map(tuple, b.collect()))


def test_order_totals_stream_equals_batch_across_restart(spark, scratch):
    folder = tables_dir("odd")
    lines = read_table(spark, folder, "order_lines")
    headers = read_table(spark, folder, "order_headers")
    changes = read_table(spark, folder, "line_changes")
    feed = f"{scratch}/feed"
    target, ckpt = f"{scratch}/tables", f"{scratch}/ckpt"
    split_table(f"{folder}/line_changes.parquet", feed, 4, 0, 2)
    order_totals.run_stream_order_totals(spark, feed, lines, headers, target, ckpt, 1)
    split_table(f"{folder}/line_changes.parquet", feed, 4, 2, 4)
    order_totals.run_stream_order_totals(spark, feed, lines, headers, target, ckpt, 1)
    same(order_totals.current_headers(spark, target), orders.order_totals_refresh(headers, lines, changes))
    same(order_totals.current_lines(spark, target, headers), orders.order_lines_current(lines, headers, changes))
    same(order_totals.current_rejects(spark, target), orders.line_changes_rejects(changes, lines, headers))
    audit = spark.read.parquet(f"{target}/audit")
    assert audit.select("batch_id").distinct().count() == 4


def test_order_totals_replayed_batch_changes_nothing(spark, scratch):
    folder = tables_dir("sf0.001")
    lines = read_table(spark, folder, "order_lines")
    headers = read_table(spark, folder, "order_headers")
    feed, target = f"{scratch}/feed", f"{scratch}/tables"

    def run(checkpoint):
        order_totals.run_stream_order_totals(spark, feed, lines, headers, target, f"{scratch}/{checkpoint}")
        return [as_bag(map(tuple, table.collect())) for table in (
            order_totals.current_headers(spark, target), order_totals.current_rejects(spark, target))]

    split_table(f"{folder}/line_changes.parquet", feed, 2, 0, 1)
    run("checkpoint")
    # From the older checkpoint the second micro-batch runs once more.
    shutil.copytree(f"{scratch}/checkpoint", f"{scratch}/older")
    split_table(f"{folder}/line_changes.parquet", feed, 2, 1, 2)
    assert run("checkpoint") == run("older")


def test_state_judges_only_the_lines_of_a_micro_batch(spark, scratch):
    folder = tables_dir("sf0.001")
    lines = read_table(spark, folder, "order_lines")
    headers = read_table(spark, folder, "order_headers")
    feed = split_table(f"{folder}/line_changes.parquet", f"{scratch}/feed", 3)
    order_totals.run_stream_order_totals(spark, feed, lines, headers, f"{scratch}/tables", f"{scratch}/checkpoint", 1)
    for i in range(3):
        named = pq.read_table(f"{feed}/part-{i:03d}.parquet", columns=["line_id"])["line_id"].to_pylist()
        judged = spark.read.parquet(f"{scratch}/tables/judged_lines/batch_id={i}")
        assert {r.line_id for r in judged.select("line_id").collect()} <= set(named)


def test_state_holds_only_lines_with_changes(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([(i, i % 10, 1, 2) for i in range(500)], "line_id bigint, order_id bigint, price int, qty int")
    headers = spark.createDataFrame([(i, None, 0, None) for i in range(10)], "order_id bigint, order_date date, discount_pct int, amount int")
    changes = [(1, "U", 7, 3, 5, 1, None), (2, "D", 8, 8, None, None, None), (2, "D", 8, 8, None, None, None), (3, "U", 7, 4, 5, 2, None)]
    spark.createDataFrame(changes, "seq bigint, op string, line_id bigint, order_id bigint, price int, qty int, changed_at timestamp").select(
        *[F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMAS["line_changes"]]).write.parquet(f"{scratch}/feed")
    held = []

    def drain(query):
        query.awaitTermination()
        held.extend(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])

    monkeypatch.setattr(order_totals, "drain", drain)
    lines, headers = (df.select(*[F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMAS[name]])
                      for df, name in ((lines, "order_lines"), (headers, "order_headers")))
    order_totals.run_stream_order_totals(spark, f"{scratch}/feed", lines, headers, f"{scratch}/tables", f"{scratch}/checkpoint")
    assert held and max(held) <= 2
    amounts = {r.order_id: r.amount for r in order_totals.current_headers(spark, f"{scratch}/tables").collect()}
    assert amounts == {3: 100, 4: 110, 7: 98, 8: 98} | dict.fromkeys([0, 1, 2, 5, 6, 9])


def test_job_history_stream_equals_batch_across_restart(spark, scratch):
    folder = tables_dir("odd")
    employees = read_table(spark, folder, "employees")
    changes = read_table(spark, folder, "job_changes")
    feed = f"{scratch}/feed"
    target = f"{scratch}/tables"
    split_table(f"{folder}/job_changes.parquet", feed, 5, 0, 3)
    job_history.run_stream_job_history(spark, feed, employees, target, f"{scratch}/ckpt", 1)
    # Stop and restart from the checkpoint with more arrivals.
    split_table(f"{folder}/job_changes.parquet", feed, 5, 3, 5)
    job_history.run_stream_job_history(spark, feed, employees, target, f"{scratch}/ckpt", 1)
    same(job_history.current_staff(spark, target), staff.job_history(employees, changes))
    rejects = read_batches(spark, f"{target}/job_change_rejects",
                           staff.job_change_rejects(employees, changes).schema)
    same(rejects, staff.job_change_rejects(employees, changes))


def _run_debt_streams(spark, feed, scratch):
    debt_feed.run_stream_debt_balances_ingest(spark, feed, f"{scratch}/clean", f"{scratch}/quarantine",
                                              f"{scratch}/ckpt_ingest", 1)
    debt_feed.run_stream_late_balance_alerts(spark, feed, f"{scratch}/alerts", f"{scratch}/ckpt_alerts", 1)
    debt_feed.run_stream_debt_dynamics(spark, feed, f"{scratch}/report", f"{scratch}/ckpt_report", max_files_per_trigger=1)


def test_weekly_stream_reports_from_one_total_for_each_day(spark, scratch, monkeypatch):
    day = dt.date(2025, 12, 26)
    for part in range(2):
        rows = [(i, "Acme", None, d, None, 1, None) for i in range(50) for d in (day, day - dt.timedelta(7))]
        spark.createDataFrame(rows, "balance_id bigint, debtor string, invoice_no string, balance_date date, period_type string, "
                              "debt int, loaded_at timestamp").select(*[F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMAS[
                                  "debt_balances"]]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    report, read = receivables.debt_dynamics_weekly, []

    def spy(balances, **options):
        read.append(balances.count())
        return report(balances, **options)

    monkeypatch.setattr(receivables, "debt_dynamics_weekly", spy)
    debt_feed.run_stream_debt_dynamics(spark, f"{scratch}/feed", f"{scratch}/report", f"{scratch}/checkpoint", max_files_per_trigger=1)
    assert read == [2, 2]
    week = debt_feed.read_report(spark, f"{scratch}/report").where("period_type = 'W' AND debt_now IS NOT NULL AND debt_then IS NOT NULL")
    assert [(r.report_date, r.debt_now, r.debt_then) for r in week.collect()] == [(day, 100, 100)]


@pytest.mark.parametrize("parts,first_run", [(1, 1), (3, 2)])
def test_debt_streams_equal_batch_across_restart(spark, scratch, parts, first_run):
    folder = tables_dir("sf0.001")
    balances = read_table(spark, folder, "debt_balances")
    feed = f"{scratch}/feed"
    split_table(f"{folder}/debt_balances.parquet", feed, parts, 0, first_run)
    _run_debt_streams(spark, feed, scratch)
    if first_run < parts:
        # Stop and restart from the checkpoints with the rest of the feed.
        split_table(f"{folder}/debt_balances.parquet", feed, parts, first_run, parts)
        _run_debt_streams(spark, feed, scratch)
    same(debt_feed.read_clean(spark, f"{scratch}/clean"), receivables.debt_balances_clean(balances))
    quarantine = spark.read.parquet(f"{scratch}/quarantine").drop("batch_id")
    same(quarantine, receivables.debt_label_rejects(balances))
    same(spark.read.parquet(f"{scratch}/alerts"), receivables.late_balance_rows(balances))
    same(debt_feed.read_report(spark, f"{scratch}/report"), receivables.debt_report_backfill(balances))
