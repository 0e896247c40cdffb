"""The stream of top clients equals a full run after postings are made and taken back."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from table_checks import as_bag, tables_dir
from ledgerflow.plans import portfolio
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import top_clients
from test_streaming import same, split_table

DAY = dt.date(2025, 12, 31)


def plain_top(postings: Counter, n: int) -> set:
    """(branch, client, amount, share, rank) by plain arithmetic."""
    groups = defaultdict(list)
    for (branch, client, amount), copies in postings.items():
        groups[branch] += [(client, amount)] * copies
    found = Counter()
    for branch, rows in groups.items():
        total = sum(a for _, a in rows)
        if total:
            shares = [((a / total).quantize(Decimal("0.0001"), ROUND_HALF_UP) * 100, a, c) for c, a in rows]
            shares.sort(key=lambda x: (-x[0], -x[1], x[2]))
            found.update((branch, c, a, s, i) for i, (s, a, c) in enumerate(shares[:n], 1))
    return found


def test_made_up_postings_and_withdrawals(spark, scratch):
    # Amounts are made up for the test.  Branch 1 loses its largest postings, branch 2 turns negative,
    # branch 3 cancels out to zero.
    rng = random.Random(7)
    postings, batches = Counter(), []
    for step in range(5):
        rows = []
        for _ in range(60):
            key = (rng.choice([1, 1, 2]), rng.randrange(12), Decimal(rng.randrange(1, 40) * (-1 if step > 2 and rng.random() < .9 else 1)))
            rows.append((*key, None))
            postings[key] += 1
        for key in sorted((+postings).keys(), key=lambda k: -k[2])[:25] if step else []:
            if key[0] == 1:
                rows.append((*key, True))
                postings[key] -= 1
        batches.append(rows)
    for key in ((3, 1, Decimal(5)), (3, 2, Decimal(-5))):
        batches[-1].append((*key, False))
        postings[key] += 1
    schema = pa.schema([("client_id", pa.int64()), ("branch_id", pa.int32()), ("report_date", pa.date32()),
                        ("kpi", pa.string()), ("amount", pa.decimal128(18, 2)), ("withdrawn", pa.bool_())])
    os.makedirs(f"{scratch}/feed")
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, (c, b, DAY, "ACT_OST", a, w))) for b, c, a, w in rows], schema)
        pq.write_table(table, f"{scratch}/feed/{i}.parquet")
        os.utime(f"{scratch}/feed/{i}.parquet", (1_700_000_000 + i,) * 2)
    top_clients.run_stream_top_clients(spark, f"{scratch}/feed", f"{scratch}/tables", f"{scratch}/checkpoint", 1, n=4, reserve=2)
    top = top_clients.group_states(spark, f"{scratch}/tables").selectExpr("branch_id", "inline(top)")
    got = Counter((r.branch_id, r.client_id, r.amount, r.share_pct, r["rank"]) for r in top.collect())
    assert got == plain_top(+postings, 4)
    assert {key[0] for key in got} == {1, 2}


def test_stream_equals_the_report_across_restart_and_replay(spark, scratch, monkeypatch):
    monkeypatch.setattr(top_clients, "FULL_EVERY", 2)
    folder = tables_dir("odd")
    postings, branches, names = (read_table(spark, folder, t) for t in ("client_kpi", "branches", "client_names"))
    feed, target = f"{scratch}/feed", f"{scratch}/tables"

    def run(checkpoint):
        top_clients.run_stream_top_clients(spark, feed, target, f"{scratch}/{checkpoint}", 1)
        return top_clients.current_top_clients(spark, target, branches, names)

    split_table(f"{folder}/client_kpi.parquet", feed, 4, 0, 3)
    run("checkpoint")
    shutil.copytree(f"{scratch}/checkpoint", f"{scratch}/older")
    split_table(f"{folder}/client_kpi.parquet", feed, 4, 3, 4)
    report = run("checkpoint")
    top = portfolio.ranked_shares(portfolio.qualifying_postings(postings), top_n=10, fail_on_zero_total=False)
    same(report, portfolio.report_columns(portfolio.attach_names(top.where("share_pct is not null"), branches, names)))
    # From the older checkpoint the last micro-batch runs once more.
    before = as_bag(map(tuple, report.collect()))
    assert as_bag(map(tuple, run("older").collect())) == before
