"""Portfolio share queries against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from table_checks import assert_same_rows, tables_dir
from ledgerflow.plans import portfolio as pf
from ledgerflow.plans import portfolio_sql as sql

ORACLE_CASES = [
    (pf.top_client_share_job, sql.TOP_CLIENT_SHARE_SQL),
    (pf.top_client_share_all_job, sql.TOP_CLIENT_SHARE_ALL_SQL),
    (pf.client_portfolio_share_job, sql.CLIENT_PORTFOLIO_SHARE_SQL),
    (pf.branch_concentration_job, sql.BRANCH_CONCENTRATION_SQL),
    (pf.client_kpi_rejects_job, sql.CLIENT_KPI_REJECTS_SQL),
    (pf.live_branches_job, sql.LIVE_BRANCHES_SQL),
    (pf.dimension_key_conflicts_job, sql.DIMENSION_KEY_CONFLICTS_SQL),
    (pf.top_client_turnover_job, sql.TOP_CLIENT_TURNOVER_SQL),
    (pf.branch_kpi_monthly_totals_job, sql.BRANCH_KPI_MONTHLY_TOTALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, job, query, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), query, folder)


def _postings(spark, rows):
    # Postings made up for the test: one report date and KPI, amounts chosen per case.
    schema = "client_id bigint, branch_id int, report_date date, kpi string, amount decimal(18,2)"
    d = dt.date(2025, 12, 31)
    return spark.createDataFrame(
        [(c, b, d, "ACT_OST", None if a is None else Decimal(a)) for c, b, a in rows], schema)


def _dims(spark, client_ids, branch_ids):
    # Client and branch names made up for the test.
    names = spark.createDataFrame([(c, f"client {c}") for c in client_ids],
                                  "client_id bigint, client_name string")
    branches = spark.createDataFrame([(b, f"branch {b}", dt.date(2099, 12, 31)) for b in branch_ids],
                                     "branch_id int, branch_name string, date_end date")
    return names, branches


def test_rank_gap_tie_negative_and_half(spark):
    rows = [(1, 1, "500"), (2, 1, "300"), (3, 1, "200"), (4, 1, "0"), (5, 1, None),
            (6, 2, "100000.00"), (7, 2, "100000.01"),
            (8, 3, "150"), (9, 3, "-50"),
            (10, 4, "1234495"), (11, 4, "8765505")]
    names, branches = _dims(spark, [1, 3, 6, 7, 8, 9, 10, 11], [1, 2, 3, 4])
    out = pf.top_client_share(_postings(spark, rows), branches, names)
    got = {(r.client_id, str(r.share_pct), r.rank) for r in out.collect()}
    assert got == {(1, "50.00", 1), (3, "20.00", 3), (7, "50.00", 1), (6, "50.00", 2),
                   (8, "150.00", 1), (9, "-50.00", 2), (11, "87.66", 1), (10, "12.34", 2)}


def test_zero_total_fails(spark):
    names, branches = _dims(spark, [12, 13], [1])
    with pytest.raises(pf.ZeroBranchTotal):
        pf.top_client_share(_postings(spark, [(12, 1, "10"), (13, 1, "-10")]), branches, names).collect()


def test_unknown_kpi_fails_before_reading(spark):
    with pytest.raises(ValueError):
        pf.top_client_share(None, None, None, kpi="act_ost")


def test_top_n_is_limited_before_the_shuffle(spark):
    plan = pf.ranked_shares(
        pf.qualifying_postings(_postings(spark, [(1, 1, "5"), (2, 1, "7")])), top_n=10
    )._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_shares_follow_a_table_rewritten_in_the_session(spark, scratch):
    folder = tables_dir("sf0.001")
    kpi, branches, names = (pf.read_table(spark, folder, t) for t in ("client_kpi", "branches", "client_names"))
    path = f"{scratch}/client_kpi.parquet"

    def results():
        rows = spark.read.parquet(path)
        return [df.count() for df in (
            pf.top_client_share(rows, branches, names), pf.top_client_share_all(rows, branches, names),
            pf.client_portfolio_share(rows), pf.branch_concentration(rows),
            pf.top_client_turnover(rows))]

    kpi.write.parquet(path)
    assert all(results())
    kpi.where("false").write.mode("overwrite").parquet(path)
    assert not any(results())
