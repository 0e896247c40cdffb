"""Invoice ages, weekly movements, repayment and companies against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerflow.plans import debt_movement as dm
from ledgerflow.plans import debt_movement_sql as sql
from table_checks import assert_same_rows, tables_dir

CASES = [
    (dm.debtor_companies_job, sql.DEBTOR_COMPANIES_SQL),
    (dm.debt_aging_buckets_job, sql.DEBT_AGING_BUCKETS_SQL),
    (dm.debt_roll_forward_job, sql.DEBT_ROLL_FORWARD_SQL),
    (dm.debt_repayment_curve_job, sql.DEBT_REPAYMENT_CURVE_SQL),
    (dm.debt_report_development_job, sql.DEBT_REPORT_DEVELOPMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, query, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), query, folder)


def test_movements_explain_the_whole_change(spark):
    rows = dm.debt_roll_forward_job(spark, tables_dir("sf0.01"))
    parts = "opening + appeared + gone + grown + reduced + no_invoice + repeats"
    assert rows.where(f"{parts} <> closing").isEmpty()
