"""Portfolios over time against their reference SQL."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, tables_dir
from ledgerflow.plans import portfolio_history as ph
from ledgerflow.plans import portfolio_history_sql as sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, query", [
    (ph.client_kpi_branch_as_of_job, sql.CLIENT_KPI_BRANCH_AS_OF_SQL),
    (ph.branch_portfolio_bridge_job, sql.BRANCH_PORTFOLIO_BRIDGE_SQL)], ids=["branch_as_of", "bridge"])
def test_matches_reference_sql(spark, job, query, scale):
    assert_same_rows(job(spark, tables_dir(scale)), query, tables_dir(scale))


def test_the_parts_of_a_bridge_add_up(spark):
    rows = ph.branch_portfolio_bridge_job(spark, tables_dir("odd")).collect()
    assert rows and all(r.opening + sum(r[part] for part in ph.BRIDGE_PARTS) == r.closing for r in rows)
    assert all(any(r[part] for r in rows) for part in ph.BRIDGE_PARTS)
