"""Client portfolio shares: top clients per branch and related checks.

A branch's portfolio for one KPI and report date is the set of its non-zero postings.  Each
posting's share is its amount over the branch total, rounded half away from zero to four places
and shown as a percentage.  Postings are ranked per branch by share, then amount (both
descending), then client id.

Plan shape, chosen for large and skewed inputs (one branch may hold a quarter of all postings):

1. filter KPI, date and amount at the Parquet scan;
2. branch totals by aggregation (combined map-side), written as a small table that Spark joins by
   its real size, so postings are not shuffled while the totals are small;
3. share per posting in the same stage, then ``row_number <= 10`` which Spark plans with a
   partial group limit before the shuffle: a hot branch sends at most ten rows per map task;
4. only then the joins to live branches and client names, over at most ten rows per branch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date
from ledgerflow.functions.money import share_percent
from ledgerflow.operators.relational import (
    distributed_rank,
    materialize,
    top_n_per_group,
    valid_dimension_rows,
    written,
)
from ledgerflow.schemas import MONEY, MONEY_SUM
from ledgerflow.sources.tables import read_table

# The KPI codes a share report may be built for.
KPI_CODES = ("ACT_OST", "PSV_OST", "OD_OST", "ZAP_OST")
DEFAULT_REPORT_DATE = dt.date(2025, 12, 31)
DEFAULT_KPI = "ACT_OST"
# Branch rows must still be valid on this date to appear in the share report.
DEFAULT_VALID_ON = dt.date(2024, 1, 1)
TOP_N = 10

REPORT_COLUMNS = ["report_date", "client_id", "client_name", "branch_id", "branch_name", "kpi",
                  "amount", "share_pct", "rank"]


class ZeroBranchTotal(ValueError):
    """A branch portfolio sums to zero, so shares cannot be computed."""


def validate_kpi(kpi: str) -> str:
    if kpi not in KPI_CODES:
        raise ValueError(f"unknown KPI code {kpi!r}; expected one of {', '.join(KPI_CODES)}")
    return kpi


def qualifying_postings(client_kpi: DataFrame, report_dates: Sequence | None = None,
                        kpis: Sequence[str] = KPI_CODES) -> DataFrame:
    """Postings a share report uses: an exact KPI code, the dates asked for, a non-zero amount."""
    rows = client_kpi.where(F.col("kpi").isin(list(kpis)) & F.col("amount").isNotNull()
                            & (F.col("amount") != 0))
    if report_dates is not None:
        rows = rows.where(F.col("report_date").isin([as_date(d) for d in report_dates]))
    return rows.select("client_id", "branch_id", "report_date", "kpi", "amount")


def share_order() -> list[Column]:
    """How postings are ranked within a branch."""
    return [F.desc_nulls_last("share_pct"), F.desc("amount"), F.asc("client_id")]


def branch_totals(postings: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """One row per (group, branch): its number of postings and total amount."""
    return postings.groupBy(*group_keys, "branch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast(MONEY_SUM).alias("branch_total"))


def ranked_shares(postings: DataFrame, group_keys: Sequence[str] = ("report_date", "kpi"),
                  top_n: int | None = None, fail_on_zero_total: bool = True,
                  totals: DataFrame | None = None) -> DataFrame:
    """Postings with branch_total, share_pct and rank per (group, branch); optionally top-N only.

    With ``fail_on_zero_total`` a zero branch total raises ``ZeroBranchTotal`` before any output is
    produced; otherwise such a branch's shares are NULL.  The totals (one row per group and branch)
    are written once, checked, and joined by their real size.
    """
    keys = [*group_keys, "branch_id"]
    if totals is None:
        totals = branch_totals(postings, group_keys)
        totals = written(totals)
    totals = totals.select(*keys, "branch_total")
    zero = totals.where(F.col("branch_total") == 0).select(*keys).first() if fail_on_zero_total else None
    if zero:
        raise ZeroBranchTotal(f"branch total is zero for {zero.asDict()}")
    divisor = F.when(F.col("branch_total") != 0, F.col("branch_total"))
    shares = postings.join(totals, on=keys, how="inner").withColumn(
        "share_pct", share_percent(F.col("amount"), divisor))
    if top_n is None:
        return distributed_rank(shares, keys, share_order())
    return top_n_per_group(shares, keys, share_order(), top_n)


def live_branches(branches: DataFrame, valid_on=DEFAULT_VALID_ON) -> DataFrame:
    """Branch rows with ``date_end >= valid_on``; a NULL end date never qualifies."""
    return valid_dimension_rows(branches, "date_end", as_date(valid_on)).select(
        "branch_id", "branch_name", "date_end")


def attach_names(top: DataFrame, branches: DataFrame, client_names: DataFrame,
                 valid_on=DEFAULT_VALID_ON) -> DataFrame:
    """Inner-join ranked rows to live branches and to client names (rank gaps stay).

    The ranked rows joined to the live-branch dimension are few (at most N per branch and group,
    times the branch's live rows) and are written as a table, so Spark can broadcast them by their
    real size instead of shuffling the client directory.
    """
    live = live_branches(branches, valid_on).select("branch_id", "branch_name")
    named = written(top.join(live, on="branch_id", how="inner"))
    return named.join(client_names.select("client_id", "client_name"), on="client_id", how="inner")


def top_client_share(client_kpi: DataFrame, branches: DataFrame, client_names: DataFrame,
                     report_date=DEFAULT_REPORT_DATE, kpi: str = DEFAULT_KPI, n: int = TOP_N,
                     valid_on=DEFAULT_VALID_ON) -> DataFrame:
    """Top ``n`` clients of each branch by share of one KPI on one report date, with names."""
    validate_kpi(kpi)
    d = as_date(report_date)
    postings = qualifying_postings(client_kpi, [d], [kpi])
    top = ranked_shares(postings, ("report_date", "kpi"), top_n=n)
    return report_columns(attach_names(top, branches, client_names, valid_on))


def top_client_share_all(client_kpi: DataFrame, branches: DataFrame, client_names: DataFrame,
                         n: int = TOP_N, valid_on=DEFAULT_VALID_ON) -> DataFrame:
    """The top-client report for every report date and every KPI code in one pass."""
    postings = qualifying_postings(client_kpi)
    top = ranked_shares(postings, ("report_date", "kpi"), top_n=n)
    return report_columns(attach_names(top, branches, client_names, valid_on))


def report_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "report_date", "client_id", "client_name", "branch_id", "branch_name", "kpi",
        F.col("amount").cast(MONEY), F.col("share_pct").cast(MONEY),
        F.col("rank").cast("int").alias("rank"))


def client_portfolio_share(client_kpi: DataFrame, report_date=DEFAULT_REPORT_DATE,
                           kpi: str = DEFAULT_KPI) -> DataFrame:
    """Every qualifying posting with its branch total, share and full rank (no cut, no names).

    The full ranking uses ``distributed_rank``, so a branch holding a large share of postings is
    ranked across many tasks.
    """
    d = as_date(report_date)
    postings = qualifying_postings(client_kpi, [d], [kpi])
    ranked = ranked_shares(postings, ("report_date", "kpi"), top_n=None)
    return ranked.select(
        "client_id", "branch_id", F.col("amount").cast(MONEY),
        F.col("branch_total").cast(MONEY_SUM), F.col("share_pct").cast(MONEY),
        F.col("rank").cast("int"))


def branch_concentration(client_kpi: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per report date, KPI and branch: postings, total, and the summed share of the top ``n``."""
    postings = qualifying_postings(client_kpi)
    totals = written(branch_totals(postings, ("report_date", "kpi")))
    top = ranked_shares(postings, ("report_date", "kpi"), top_n=n, fail_on_zero_total=False,
                        totals=totals)
    top_share = top.groupBy("report_date", "kpi", "branch_id").agg(
        F.sum("share_pct").alias("top_ten_share_pct"))
    return totals.join(top_share, on=["report_date", "kpi", "branch_id"], how="left").select(
        "report_date", "kpi", "branch_id", F.col("rows").cast("long"),
        F.col("branch_total").cast(MONEY_SUM).alias("total"),
        F.when(F.col("branch_total") != 0, F.col("top_ten_share_pct")).cast("decimal(28,2)")
        .alias("top_ten_share_pct"))


def client_kpi_rejects(client_kpi: DataFrame, branches: DataFrame) -> DataFrame:
    """Postings the share report can never use, with the first failing rule as reason."""
    known = branches.select("branch_id").distinct().withColumn("__known", F.lit(True))
    rows = client_kpi.join(known, on="branch_id", how="left")
    reason = (F.when(F.col("kpi").isNull() | ~F.col("kpi").isin(list(KPI_CODES)), "bad_kpi")
              .when(F.col("amount").isNull(), "no_amount")
              .when(F.col("__known").isNull(), "unknown_branch"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "client_id", "branch_id", "report_date", "kpi", "amount", "reason")


def dimension_key_conflicts(branches: DataFrame, client_names: DataFrame,
                            valid_on=DEFAULT_VALID_ON) -> DataFrame:
    """Ids matching more than one dimension row: live branches and client names."""
    b = (live_branches(branches, valid_on).groupBy("branch_id").agg(F.count(F.lit(1)).alias("rows"))
         .where(F.col("rows") > 1)
         .select(F.lit("branches").alias("source"), F.col("branch_id").cast("long").alias("id"), "rows"))
    c = (client_names.groupBy("client_id").agg(F.count(F.lit(1)).alias("rows"))
         .where(F.col("rows") > 1)
         .select(F.lit("client_names").alias("source"), F.col("client_id").alias("id"), "rows"))
    return b.unionByName(c)


def top_client_turnover(client_kpi: DataFrame, n: int = TOP_N) -> DataFrame:
    """Clients entering and leaving each branch's top ``n`` between consecutive month ends.

    The top sets of all month ends are computed once (ranked with a partial group limit) and
    checkpointed; each month end's set is then matched against the previous one with a single
    full outer join.
    """
    # The month ends present form a calendar-sized list (one per month), so they are paired on the
    # driver and pushed back into the scan as literals.
    month_ends = sorted(r[0] for r in client_kpi.select("report_date").distinct().where(
        F.col("report_date") == F.last_day("report_date")).collect())
    spark = client_kpi.sparkSession
    pairs = spark.createDataFrame(list(zip(month_ends[1:], month_ends[:-1])),
                                  "report_date date, prev_date date")
    postings = qualifying_postings(client_kpi, month_ends)
    top = ranked_shares(postings, ("report_date", "kpi"), top_n=n, fail_on_zero_total=False)
    # A zero-total group has NULL shares and an empty top.
    top = materialize(top.where(F.col("share_pct").isNotNull()).select(
        "kpi", "branch_id", "report_date", "client_id").distinct())
    keys = ["kpi", "branch_id", "report_date", "client_id"]
    cur = top.join(F.broadcast(pairs.select("report_date")), on="report_date").withColumn(
        "in_cur", F.lit(True))
    prev = top.join(F.broadcast(pairs.select(F.col("prev_date").alias("report_date"),
                                             F.col("report_date").alias("next_date"))),
                    on="report_date").select("kpi", "branch_id", F.col("next_date").alias("report_date"),
                                             "client_id", F.lit(True).alias("in_prev"))
    both = cur.select(*keys, "in_cur").join(prev, on=keys, how="full_outer")
    movement = (F.when(F.col("in_prev").isNull(), "entered")
                .when(F.col("in_cur").isNull(), "left"))
    return both.withColumn("movement", movement).where(F.col("movement").isNotNull()).select(
        *keys, "movement")


def branch_kpi_monthly_totals(client_kpi: DataFrame) -> DataFrame:
    """Per branch, KPI code and month-end report date: postings, total amount and distinct clients.

    Only exact KPI codes and month-end dates count (mid-month postings are corrections outside the
    monthly cycle).  ``postings`` counts every row, NULL amounts included; ``total`` ignores NULL
    and is NULL when no posting has an amount.  The distinct count is planned as a two-step
    aggregate (by branch and client first), so a branch holding many clients is not one task.
    """
    rows = client_kpi.where(F.col("kpi").isin(list(KPI_CODES))
                            & (F.col("report_date") == F.last_day("report_date")))
    return rows.groupBy("branch_id", "kpi", "report_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("amount").cast(MONEY_SUM).alias("total"),
        F.countDistinct("client_id").alias("clients"))


# ---------------------------------------------------------------- job entry points


def top_client_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kpi, names, branches = (read_table(spark, tables_dir, t)
                            for t in ("client_kpi", "client_names", "branches"))
    return top_client_share(kpi, branches, names)


def top_client_share_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kpi, names, branches = (read_table(spark, tables_dir, t)
                            for t in ("client_kpi", "client_names", "branches"))
    return top_client_share_all(kpi, branches, names)


def client_portfolio_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_portfolio_share(read_table(spark, tables_dir, "client_kpi"))


def branch_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_concentration(read_table(spark, tables_dir, "client_kpi"))


def client_kpi_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_kpi_rejects(read_table(spark, tables_dir, "client_kpi"),
                              read_table(spark, tables_dir, "branches"))


def live_branches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_branches(read_table(spark, tables_dir, "branches"))


def dimension_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension_key_conflicts(read_table(spark, tables_dir, "branches"),
                                   read_table(spark, tables_dir, "client_names"))


def top_client_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_client_turnover(read_table(spark, tables_dir, "client_kpi"))


def branch_kpi_monthly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_kpi_monthly_totals(read_table(spark, tables_dir, "client_kpi"))
