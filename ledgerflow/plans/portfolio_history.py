"""Client portfolios over time: branches as they were then, and what changed between month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.portfolio import qualifying_postings
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.sources.tables import read_table, read_tables

BRIDGE_PARTS = ["gained", "moved_in", "grown", "reduced", "moved_out", "lost"]


def client_kpi_branch_as_of(client_kpi: DataFrame, branches: DataFrame) -> DataFrame:
    """Every KPI posting with the branch row valid on its report date.

    A reorganised branch keeps its old row until that row's end date, so of the rows not yet ended the one
    that ends first counts (ties: the lowest name).  Each branch's rows are gathered in one short sorted
    list, and a posting picks from its branch's list: one equi-join, and no posting is dropped or repeated.
    """
    versions = branches.where(F.col("date_end").isNotNull()).groupBy("branch_id").agg(
        F.sort_array(F.collect_set(F.struct("date_end", "branch_name"))).alias("versions"))
    valid = F.get(F.filter("versions", lambda row: row.date_end >= F.col("report_date")), F.lit(0))
    return client_kpi.join(versions, "branch_id", "left").withColumn("valid", valid).select(
        "client_id", "branch_id", "report_date", "kpi", "amount", "valid.branch_name",
        F.col("valid.date_end").alias("branch_date_end"))


def branch_portfolio_bridge(client_kpi: DataFrame) -> DataFrame:
    """Each branch's portfolio at one month end and the next, and the six parts of the change between.

    A balance is the closing one of its own month end and the opening one of the next, so a client's two
    balances meet in one aggregate instead of a join of the table with itself.  A client that is new in a
    branch moved there if any branch had it before; otherwise the bank gained it.
    """
    ends = client_kpi.where(F.col("report_date") == F.last_day("report_date")).select("report_date").distinct()
    in_order = Window.orderBy("report_date")  # one row for each month
    ends = ends.select("report_date", F.lead("report_date").over(in_order).alias("next_date"),
                       (F.row_number().over(in_order) == 1).alias("first"))
    balances = qualifying_postings(client_kpi).groupBy(
        "kpi", "branch_id", "client_id", "report_date").agg(F.sum("amount").cast(MONEY_SUM).alias("balance"))
    sides = balances.join(F.broadcast(ends), "report_date").select(
        "kpi", "branch_id", "client_id", F.inline(F.array(
            F.struct(F.when(~F.col("first"), F.col("report_date")).alias("report_date"), F.lit(None).cast(MONEY_SUM).alias("opening"),
                     F.col("balance").alias("closing")),
            F.struct(F.col("next_date").alias("report_date"), F.col("balance").alias("opening"),
                     F.lit(None).cast(MONEY_SUM).alias("closing"))))).where("report_date IS NOT NULL")
    both = sides.groupBy("kpi", "client_id", "report_date", "branch_id").agg(
        F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    client = Window.partitionBy("kpi", "client_id", "report_date")
    change = F.coalesce("closing", F.lit(0)) - F.coalesce("opening", F.lit(0))
    part = (F.when(F.col("opening").isNull(), F.when(F.max("opening").over(client).isNotNull(), "moved_in").otherwise("gained"))
            .when(F.col("closing").isNull(), F.when(F.max("closing").over(client).isNotNull(), "moved_out").otherwise("lost"))
            .when(change > 0, "grown").otherwise("reduced"))
    sums = {"opening": F.sum("opening")} | {name: F.sum(F.when(F.col("part") == name, F.col("change"))) for name in BRIDGE_PARTS}
    sums["closing"] = F.sum("closing")
    return both.withColumns({"part": part, "change": change}).groupBy("kpi", "branch_id", "report_date").agg(
        *[F.coalesce(total, F.lit(0)).cast(MONEY_SUM).alias(name) for name, total in sums.items()])


def client_kpi_branch_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_kpi_branch_as_of(*read_tables(spark, tables_dir, "client_kpi", "branches"))


def branch_portfolio_bridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_portfolio_bridge(read_table(spark, tables_dir, "client_kpi"))
