"""Every branch's top clients, kept current while KPI postings stream in.

For each report date, KPI and branch the stream stores the total and a list of the largest postings,
some more than the report shows.  A micro-batch adds up its postings first, so a busy branch brings a
few rows only, and merges them into the lists of the groups that it names.  The reserve in a list
stands in when postings are taken back; the logged postings of a group are read again only when

* so many of its postings were taken back that its list is too short, or
* its total is negative, so that the smallest postings have the largest shares.

Micro-batch ``k`` writes only folders named after it and reads only older ones, so a replayed one
changes nothing.  Every ``FULL_EVERY``-th writes the state of all groups, which bounds what is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import share_percent
from ledgerflow.operators.relational import top_n_per_group, written
from ledgerflow.plans import portfolio
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table, table_path
from ledgerflow.streaming.common import batch_folder, drain, read_stream

GROUP = ["report_date", "kpi", "branch_id"]
RESERVE = 20
FULL_EVERY = 50

_POSTING = "amount decimal(18,2), client_id bigint"
CHANGES = f"kpi string, branch_id int, {_POSTING}, copies bigint, batch_id bigint, report_date date"
STATE = (f"report_date date, kpi string, branch_id int, total decimal(28,2), "
         f"largest array<struct<{_POSTING}, copies bigint>>, last struct<{_POSTING}>, "
         f"top array<struct<rank int, {_POSTING}, share_pct decimal(18,2)>>, batch_id bigint")


def signed_postings(batch: DataFrame) -> DataFrame:
    """Equal postings added up: ``copies`` is negative when more were taken back than made."""
    withdrawn = F.coalesce("withdrawn", F.lit(False))
    made, taken = (portfolio.qualifying_postings(batch.where(rows)).withColumn("copies", F.lit(sign))
                   for rows, sign in ((~withdrawn, 1), (withdrawn, -1)))
    return _added_up(made.unionByName(taken))


def _added_up(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*GROUP, "amount", "client_id").agg(F.sum("copies").alias("copies")).where("copies <> 0")


def _largest(postings: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` largest different postings of each group, and one more if there is one."""
    first = top_n_per_group(postings.where("copies > 0"), GROUP, [F.desc("amount"), F.asc("client_id")], keep + 1, "place")
    return first.groupBy(*GROUP).agg(F.sort_array(F.collect_list(
        F.struct("place", "amount", "client_id", "copies"))).alias("found"))


def _with_lists(groups: DataFrame, found: DataFrame, keep: int) -> DataFrame:
    """Groups with their new lists.  ``last`` is where a list ends that doesn't hold all postings of its group."""
    entries = F.transform(F.coalesce("found", F.array()), lambda x: x.dropFields("place"))
    cut = F.get("found", F.lit(keep - 1))
    return groups.join(found, GROUP, "left").select(
        *GROUP, "total", F.slice(entries, 1, keep).alias("largest"),
        F.when(F.size("found") > keep, F.struct(cut["amount"].alias("amount"), cut["client_id"].alias("client_id")))
        .otherwise(F.col("last")).alias("last"))


def group_states(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The latest state of each group, or that before micro-batch ``before``."""
    if before == 0:
        return spark.createDataFrame([], STATE)
    states = spark.read.schema(STATE).parquet(f"{target}/groups")
    if before is None:
        before = states.agg(F.max("batch_id")).first()[0] + 1
    full = (before - 1) // FULL_EVERY * FULL_EVERY
    states = states.where((F.col("batch_id") >= full) & (F.col("batch_id") < before))
    rest = [c for c in states.columns if c not in GROUP]
    return states.groupBy(*GROUP).agg(F.max_by(F.struct(*rest), "batch_id").alias("state")).select(*GROUP, "state.*")


def apply_postings(batch: DataFrame, batch_id: int, target: str, n: int = portfolio.TOP_N, reserve: int = RESERVE) -> None:
    """Bring the stored groups up to date with one micro-batch of postings."""
    spark, keep = batch.sparkSession, n + reserve
    signed_postings(batch).write.mode("overwrite").partitionBy("report_date").parquet(batch_folder(f"{target}/postings", batch_id))
    log = spark.read.schema(CHANGES).parquet(f"{target}/postings").where(F.col("batch_id") <= batch_id)
    changes = log.where(F.col("batch_id") == batch_id).drop("batch_id")

    before = group_states(spark, target, batch_id)
    added = changes.groupBy(*GROUP).agg(F.sum(F.col("amount") * F.col("copies")).alias("added"))
    groups = written(added.join(before, GROUP, "left").select(
        *GROUP, (F.coalesce("total", F.lit(0)) + F.col("added")).cast(MONEY_SUM).alias("total"), "largest", "last"))

    listed = groups.select(*GROUP, F.inline("largest"))
    in_list = F.col("last").isNull() | (F.col("amount") > F.col("last.amount")) | (
        (F.col("amount") == F.col("last.amount")) & (F.col("client_id") <= F.col("last.client_id")))
    fresh = changes.join(groups.select(*GROUP, "last"), GROUP).where(in_list).drop("last")
    merged = written(_with_lists(groups, _largest(_added_up(listed.unionByName(fresh)), keep), keep))

    def logged(some: DataFrame) -> DataFrame:
        # Report dates are calendar days; naming them leaves the folders of all others unread.
        dates = [r[0] for r in some.select("report_date").distinct().collect()]
        return _added_up(log.where(F.col("report_date").isin(dates)).join(some.select(*GROUP), GROUP, "left_semi"))

    held = F.aggregate("largest", F.lit(0).cast("long"), lambda total, x: total + x["copies"])
    short = F.col("last").isNotNull() & (held < n)
    if not merged.where(short).isEmpty():
        poor = merged.where(short).withColumn("last", F.lit(None).cast(merged.schema["last"].dataType))
        merged = written(merged.where(~short).unionByName(_with_lists(poor, _largest(logged(poor), keep), keep)))

    shown = merged.where("total > 0").select(*GROUP, F.inline("largest"))
    negative = merged.where("total < 0")
    if not negative.isEmpty():
        shown = shown.unionByName(logged(negative).where("copies > 0"))
    # Equal postings are shown one by one, and no more than n of them can be.
    shares = (shown.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(n)))))
              .join(merged.select(*GROUP, "total"), GROUP)
              .withColumn("share_pct", share_percent(F.col("amount"), F.col("total")).cast("decimal(18,2)")))
    top = top_n_per_group(shares, GROUP, portfolio.share_order(), n).groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("rank", "amount", "client_id", "share_pct"))).alias("top"))
    states = merged.join(top, GROUP, "left")
    if batch_id % FULL_EVERY == 0:
        states = states.unionByName(before.join(merged, GROUP, "left_anti").select(*states.columns))
    states.write.mode("overwrite").parquet(batch_folder(f"{target}/groups", batch_id))


def run_stream_top_clients(spark: SparkSession, feed_path: str, target: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, n: int = portfolio.TOP_N, reserve: int = RESERVE) -> None:
    """Take in all postings that have arrived.

    A feed file may have a column ``withdrawn``: where it is true, the row takes back one equal posting
    of the same or an earlier micro-batch.
    """
    stream = read_stream(spark, feed_path, "client_kpi", max_files_per_trigger, "withdrawn boolean")
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: apply_postings(batch, batch_id, target, n, reserve))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)


def current_top_clients(spark: SparkSession, target: str, branches: DataFrame, client_names: DataFrame) -> DataFrame:
    """The report over all postings so far; a branch whose total is zero has no rows."""
    top = group_states(spark, target).select(*GROUP, F.inline("top"))
    return portfolio.report_columns(portfolio.attach_names(top, branches, client_names))


def stream_top_client_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_top_client_share")
    run_stream_top_clients(spark, table_path(tables_dir, "client_kpi"), f"{work}/tables", f"{work}/checkpoint")
    return current_top_clients(spark, f"{work}/tables", read_table(spark, tables_dir, "branches"),
                               read_table(spark, tables_dir, "client_names"))
