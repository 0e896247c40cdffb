"""Streaming jobs over the receivables feed.

* ``run_stream_debt_balances_ingest``: a clean table and a quarantine, with re-delivered copies
  dropped by Spark's streaming deduplication (state kept in the checkpoint's state store), written
  per micro-batch into batch-keyed folders so a replayed batch rewrites its own rows.
* ``run_stream_late_balance_alerts``: one alert per late balance id, deduplicated the same way,
  appended by the exactly-once Parquet file sink.
* ``run_stream_debt_dynamics``: the weekly report kept current.  Each debtor's total on every slice date
  is stored beside the report.  A micro-batch is added to the totals of its dates, and the reports of the
  Fridays that compare these dates are written anew from the totals.  No older feed row is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import SLICE_CODES, fridays_between, slice_date, slice_dates_of
from ledgerflow.plans import receivables
from ledgerflow.schemas import DEBT_REPORT_SCHEMA, INPUT_SCHEMAS, MONEY_SUM
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import table_path
from ledgerflow.streaming.common import drain, read_stream, use_rocksdb_state, write_batch


# ---------------------------------------------------------------- ingest


def run_stream_debt_balances_ingest(spark: SparkSession, feed_path: str, clean_target: str,
                                    quarantine_target: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> None:
    use_rocksdb_state(spark)
    stream = read_stream(spark, feed_path, "debt_balances", max_files_per_trigger).dropDuplicates(
        ["balance_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both tables take the same rows; without this the state would be gone through twice
        write_batch(receivables.debt_balances_clean(batch), clean_target, batch_id)
        write_batch(receivables.debt_label_rejects(batch), quarantine_target, batch_id)
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    drain(query)


def read_clean(spark: SparkSession, clean_target: str) -> DataFrame:
    return spark.read.parquet(clean_target).select(*INPUT_SCHEMAS["debt_balances"].fieldNames())


def stream_debt_balances_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_debt_balances_ingest")
    run_stream_debt_balances_ingest(spark, table_path(tables_dir, "debt_balances"), f"{work}/clean",
                                    f"{work}/quarantine", f"{work}/checkpoint")
    return read_clean(spark, f"{work}/clean")


# ---------------------------------------------------------------- late alerts


def run_stream_late_balance_alerts(spark: SparkSession, feed_path: str, alerts_target: str,
                                   checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    use_rocksdb_state(spark)
    stream = read_stream(spark, feed_path, "debt_balances", max_files_per_trigger)
    alerts = receivables.late_rows(stream).dropDuplicates(["balance_id"])
    query = (alerts.writeStream.format("parquet").option("path", alerts_target)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    drain(query)


def stream_late_balance_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_late_balance_alerts")
    run_stream_late_balance_alerts(spark, table_path(tables_dir, "debt_balances"), f"{work}/alerts",
                                   f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts").select(
        "balance_id", "debtor", "balance_date", "run_at", "loaded_at")


# ---------------------------------------------------------------- weekly report


def affected_fridays(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Fridays in [first, last] one of whose five slice dates is a balance date of ``rows``.

    A slice date lies at most a year before its Friday, so the candidates for a balance date d are
    the Fridays of the 367 days from d on; a candidate is kept when one of its slice dates is d.
    """
    dates = rows.select("balance_date").distinct()
    d = F.col("balance_date")
    cands = dates.select(d, F.explode(F.sequence(F.lit(0), F.lit(366))).alias("k")).select(
        d, F.date_add(d, F.col("k")).alias("report_date")).where(F.dayofweek("report_date") == 6)
    cands = cands.where((F.col("report_date") >= F.lit(first)) & (F.col("report_date") <= F.lit(last)))
    hit = None
    for code in SLICE_CODES:
        cond = slice_date(F.col("report_date"), code) == d
        hit = cond if hit is None else hit | cond
    return cands.where(hit).select("report_date").distinct()


DAILY_SCHEMA = T.StructType([T.StructField("debtor", T.StringType()), T.StructField("debt", MONEY_SUM),
                             T.StructField("balance_date", T.DateType())])


def latest_of_dates(spark: SparkSession, target: str, schema: T.StructType, date_col: str,
                    before: int | None = None) -> DataFrame:
    """Each date's rows as last written, or as they were before micro-batch ``before``."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(target)
    except AnalysisException:  # nothing written yet
        return spark.createDataFrame([], schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    # Both are partition columns: this reads no stored rows, and gives one row for each date.
    latest = rows.select(date_col, "batch_id").groupBy(date_col).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(latest), [date_col, "batch_id"], "left_semi")


def write_dates(rows: DataFrame, target: str, date_col: str, batch_id: int) -> None:
    """Write whole dates in folders named after the micro-batch, so a replayed one replaces only its own."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_col, "batch_id").parquet(target))


def run_stream_debt_dynamics(spark: SparkSession, feed_path: str, report_target: str, checkpoint: str,
                             first: dt.date = receivables.SCHEDULE_FIRST_FRIDAY,
                             last: dt.date = receivables.LABELLED_REPORT_DATE,
                             max_files_per_trigger: int | None = None) -> None:
    """Drain the feed into the report; the daily totals lie beside it, in a folder named after it."""
    stream = read_stream(spark, feed_path, "debt_balances", max_files_per_trigger)
    totals_target = f"{report_target.rstrip('/')}_daily_totals"
    slice_dates = {d for friday in fridays_between(first, last) for d in slice_dates_of(friday).values()}

    def write(batch: DataFrame, batch_id: int) -> None:
        # The affected Fridays are bounded by the schedule (one per week), not by the data.
        fridays = [r["report_date"] for r in affected_fridays(batch, first, last).collect()]
        if not fridays:
            return
        added = receivables.daily_debt(batch, slice_dates).select(*DAILY_SCHEMA.names)
        before = latest_of_dates(spark, totals_target, DAILY_SCHEMA, "balance_date", batch_id).join(
            F.broadcast(batch.select("balance_date").distinct()), "balance_date", "left_semi")
        # Each date goes to one task, which writes one file for it.
        totals = receivables.daily_debt(before.select(*DAILY_SCHEMA.names).unionByName(added).repartition("balance_date"))
        write_dates(totals.select(*DAILY_SCHEMA.names), totals_target, "balance_date", batch_id)
        totals = latest_of_dates(spark, totals_target, DAILY_SCHEMA, "balance_date", batch_id + 1)
        write_dates(receivables.debt_dynamics_weekly(totals, fridays=fridays), report_target, "report_date", batch_id)

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    drain(query)


def read_report(spark: SparkSession, report_target: str) -> DataFrame:
    return latest_of_dates(spark, report_target, DEBT_REPORT_SCHEMA, "report_date").select(*receivables.REPORT_COLUMNS)


def stream_debt_dynamics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_debt_dynamics")
    run_stream_debt_dynamics(spark, table_path(tables_dir, "debt_balances"), f"{work}/report",
                             f"{work}/checkpoint")
    return read_report(spark, f"{work}/report")
