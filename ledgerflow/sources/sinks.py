"""Writing results.

* ``append_rows``: add rows to a table (report and audit tables).
* ``replace_partitions`` / ``replace_report_date``: replace named partitions of a partitioned table,
  also when the new content of a partition is empty (a static overwrite per requested value, so
  an empty result never leaves old rows behind).
* ``publish_tables`` / ``read_published``: all-or-nothing publication of one or more tables.  Each
  publication writes every table into a new version folder and only then appends one commit row
  naming those folders to the table set's commit log.  Readers take the latest commit, so a failed
  job leaves the previously published tables current, and tables published together are seen
  together.  Nothing is ever overwritten in place, so a job may read the table it replaces.
* ``full_refresh``: publication of a single table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_LOG = "_commits"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version_path", T.StringType(), False),
])


def append_rows(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def _partition_literal(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def replace_partitions(df: DataFrame, target: str, partition_col: str, values) -> None:
    """Replace the partitions ``partition_col=value`` of ``target`` for every requested value.

    Each requested partition folder is overwritten statically with that value's rows, so a value
    with no rows ends up with an empty partition instead of keeping stale rows.  The rows of all
    values are written by one job per value; the number of values is a job parameter (report
    dates), not a data size.
    """
    data_cols = [c for c in df.columns if c != partition_col]
    for value in values:
        part = df.where(F.col(partition_col) == F.lit(value)).select(*data_cols)
        part.write.mode("overwrite").parquet(f"{target}/{partition_col}={_partition_literal(value)}")


def replace_table_partitions(df: DataFrame, target: str, by: list[str]) -> None:
    """Replace all rows of a partitioned table; a partition without new rows ends up empty.

    The partitions are those of ``by``, report dates and codes, and so few.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(target)
    stored = df.sparkSession.read.schema(df.schema).parquet(target)
    stale = stored.select(*by).distinct().join(df.select(*by).distinct(), by, "left_anti").collect()
    for row in stale:
        folder = "/".join(f"{column}={_partition_literal(row[column])}" for column in by)
        df.limit(0).drop(*by).write.mode("overwrite").parquet(f"{target}/{folder}")


def replace_report_date(df: DataFrame, target: str, report_date) -> None:
    """Delete one report date's rows from a report table partitioned by ``report_date`` and reload."""
    replace_partitions(df, target, "report_date", [report_date])


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   version: str | None = None) -> str:
    """Write every table to a new version folder, then commit them together.

    Returns the commit id.  If any write fails the commit row is never appended and the previous
    versions stay current.  A caller-chosen ``version`` (such as a micro-batch id) makes a retried
    publication rewrite the same, never-committed folders.
    """
    commit_id = version or uuid.uuid4().hex
    paths = {}
    for name, df in tables.items():
        path = f"{root}/{name}/_v/{commit_id}"
        df.write.mode("overwrite" if version else "errorifexists").parquet(path)
        paths[name] = path
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(commit_id, now, name, path) for name, path in paths.items()]
    spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/{COMMIT_LOG}")
    return commit_id


def _commit_log(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root}/{COMMIT_LOG}"
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(path)
    except AnalysisException:  # the log does not exist before the first publication
        return None


def is_committed(spark: SparkSession, root: str, commit_id: str) -> bool:
    """Whether a publication with this id was committed under ``root``."""
    log = _commit_log(spark, root)
    return log is not None and log.where(F.col("commit_id") == commit_id).limit(1).count() > 0


def has_published(spark: SparkSession, root: str, name: str) -> bool:
    log = _commit_log(spark, root)
    return log is not None and log.where(F.col("table_name") == name).limit(1).count() > 0


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the latest committed version of table ``name`` of a table set."""
    log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/{COMMIT_LOG}")
    latest = (log.where(F.col("table_name") == name)
              .orderBy(F.col("committed_at").desc(), F.col("commit_id").desc())
              .select("version_path").limit(1).collect())
    if not latest:
        raise FileNotFoundError(f"table {name!r} was never published under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(latest[0]["version_path"])


def full_refresh(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Truncate-and-reload of one table, published atomically."""
    return publish_tables(spark, root, {name: df})


# ---------------------------------------------------------------- bucketed tables

BUCKET_COL = "__bucket"


def bucket_of(key: str, buckets: int):
    """The bucket of a key column: a stable 64-bit hash modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def publish_buckets(spark: SparkSession, root: str, tables: dict[str, tuple[DataFrame, list[int]]],
                    version: str) -> None:
    """Publish new contents of some buckets of one or more tables, all in one commit.

    ``tables`` maps a table name to its rows for the rewritten buckets (with ``BUCKET_COL``) and
    the list of bucket ids rewritten.  Buckets not listed keep their current version, so a change
    that touches few keys rewrites few files.  A rewritten bucket left without rows is committed as
    empty.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for name, (df, touched) in tables.items():
        path = f"{root}/{name}/_v/{version}"
        df.write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path)
        # The set of non-empty buckets is at most the bucket count.
        present = {r[0] for r in df.select(BUCKET_COL).distinct().collect()}
        for b in touched:
            rows.append((version, now, f"{name}#{b}", f"{path}/{BUCKET_COL}={b}" if b in present else ""))
    spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/{COMMIT_LOG}")


def read_buckets(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 buckets: list[int] | None = None) -> DataFrame:
    """The current rows of a bucketed table, optionally of some buckets only."""
    log = _commit_log(spark, root)
    empty = spark.createDataFrame([], schema)
    if log is None:
        return empty
    entries = (log.where(F.col("table_name").startswith(f"{name}#"))
               .withColumn("bucket", F.split(F.col("table_name"), "#").getItem(1).cast("int")))
    if buckets is not None:
        entries = entries.where(F.col("bucket").isin(list(buckets)))
    latest = entries.groupBy("bucket").agg(
        F.max_by("version_path", F.struct("committed_at", "commit_id")).alias("path"))
    # One row per bucket: bounded by the bucket count.
    paths = [r["path"] for r in latest.collect() if r["path"]]
    if not paths:
        return empty
    return spark.read.schema(schema).parquet(*paths)
