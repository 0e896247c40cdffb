"""Keep the staff job history current as job change events stream in.

Events arrive in arrival order, which is not sequence order: a late change must take its place by
sequence number, and the versions after it must be rebuilt.  Keyed streaming state holds what that
takes: each employee's row in the original staff table and the changes seen so far.  A micro-batch
therefore reads and rebuilds only the employees it names, however long the log has become.

Each micro-batch adds the whole history of its employees to the output, in a folder of its own that a
replay overwrites.  Of an employee's histories the one with the highest batch number is current.
Acceptance depends only on the original table (exactly one current row), so a rejected change stays
rejected and goes to the quarantine once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.plans import staff
from ledgerflow.plans.audit import audit_frame
from ledgerflow.schemas import INPUT_SCHEMAS
from ledgerflow.session import new_work_dir
from ledgerflow.sources.sinks import full_refresh, has_published, read_published
from ledgerflow.sources.tables import table_path, table_scan
from ledgerflow.streaming.common import batch_folder, drain, read_stream, use_rocksdb_state, write_batch

STAFF = INPUT_SCHEMAS["employees"]
CHANGE = INPUT_SCHEMAS["job_changes"]
REJECT = T.StructType([*CHANGE.fields, T.StructField("reason", T.StringType())])
# One row for each version of an employee that a micro-batch names and for each rejected change.
OUTPUT = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("version", STAFF),
    T.StructField("applied", T.LongType()),  # how many new changes took effect, on the first version
    T.StructField("reject", REJECT),
])


class JobVersions(StatefulProcessor):
    """Rebuilds an employee's versions from the original row and all changes in sequence order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.original = handle.getValueState("original", T.StructType([T.StructField("rows", T.LongType()), *STAFF.fields]))
        self.changes = handle.getMapState("changes", T.StructType([CHANGE["seq"]]),
                                          T.StructType([CHANGE["new_job"], CHANGE["change_date"]]))

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        self.original.update(tuple(initialState[name] for name in ("rows", *STAFF.names)))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        new = {}
        for row in rows:
            if row["seq"] not in new and not self.changes.containsKey((row["seq"],)):
                new[row["seq"]] = row
                self.changes.updateValue((row["seq"],), (row["new_job"], row["change_date"]))
        found, *original = self.original.get() if self.original.exists() else (0,)
        if found != 1:
            reason = "ambiguous" if found else "missing"
            for row in new.values():
                yield Row(emp_id=key[0], version=None, applied=None, reject=(*(row[f.name] for f in CHANGE), reason))
        elif new:
            versions, effective = self._versions(dict(zip(STAFF.names, original)))
            applied = len(effective & new.keys())
            for version in versions:
                yield Row(emp_id=key[0], version=tuple(version.values()), applied=applied, reject=None)
                applied = 0

    def _versions(self, held: dict[str, Any]) -> tuple[list[dict[str, Any]], set[int]]:
        """All versions in order, and the sequence numbers of the changes that opened them."""
        versions, effective = [held], set()
        for (seq,), (job, day) in sorted(self.changes.iterator(), key=lambda change: change[0][0]):
            if job != versions[-1]["job"]:
                versions[-1] = versions[-1] | {"date_end": day}
                versions.append(held | {"job": job, "date_start": day})
                effective.add(seq)
        return versions, effective

    def close(self) -> None:
        pass


def _write_output(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Store a micro-batch's versions, its rejected changes and its audit row."""
    write_batch(batch, f"{target}/versions", batch_id)
    stored = spark.read.schema(OUTPUT).parquet(batch_folder(f"{target}/versions", batch_id))
    write_batch(stored.where("reject IS NOT NULL").select("reject.*"), f"{target}/job_change_rejects", batch_id)
    applied = stored.agg(F.coalesce(F.sum("applied"), F.lit(0))).first()[0]
    write_batch(audit_frame(spark, "employees", run_id=f"b{batch_id:012d}", message=f"job changes micro-batch {batch_id}",
                            rows_inserted=applied, rows_updated=applied), f"{target}/audit", batch_id)


def current_staff(spark: SparkSession, target: str) -> DataFrame:
    """The staff table: the newest history of each employee with changes, all others as they were."""
    original = read_published(spark, target, "employees", STAFF)
    try:
        schema = T.StructType([*OUTPUT.fields, T.StructField("batch_id", T.LongType())])
        stored = spark.read.schema(schema).parquet(f"{target}/versions").where("version IS NOT NULL")
    except AnalysisException:  # no micro-batch has ended yet
        return original
    newest = stored.groupBy("emp_id").agg(F.max("batch_id").alias("batch_id"))
    rebuilt = stored.join(newest, ["emp_id", "batch_id"], "left_semi").select("version.*")
    closed, current = original.where("date_end IS NOT NULL"), original.where("date_end IS NULL")
    return closed.unionByName(current.join(newest, "emp_id", "left_anti")).unionByName(rebuilt).select(*staff.EMPLOYEE_COLUMNS)


def run_stream_job_history(spark: SparkSession, changes_path: str, employees: DataFrame, target: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain the change stream into the tables under ``target``; a later run goes on from the checkpoint.

    The first run takes the staff table over; later ones ignore ``employees``.
    """
    use_rocksdb_state(spark)
    if not has_published(spark, target, "employees"):
        full_refresh(spark, employees.select(*STAFF.names), target, "employees")
    current = staff.current_rows(read_published(spark, target, "employees", STAFF))
    known = current.groupBy("emp_id").agg(F.count("*").alias("rows"), F.first(F.struct(*STAFF.names)).alias("original"))
    known = known.select("rows", "original.*")
    versions = read_stream(spark, changes_path, "job_changes", max_files_per_trigger).groupBy("emp_id").transformWithState(
        JobVersions(), OUTPUT, "Update", "None", initialState=known.groupBy("emp_id"))
    drain(versions.writeStream.outputMode("update")
          .foreachBatch(lambda batch, batch_id: _write_output(spark, batch, batch_id, target))
          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_job_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream job changes from the tables folder and return the staff table once drained."""
    work = new_work_dir(spark, "stream_job_history")
    employees = table_scan(spark, table_path(tables_dir, "employees"), "employees")
    run_stream_job_history(spark, table_path(tables_dir, "job_changes"), employees,
                           f"{work}/tables", f"{work}/checkpoint")
    return current_staff(spark, f"{work}/tables")
