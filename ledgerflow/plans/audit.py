"""Load audit rows: who ran a load, when, and how many rows it inserted, updated and deleted.

Audit rows are written apart from the data they describe (their own table, appended), so the row
of a failed load survives the failure.  ``audited`` runs a load step and always leaves one row per
table: counts on success; the error code and text with zero counts on failure, after which the
error is raised again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import AUDIT_SCHEMA
from ledgerflow.sources.sinks import append_rows


def audit_frame(spark: SparkSession, table_name: str, *, run_id: str | None = None,
                run_user: str | None = None, run_date: dt.date | None = None,
                error_code: str | None = None, error_text: str | None = None, message: str = "",
                rows_inserted: int = 0, rows_updated: int = 0, rows_deleted: int = 0) -> DataFrame:
    """One audit row as a DataFrame."""
    row = (run_id or uuid.uuid4().hex, table_name, run_user or spark.sparkContext.sparkUser(),
           run_date or dt.date.today(), error_code, error_text, message,
           int(rows_inserted), int(rows_updated), int(rows_deleted))
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def write_audit(spark: SparkSession, audit_path: str, table_name: str, **fields) -> None:
    append_rows(audit_frame(spark, table_name, **fields).coalesce(1), audit_path)


@contextmanager
def audited(spark: SparkSession, audit_path: str, table_names: list[str], message: str,
            run_id: str | None = None):
    """Run a load step; yields a dict where the step puts per-table counts.

    ``counts[table] = {"rows_inserted": n, "rows_updated": n, "rows_deleted": n}``, optionally with
    a ``"message"`` that replaces the run's message for that table.
    """
    run_id = run_id or uuid.uuid4().hex
    counts: dict[str, dict[str, int]] = {name: {} for name in table_names}
    try:
        yield counts
    except Exception as error:
        for name in table_names:
            write_audit(spark, audit_path, name, run_id=run_id, message=message,
                        error_code=type(error).__name__, error_text=str(error))
        raise
    for name in table_names:
        fields = dict(counts.get(name, {}))
        write_audit(spark, audit_path, name, run_id=run_id, message=fields.pop("message", message),
                    **fields)


def run_audited(spark: SparkSession, audit_path: str, table_name: str, message: str,
                step: Callable[[], dict[str, int]]) -> dict[str, int]:
    """Run ``step`` (returning its counts) under ``audited`` for one table."""
    with audited(spark, audit_path, [table_name], message) as counts:
        counts[table_name] = step()
    return counts[table_name]


def stamp_run(df: DataFrame, run_date: dt.date | None = None, user: str | None = None) -> DataFrame:
    """Stamp rows with the run date (today by default) and the running user."""
    spark = df.sparkSession
    date_col = F.lit(run_date).cast("date") if run_date is not None else F.current_date()
    return df.withColumns({"run_date": date_col,
                           "run_user": F.lit(user or spark.sparkContext.sparkUser())})
