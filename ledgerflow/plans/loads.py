"""Load jobs: compute a result, then write it with the guarantees each table needs.

* Debt report: replace one report date (or each requested date), also when the new result is
  empty, after all slices are computed; an audit row with rows deleted and inserted, or the error.
* Debt report backfill: the whole history partitioned by report date; a rerun replaces.
* Top clients: the KPI is validated before any work; the table is replaced as a whole by an
  atomic publication, so a failed run (a zero branch total) leaves the previous table current.
* Salary indexation: the staff table and the salary report are published together or not at all;
  with no one to raise nothing is written.
* Order totals refresh and job history: rejected changes go to a quarantine table, published
  together with the new tables, so that a rerun replaces it; one audit row per table written.
* Receivables ingest: clean table, quarantine and an audit row with rows read, kept, collapsed and
  rejected.
* Line pricing and KPI postings: lines without an order header, and postings no share report can
  use, go to quarantine tables with their reason.

Every audit row is appended to its own table apart from the data (``plans.audit``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, fridays_between
from ledgerflow.operators.relational import materialize, materialize_counted
from ledgerflow.plans import orders, portfolio, receivables, staff
from ledgerflow.plans.audit import audited
from ledgerflow.session import new_work_dir
from ledgerflow.sources.sinks import (
    has_published,
    publish_tables,
    read_published,
    replace_partitions,
    replace_table_partitions,
)
from ledgerflow.sources.tables import read_table, table_scan


def _existing_rows(spark: SparkSession, target: str, report_dates) -> int:
    """Rows a report table holds for the given report dates (0 when the table does not exist)."""
    try:
        existing = spark.read.parquet(target)
    except AnalysisException:  # a table that was never written has nothing to delete
        return 0
    return existing.where(F.col("report_date").isin([as_date(d) for d in report_dates])).count()


def load_debt_report(spark: SparkSession, balances: DataFrame, report_target: str, audit_path: str,
                     report_date=receivables.LABELLED_REPORT_DATE) -> dict[str, int]:
    """Replace one report date's rows of the debt report with the labelled dynamics."""
    with audited(spark, audit_path, ["debt_report"], f"debt report {report_date}") as counts:
        d = as_date(report_date)
        report, written = materialize_counted(receivables.debt_dynamics(balances, d))
        deleted = _existing_rows(spark, report_target, [d])
        replace_partitions(report, report_target, "report_date", [d])
        counts["debt_report"] = {"rows_inserted": written["rows"], "rows_deleted": deleted}
    return counts["debt_report"]


def load_debt_report_weekly(spark: SparkSession, balances: DataFrame, report_target: str,
                            audit_path: str, start=receivables.DEFAULT_WEEKLY_START,
                            end=receivables.DEFAULT_WEEKLY_END) -> dict[str, int]:
    """Replace the rows of every Friday of [start, end] with the dated report."""
    fridays = fridays_between(start, end)
    with audited(spark, audit_path, ["debt_report"], f"weekly debt report {start}..{end}") as counts:
        report, written = materialize_counted(receivables.debt_dynamics_weekly(balances, fridays=fridays))
        deleted = _existing_rows(spark, report_target, fridays)
        replace_partitions(report, report_target, "report_date", fridays)
        counts["debt_report"] = {"rows_inserted": written["rows"], "rows_deleted": deleted}
    return counts["debt_report"]


def backfill_debt_report(balances: DataFrame, report_target: str, end=receivables.SCHEDULE_END) -> None:
    """Write the whole report history partitioned by report date; a rerun replaces those dates."""
    replace_table_partitions(receivables.debt_report_backfill(balances, end), report_target, ["report_date"])


def publish_top_clients(spark: SparkSession, client_kpi: DataFrame, branches: DataFrame,
                        client_names: DataFrame, root: str, audit_path: str,
                        report_date=portfolio.DEFAULT_REPORT_DATE, kpi: str = portfolio.DEFAULT_KPI) -> int:
    """Replace the top-clients table; a failure keeps the previously published table."""
    with audited(spark, audit_path, ["top_clients"], f"top clients {kpi} {report_date}") as counts:
        portfolio.validate_kpi(kpi)
        report, written = materialize_counted(
            portfolio.top_client_share(client_kpi, branches, client_names, report_date, kpi))
        publish_tables(spark, root, {"top_clients": report})
        counts["top_clients"] = {"rows_inserted": written["rows"]}
    return written["rows"]


REQUEST_LOG_SCHEMA = ("request_no int, load string, report_date date, kpi string, status string, "
                      "rows_inserted bigint, rows_deleted bigint, error_text string")
DEFAULT_REQUESTS = (("debt_report", "26.12.2025", None), ("top_clients", "31.12.2025", "ACT_OST"),
                    ("top_clients", "31.12.2025", "act_ost"), ("debt_report", "2025-12-26", None))


def load_requested(spark: SparkSession, tables_dir: str, root: str, load: str, date: str,
                   kpi: str | None = None) -> dict[str, int]:
    """Run one report load with its own date and KPI; tables and audit rows lie below ``root``."""
    audit_path = f"{root}/audit"
    if load == "debt_report":
        return load_debt_report(spark, read_table(spark, tables_dir, "debt_balances"), f"{root}/debt_report",
                                audit_path, date)
    if load == "top_clients":
        tables = [read_table(spark, tables_dir, name) for name in ("client_kpi", "branches", "client_names")]
        return {"rows_inserted": publish_top_clients(spark, *tables, root, audit_path, date, kpi), "rows_deleted": 0}
    with audited(spark, audit_path, [load], f"{load} {date}"):
        raise ValueError(f"unknown load: {load}")


def requested_report_loads(spark: SparkSession, tables_dir: str, root: str, requests=DEFAULT_REQUESTS) -> DataFrame:
    """Run report loads in order and return their log; a failed one changes no table and stops no other."""
    log = []
    for number, (load, date, kpi) in enumerate(requests, 1):
        try:
            report_date = as_date(date)
        except ValueError:
            report_date = None
        try:
            counts = load_requested(spark, tables_dir, root, load, date, kpi)
            outcome = ("loaded", counts["rows_inserted"], counts["rows_deleted"], None)
        except Exception as error:  # whatever went wrong, the log tells it
            outcome = ("failed", 0, 0, str(error))
        log.append((number, load, report_date, None if load == "debt_report" else kpi, *outcome))
    return spark.createDataFrame(log, REQUEST_LOG_SCHEMA)


def requested_report_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default requests, with report tables that start empty."""
    return requested_report_loads(spark, tables_dir, new_work_dir(spark, "requested-loads"))


def write_top_clients_all(report: DataFrame, target: str) -> None:
    """Write the all-dates report partitioned by report date and KPI (a rerun replaces them)."""
    replace_table_partitions(report, target, ["report_date", "kpi"])


def price_order_lines(spark: SparkSession, order_lines: DataFrame, order_headers: DataFrame,
                      root: str, audit_path: str) -> int:
    """Publish the priced order lines and quarantine the lines that have no order header."""
    with audited(spark, audit_path, ["order_line_pricing"], "order line pricing") as counts:
        priced, written = materialize_counted(orders.order_line_pricing(order_lines, order_headers))
        publish_tables(spark, root, {"order_line_pricing": priced, "order_line_orphans":
                                     orders.order_line_orphans(order_lines, order_headers)})
        counts["order_line_pricing"] = {"rows_inserted": written["rows"]}
    return written["rows"]


def quarantine_client_kpi(spark: SparkSession, client_kpi: DataFrame, branches: DataFrame,
                          root: str) -> int:
    """Publish the KPI postings the share report can never use, with the reason, as a quarantine."""
    rejects, written = materialize_counted(portfolio.client_kpi_rejects(client_kpi, branches))
    publish_tables(spark, root, {"client_kpi_rejects": rejects})
    return written["rows"]


def publish_salary_indexation(spark: SparkSession, employees: DataFrame, root: str, audit_path: str,
                              job: str = staff.DEFAULT_REFERENCE_JOB) -> int:
    """Publish the indexed staff table and the grown salary report together; returns rows raised.

    Fails before any write when the reference job has no current row.  With no one to raise,
    nothing is written.
    """
    with audited(spark, audit_path, ["employees", "salary_report"], f"salary indexation {job}") as counts:
        staff.reference_salary_floor(employees, job)
        raised, written = materialize_counted(staff.salary_indexation_report(employees, job))
        n = written["rows"]
        if n:
            previous = (read_published(spark, root, "salary_report") if has_published(spark, root, "salary_report")
                        else spark.createDataFrame([], raised.schema))
            publish_tables(spark, root, {"employees": staff.salary_indexation(employees, job),
                                         "salary_report": previous.unionByName(raised)})
        counts["employees"] = {"rows_updated": n}
        counts["salary_report"] = {"rows_inserted": n}
    return n


def refresh_order_totals(spark: SparkSession, order_headers: DataFrame, order_lines: DataFrame,
                         line_changes: DataFrame, root: str, audit_path: str) -> dict[str, dict[str, int]]:
    """Publish the new lines and headers and the quarantine of rejected changes together.

    The changes are judged once.  Returns the counts of both tables; a header counts as updated when its
    amount was computed anew.
    """
    with audited(spark, audit_path, ["order_lines", "order_headers"], "order totals refresh") as counts:
        judged = materialize(orders.classify_changes(line_changes, order_lines, order_headers))
        accepted = judged.where("reason is null").drop("reason")
        compacted, effects = materialize_counted(
            orders.with_effects(orders.latest_line_changes(accepted), order_lines), **orders.effect_counts())
        headers, refreshed = materialize_counted(
            orders.refreshed_headers(order_headers, order_lines, accepted), touched=F.count_if("touched"))
        publish_tables(spark, root, {
            "order_lines": orders.apply_line_changes(order_lines, compacted), "order_headers": headers.drop("touched"),
            "line_changes_rejects": judged.where("reason is not null").select("seq", "op", "line_id", "order_id", "reason")})
        effects.pop("rows")
        counts["order_lines"] = effects
        counts["order_headers"] = {"rows_updated": refreshed["touched"]}
    return counts


def apply_job_changes(spark: SparkSession, employees: DataFrame, job_changes: DataFrame, root: str,
                      audit_path: str) -> dict[str, int]:
    """Quarantine changes for unknown or ambiguous employees, then publish the new staff table.

    Each effective change inserts a version; the employee's current row until then is updated.
    """
    with audited(spark, audit_path, ["employees"], "job history") as counts:
        dated, written = materialize_counted(staff.dated_job_changes(employees, job_changes), employees=F.count_if("first"))
        publish_tables(spark, root, {"employees": staff.history_after(employees, dated),
                                     "job_change_rejects": staff.job_change_rejects(employees, job_changes)})
        counts["employees"] = {"rows_inserted": written["rows"], "rows_updated": written["employees"]}
    return counts["employees"]


def ingest_debt_balances(spark: SparkSession, feed_path: str, root: str, audit_path: str) -> dict[str, int]:
    """Read the feed with its declared schema, publish the clean table and quarantine bad labels."""
    with audited(spark, audit_path, ["debt_balances_clean"], "receivables feed ingest") as counts:
        feed = table_scan(spark, feed_path, "debt_balances")
        clean, kept = materialize_counted(receivables.debt_balances_clean(feed))
        rejects, rejected = materialize_counted(receivables.debt_label_rejects(feed))
        kept, rejected = kept["rows"], rejected["rows"]
        read = feed.count()
        stats = {"read": read, "kept": kept, "rejected": rejected, "collapsed": read - kept - rejected}
        publish_tables(spark, root, {"debt_balances_clean": clean, "debt_label_rejects": rejects})
        counts["debt_balances_clean"] = {
            "rows_inserted": kept,
            "message": "receivables feed ingest: " + ", ".join(f"{k}={v}" for k, v in stats.items())}
    return stats


def load_order_lines_with_audit(spark: SparkSession, order_headers: DataFrame, order_lines: DataFrame,
                                line_changes: DataFrame, root: str, audit_path: str) -> None:
    """Publish the new order lines; the audit row is appended apart from the data, also on failure."""
    with audited(spark, audit_path, ["order_lines"], "order lines load") as counts:
        compacted, effects = materialize_counted(orders.with_effects(
            orders.line_changes_compacted(line_changes, order_lines, order_headers), order_lines), **orders.effect_counts())
        publish_tables(spark, root, {"order_lines": orders.priced_lines_after(order_lines, order_headers, compacted)})
        effects.pop("rows")
        counts["order_lines"] = effects


# ---------------------------------------------------------------- all loads as one job

RUN_LOG_SCHEMA = ("step int, load string, status string, rows_inserted bigint, rows_updated bigint, "
                  "rows_deleted bigint, error_text string")


def back_office_run(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Run all loads in order and return their log; tables and audit rows lie below ``root``.

    A load that fails leaves its tables as they were and stops no other.  The salary indexation takes the
    staff table that the job changes lead to, or the given one if they failed.
    """
    audit, log = f"{root}/audit", []

    def run(names: list[str], load) -> None:
        try:
            outcomes, status, error_text = load(), "loaded", None
        except Exception as error:  # whatever went wrong, the log tells it
            outcomes, status, error_text = [{}] * len(names), "failed", str(error)
        for name, counts in zip(names, outcomes):
            log.append((len(log) + 1, name, status, *[counts.get(f"rows_{kind}", 0) for kind in ("inserted", "updated", "deleted")],
                        error_text))

    def index_salaries() -> list[dict[str, int]]:
        changed = has_published(spark, root, "employees")
        raised = publish_salary_indexation(spark, read_published(spark, root, "employees") if changed else tables["employees"],
                                           root, audit)
        return [{"rows_updated": raised}, {"rows_inserted": raised}]

    run(["job_history"], lambda: [apply_job_changes(spark, tables["employees"], tables["job_changes"], root, audit)])
    run(["salary_indexation", "salary_report"], index_salaries)
    run(["order_lines", "order_totals"], lambda: refresh_order_totals(
        spark, tables["order_headers"], tables["order_lines"], tables["line_changes"], root, audit).values())
    run(["debt_report"], lambda: [load_debt_report(spark, tables["debt_balances"], f"{root}/debt_report", audit)])
    run(["top_clients"], lambda: [{"rows_inserted": publish_top_clients(
        spark, tables["client_kpi"], tables["branches"], tables["client_names"], root, audit)}])
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)


def back_office_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All loads over the tables as given, with report tables that start empty."""
    names = ["employees", "job_changes", "order_headers", "order_lines", "line_changes", "debt_balances", "client_kpi",
             "branches", "client_names"]
    return back_office_run(spark, {name: read_table(spark, tables_dir, name) for name in names},
                           new_work_dir(spark, "back-office-run"))
