"""Command line: list the jobs, run one over a folder of tables, or load a report table.

    python -m ledgerflow list
    python -m ledgerflow run top_client_share --tables /data/bank --out /data/out/top_clients
    python -m ledgerflow run debt_dynamics --tables /data/bank --show 20
    python -m ledgerflow load debt_report --date 26.12.2025 --tables /data/bank --root /data/reports
    python -m ledgerflow load top_clients --date 2025-12-31 --kpi ACT_OST --tables /data/bank --root /data/reports

``--out`` must not exist yet: results are written to a new folder, never over existing data.
A load replaces its report's rows below ``--root`` and appends an audit row there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerflow.plans import (
    catalog,
    debt_movement,
    debt_summaries,
    indexation_history,
    loads,
    orders,
    portfolio,
    portfolio_history,
    receivables,
    staff,
)
from ledgerflow.session import build_session
from ledgerflow.streaming import debt_feed, job_history, order_totals


def jobs() -> dict:
    """Every job entry point of the library, by query name."""
    out = {}
    for module in (portfolio, portfolio_history, receivables, debt_movement, debt_summaries, orders, staff, indexation_history,
                   catalog, loads, order_totals, job_history, debt_feed):
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                out[name[: -len("_job")]] = getattr(module, name)
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="new folder to write the result to, as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    load = sub.add_parser("load", help="load a report table for one date")
    load.add_argument("job", choices=["debt_report", "top_clients"])
    load.add_argument("--date", required=True, help="report date, as 2025-12-31 or 31.12.2025")
    load.add_argument("--kpi", default=portfolio.DEFAULT_KPI, help="KPI code of top_clients")
    load.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    load.add_argument("--root", required=True, help="folder of the report tables and their audit rows")
    for command in (run, load):
        command.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(jobs()))
        return 0
    # Called from a program that already runs Spark, reuse its session and leave it running.
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master, f"ledgerflow-{args.job}")
    if args.command == "load":
        print(loads.load_requested(spark, args.tables, args.root, args.job, args.date, args.kpi))
    else:
        result = jobs()[args.job](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show:
            result.show(args.show, truncate=False)
        if not args.out and not args.show:
            print(result.count())
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
