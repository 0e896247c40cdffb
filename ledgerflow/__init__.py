"""ledgerflow: back-office reporting and table maintenance jobs on Apache Spark.

The package rebuilds a bank's back-office data jobs as Spark DataFrame plans:

* receivables dynamics against week, month, quarter and year slices (``plans.receivables``);
* top clients by share of a branch portfolio (``plans.portfolio``);
* salary indexation, job history and the management graph (``plans.staff``);
* priced order lines and incrementally maintained order totals (``plans.orders``);
* table descriptions from a catalog export (``plans.catalog``);
* load audit rows (``plans.audit``);
* Structured Streaming forms of the change-driven jobs (``streaming``).

Every query is a function from DataFrames to a DataFrame; reading and writing live in
``sources``.  Each query also has a job entry point taking ``(spark, tables_dir)`` that reads the
tables by name from a folder of Parquet files and runs the query with its default parameters.
"""

__all__ = ["session", "schemas"]
