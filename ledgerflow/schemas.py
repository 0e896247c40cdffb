"""Declared schemas of every table the jobs read and write.

Money is ``decimal(18,2)``; sums of money are ``decimal(28,2)``; priced order lines and order
amounts are ``decimal(38,8)`` so that price x quantity x discount factor stays exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MONEY_TOTAL = T.DecimalType(38, 2)
LINE_AMOUNT = T.DecimalType(38, 8)
QTY = T.DecimalType(9, 2)
PERCENT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "debt_balances": _schema(
        ("balance_id", T.LongType()), ("debtor", T.StringType()), ("invoice_no", T.StringType()),
        ("balance_date", T.DateType()), ("period_type", T.StringType()), ("debt", MONEY),
        ("loaded_at", T.TimestampType())),
    "client_kpi": _schema(
        ("client_id", T.LongType()), ("branch_id", T.IntegerType()), ("report_date", T.DateType()),
        ("kpi", T.StringType()), ("amount", MONEY)),
    "branches": _schema(
        ("branch_id", T.IntegerType()), ("branch_name", T.StringType()), ("date_end", T.DateType())),
    "client_names": _schema(("client_id", T.LongType()), ("client_name", T.StringType())),
    "employees": _schema(
        ("emp_id", T.LongType()), ("name", T.StringType()), ("job", T.StringType()),
        ("manager_id", T.LongType()), ("hire_date", T.DateType()), ("salary", MONEY),
        ("commission", MONEY), ("dept_id", T.IntegerType()), ("date_start", T.DateType()),
        ("date_end", T.DateType())),
    "job_changes": _schema(
        ("seq", T.LongType()), ("emp_id", T.LongType()), ("new_job", T.StringType()),
        ("change_date", T.DateType()), ("recorded_at", T.TimestampType())),
    "order_headers": _schema(
        ("order_id", T.LongType()), ("order_date", T.DateType()), ("discount_pct", PERCENT),
        ("amount", LINE_AMOUNT)),
    "order_lines": _schema(
        ("line_id", T.LongType()), ("order_id", T.LongType()), ("price", MONEY), ("qty", QTY)),
    "line_changes": _schema(
        ("seq", T.LongType()), ("op", T.StringType()), ("line_id", T.LongType()),
        ("order_id", T.LongType()), ("price", MONEY), ("qty", QTY),
        ("changed_at", T.TimestampType())),
    "cat_objects": _schema(
        ("owner", T.StringType()), ("object_name", T.StringType()), ("object_type", T.StringType()),
        ("status", T.StringType()), ("last_ddl", T.DateType())),
    "cat_columns": _schema(
        ("owner", T.StringType()), ("table_name", T.StringType()), ("column_name", T.StringType()),
        ("data_type", T.StringType()), ("data_length", T.IntegerType()),
        ("column_id", T.IntegerType())),
    "cat_index_columns": _schema(
        ("owner", T.StringType()), ("table_name", T.StringType()), ("index_name", T.StringType()),
        ("column_name", T.StringType()), ("column_position", T.IntegerType()),
        ("constraint_index", T.StringType())),
}

# Output tables written by the jobs.
AUDIT_SCHEMA = _schema(
    ("run_id", T.StringType()), ("table_name", T.StringType()), ("run_user", T.StringType()),
    ("run_date", T.DateType()), ("error_code", T.StringType()), ("error_text", T.StringType()),
    ("message", T.StringType()), ("rows_inserted", T.LongType()), ("rows_updated", T.LongType()),
    ("rows_deleted", T.LongType()))

DEBT_REPORT_SCHEMA = _schema(
    ("debtor", T.StringType()), ("report_date", T.DateType()), ("slice_date", T.DateType()),
    ("period_type", T.StringType()), ("debt_now", MONEY_SUM), ("debt_then", MONEY_SUM),
    ("debt_change", MONEY_SUM))

TOP_CLIENTS_SCHEMA = _schema(
    ("report_date", T.DateType()), ("client_id", T.LongType()), ("client_name", T.StringType()),
    ("branch_id", T.IntegerType()), ("branch_name", T.StringType()), ("kpi", T.StringType()),
    ("amount", MONEY), ("share_pct", MONEY), ("rank", T.IntegerType()))

SALARY_REPORT_SCHEMA = _schema(
    ("emp_id", T.LongType()), ("name", T.StringType()), ("old_salary", MONEY),
    ("new_salary", MONEY))
