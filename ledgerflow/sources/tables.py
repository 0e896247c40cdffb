"""Table scans with declared schemas.

Tables are Parquet files or folders named ``<table>.parquet`` under one folder.  Reading with the
declared schema skips inference and guarantees the types the queries are written for; Catalyst
still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import INPUT_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read one Parquet table; with a known table ``name`` its declared schema is enforced."""
    reader = spark.read
    if name is not None:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return table_scan(spark, table_path(tables_dir, name), name)


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]
