"""Table descriptions from a database catalog export.

A description has three sections per table: a status line (section 1, 'General'), one line per
column with its type (section 2, 'Structure', kind COLUMN; VARCHAR2 columns show their length) and
one line per column of a plain index (section 3, 'Structure', kind INDEX; indexes that back a
constraint are left out).  Each line carries an explicit position within its table and section,
so the order survives any shuffle.

The whole catalog of an owner is described in one pass: three projections, a union and one
window per (table, section).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import format_text, iso_date_text
from ledgerflow.sources.tables import read_table

# The owner whose tables the reports describe by default.
DEFAULT_OWNER = "EMP_SH"

REPORT_COLUMNS = ["table_name", "section_no", "position", "section", "kind", "info"]


def _positioned(df: DataFrame, order) -> DataFrame:
    w = Window.partitionBy("table_name", "section_no").orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def catalog_report(cat_objects: DataFrame, cat_columns: DataFrame, cat_index_columns: DataFrame,
                   owner: str = DEFAULT_OWNER) -> DataFrame:
    """Status, columns and plain indexes of every table of ``owner``."""
    own = F.col("owner") == F.lit(owner)
    general = (cat_objects.where(own & (F.col("object_type") == "TABLE"))
               .select(F.col("object_name").alias("table_name"), "status", "last_ddl").distinct())
    general = _positioned(general.withColumn("section_no", F.lit(1)),
                          [F.col("last_ddl"), F.col("status")]).select(
        "table_name", "section_no", "position", F.lit("General").alias("section"),
        F.lit("TABLE").alias("kind"),
        format_text("Status: ", F.col("status"), ". Last DDL: ", iso_date_text(F.col("last_ddl")))
        .alias("info"))
    length = F.when(F.col("data_type") == "VARCHAR2",
                    format_text("(", F.col("data_length").cast("string"), ")"))
    columns = _positioned(cat_columns.where(own).withColumn("section_no", F.lit(2)),
                          [F.col("column_id"), F.col("column_name")]).select(
        "table_name", "section_no", "position", F.lit("Structure").alias("section"),
        F.lit("COLUMN").alias("kind"),
        format_text(F.col("column_name"), " ", F.col("data_type"), length).alias("info"))
    indexes = (cat_index_columns.where(own & (F.col("constraint_index") == "NO"))
               .select("table_name", "index_name", "column_name").distinct()
               .withColumn("section_no", F.lit(3)))
    indexes = _positioned(indexes, [F.col("index_name"), F.col("column_name")]).select(
        "table_name", "section_no", "position", F.lit("Structure").alias("section"),
        F.lit("INDEX").alias("kind"),
        format_text('column "', F.col("column_name"), '" has index "', F.col("index_name"), '"')
        .alias("info"))
    return general.unionByName(columns).unionByName(indexes).select(
        "table_name", F.col("section_no").cast("int"), "position", "section", "kind", "info")


def table_description(cat_objects: DataFrame, cat_columns: DataFrame, cat_index_columns: DataFrame,
                      name: str, owner: str = DEFAULT_OWNER) -> DataFrame:
    """The report of one table; the requested name is upper-cased, then matched exactly.

    The name filter is applied to each source before the report is built, so only that table's
    catalog rows are read past the scan.
    """
    wanted = F.upper(F.lit(name))
    rep = catalog_report(cat_objects.where(F.col("object_name") == wanted),
                         cat_columns.where(F.col("table_name") == wanted),
                         cat_index_columns.where(F.col("table_name") == wanted), owner)
    return rep.select("section_no", "position", "section", "kind", "info")


def catalog_unindexed_tables(cat_objects: DataFrame, cat_index_columns: DataFrame) -> DataFrame:
    """Tables with no plain index; ``has_constraint_index`` tells whether a constraint index exists."""
    tables = (cat_objects.where(F.col("object_type") == "TABLE")
              .select("owner", F.col("object_name").alias("table_name")).distinct())
    flags = cat_index_columns.groupBy("owner", "table_name").agg(
        F.max(F.col("constraint_index") == "NO").alias("plain"),
        F.max(F.col("constraint_index") == "YES").alias("constraint"))
    out = tables.join(flags, on=["owner", "table_name"], how="left")
    return out.where(~F.coalesce(F.col("plain"), F.lit(False))).select(
        "owner", "table_name",
        F.coalesce(F.col("constraint"), F.lit(False)).alias("has_constraint_index"))


# ---------------------------------------------------------------- job entry points


def _catalog(spark: SparkSession, tables_dir: str):
    return tuple(read_table(spark, tables_dir, t)
                 for t in ("cat_objects", "cat_columns", "cat_index_columns"))


def catalog_report_job(spark, tables_dir):
    return catalog_report(*_catalog(spark, tables_dir))


def table_description_job(spark, tables_dir):
    """Describe the owner's first table (by name), requested in lower case."""
    objects, columns, index_columns = _catalog(spark, tables_dir)
    first = (objects.where((F.col("owner") == DEFAULT_OWNER) & (F.col("object_type") == "TABLE"))
             .agg(F.min("object_name")).first()[0])
    return table_description(objects, columns, index_columns, (first or "").lower())


def catalog_unindexed_tables_job(spark, tables_dir):
    objects, _, index_columns = _catalog(spark, tables_dir)
    return catalog_unindexed_tables(objects, index_columns)
