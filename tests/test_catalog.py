"""Catalog queries against their reference SQL and a hand-worked description."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import assert_same_rows, tables_dir
from ledgerflow.plans import catalog as cg
from ledgerflow.plans import catalog_sql as sql

ORACLE_CASES = [
    (cg.catalog_report_job, sql.CATALOG_REPORT_SQL),
    (cg.table_description_job, sql.TABLE_DESCRIPTION_SQL),
    (cg.catalog_unindexed_tables_job, sql.CATALOG_UNINDEXED_TABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, job, query, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), query, folder)


def _catalog(spark):
    # A catalog export made up for the test.
    objects = spark.createDataFrame(
        [("EMP_SH", "T", "TABLE", "VALID", dt.date(2024, 1, 15)),
         ("EMP_SH", "Mixed", "TABLE", "VALID", dt.date(2024, 1, 15))],
        "owner string, object_name string, object_type string, status string, last_ddl date")
    columns = spark.createDataFrame(
        [("EMP_SH", "T", "NM", "VARCHAR2", 20, 2), ("EMP_SH", "T", "ID", "NUMBER", 22, 1)],
        "owner string, table_name string, column_name string, data_type string, data_length int, column_id int")
    index_columns = spark.createDataFrame(
        [("EMP_SH", "T", "PK_T", "ID", 1, "YES"), ("EMP_SH", "T", "IX_NM", "NM", 1, "NO")],
        "owner string, table_name string, index_name string, column_name string, column_position int, "
        "constraint_index string")
    return objects, columns, index_columns


def test_hand_worked_description(spark):
    got = [tuple(r) for r in cg.table_description(*_catalog(spark), name="t")
           .orderBy("section_no", "position").collect()]
    assert got == [(1, 1, "General", "TABLE", "Status: VALID. Last DDL: 2024-01-15"),
                   (2, 1, "Structure", "COLUMN", "ID NUMBER"),
                   (2, 2, "Structure", "COLUMN", "NM VARCHAR2(20)"),
                   (3, 1, "Structure", "INDEX", 'column "NM" has index "IX_NM"')]


def test_mixed_case_names_never_match(spark):
    assert cg.table_description(*_catalog(spark), name="Mixed").count() == 0
    assert cg.table_description(*_catalog(spark), name="nothing").count() == 0
