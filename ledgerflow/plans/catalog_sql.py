"""Reference SQL (DuckDB dialect) for the catalog queries, used by the test-suite as an oracle."""

_REPORT = """
report AS (
    SELECT table_name, 1 AS section_no,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY last_ddl, status) AS INTEGER) AS position,
           'General' AS section, 'TABLE' AS kind,
           'Status: ' || status || '. Last DDL: ' || strftime(last_ddl, '%Y-%m-%d') AS info
    FROM (SELECT DISTINCT object_name AS table_name, status, last_ddl FROM cat_objects
          WHERE owner = '{owner}' AND object_type = 'TABLE' {object_filter})
    UNION ALL
    SELECT table_name, 2,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY column_id, column_name) AS INTEGER),
           'Structure', 'COLUMN',
           column_name || ' ' || data_type || CASE WHEN data_type = 'VARCHAR2' THEN '(' || data_length || ')' ELSE '' END
    FROM cat_columns WHERE owner = '{owner}' {table_filter}
    UNION ALL
    SELECT table_name, 3,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY index_name, column_name) AS INTEGER),
           'Structure', 'INDEX', 'column "' || column_name || '" has index "' || index_name || '"'
    FROM (SELECT DISTINCT table_name, index_name, column_name FROM cat_index_columns
          WHERE owner = '{owner}' AND constraint_index = 'NO' {table_filter})
)"""

CATALOG_REPORT_SQL = "WITH " + _REPORT.format(owner="EMP_SH", object_filter="", table_filter="") + """
SELECT table_name, section_no, position, section, kind, info FROM report
"""

TABLE_DESCRIPTION_SQL = """
WITH wanted AS (
    SELECT upper(lower(min(object_name))) AS name FROM cat_objects WHERE owner = 'EMP_SH' AND object_type = 'TABLE'
), """ + _REPORT.format(owner="EMP_SH", object_filter="AND object_name = (SELECT name FROM wanted)",
                        table_filter="AND table_name = (SELECT name FROM wanted)") + """
SELECT section_no, position, section, kind, info FROM report
"""

CATALOG_UNINDEXED_TABLES_SQL = """
SELECT DISTINCT o.owner, o.object_name AS table_name,
       EXISTS (SELECT 1 FROM cat_index_columns i WHERE i.owner = o.owner AND i.table_name = o.object_name
               AND i.constraint_index = 'YES') AS has_constraint_index
FROM cat_objects o
WHERE o.object_type = 'TABLE' AND NOT EXISTS (
    SELECT 1 FROM cat_index_columns i WHERE i.owner = o.owner AND i.table_name = o.object_name
      AND i.constraint_index = 'NO')
"""
