"""Reading tables and writing results: scans, appends, partition replacement and publishing."""

from ledgerflow.sources.tables import read_table, read_tables, table_scan
from ledgerflow.sources.sinks import (
    append_rows,
    full_refresh,
    has_published,
    is_committed,
    publish_tables,
    read_published,
    replace_partitions,
    replace_report_date,
)

__all__ = [
    "read_table", "read_tables", "table_scan", "append_rows", "full_refresh", "publish_tables",
    "read_published", "replace_partitions", "replace_report_date", "has_published", "is_committed",
]
