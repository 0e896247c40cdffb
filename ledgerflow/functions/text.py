"""Text building with NULL treated as empty, as report texts expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_text(*parts) -> Column:
    """Concatenate literals and columns; a NULL part contributes nothing (``concat`` would give NULL)."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("", *cols)


def iso_date_text(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def case_label(branches: list[tuple[Column, object]], default=None) -> Column:
    """Searched CASE: the first matching branch wins; no match gives ``default`` (NULL by default)."""
    expr = None
    for cond, value in branches:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))
