"""Row-level changes on immutable tables.

Parquet tables cannot be updated in place, so each change returns a new DataFrame: conditional
column assignment, keyed bulk updates, quarantine of rows that fail rules, change feeds applied by
sequence number, and detection of changes that really alter a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows meeting ``condition``; other rows are unchanged."""
    return df.withColumns({name: F.when(condition, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def update_by_key(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Bulk keyed update; returns ``(table, changed)``.

    ``updates`` holds the keys and the new values of some columns (one row per key).  A match flag
    decides, so an update may also assign NULL.  ``changed`` holds the keys, the old and the new
    values of the updated rows.
    """
    value_cols = [c for c in updates.columns if c not in keys]
    upd = updates.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in value_cols]).withColumn(
        "__matched", F.lit(True))
    joined = df.join(upd, on=list(keys), how="left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    table = joined.withColumns({c: F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c))
                                for c in value_cols}).select(*df.columns)
    changed = joined.where(matched).select(
        *keys, *[F.col(c).alias(f"old_{c}") for c in value_cols],
        *[F.col(f"__new_{c}").alias(f"new_{c}") for c in value_cols])
    return table, changed


def reject_rows(df: DataFrame, rules: Sequence[tuple[str, Column]],
                reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, rejected)``; ``rules`` are ``(reason, failing_condition)`` in order.

    A rejected row carries the reason of its first failing rule.  A condition that is NULL counts
    as not failing, so rules should state NULL handling explicitly.
    """
    reason = None
    for name, failing in rules:
        cond = F.coalesce(failing, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    tagged = df.withColumn(reason_col, reason if reason is not None else F.lit(None).cast("string"))
    valid = tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    rejected = tagged.where(F.col(reason_col).isNotNull())
    return valid, rejected


def latest_change_per_key(changes: DataFrame, keys: Sequence[str], seq_col: str = "seq") -> DataFrame:
    """The change with the highest ``seq_col`` per key, as one aggregate (``max_by`` of a struct).

    An aggregate, unlike a window, combines map-side, so a key with very many changes does not
    land whole in one task.
    """
    others = [c for c in changes.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(seq_col)).alias("__latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, "__latest.*")


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str], seq_col: str = "seq",
                  op_col: str = "op", delete_op: str = "D") -> DataFrame:
    """Apply a change feed: per key the highest-seq change wins; a delete removes the row, any other
    op sets the row to the change's image (inserting it when absent).  Untouched rows are kept.
    """
    value_cols = [c for c in df.columns if c not in keys]
    latest = latest_change_per_key(changes.select(*keys, seq_col, op_col, *value_cols), keys, seq_col)
    kept = df.join(latest.select(*keys), on=list(keys), how="left_anti")
    upserts = latest.where(F.col(op_col) != F.lit(delete_op)).select(*keys, *value_cols)
    return kept.unionByName(upserts)


def changed_column_rows(changes: DataFrame, keys: Sequence[str], col: str, order: Sequence[Column],
                        initial: DataFrame | None = None, prev_col: str | None = None) -> DataFrame:
    """Changes whose ``col`` differs (NULL-safely) from the value held just before them.

    Within each key the value held before a change is the previous change's value, or the key's
    row in ``initial`` for the first change.  Changes that repeat the held value alter nothing, so
    the held value before any change is simply the previous change's value.
    """
    prev_col = prev_col or f"prev_{col}"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = changes
    if initial is not None:
        out = out.join(initial.select(*keys, F.col(col).alias("__initial")), on=list(keys), how="left")
        held = F.when(F.row_number().over(w) == 1, F.col("__initial")).otherwise(F.lag(col).over(w))
    else:
        held = F.lag(col).over(w)
    out = out.withColumn(prev_col, held)
    if initial is not None:
        out = out.drop("__initial")
    return out.where(~F.col(col).eqNullSafe(F.col(prev_col)))
