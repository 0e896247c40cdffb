"""Relational building blocks shared by the jobs.

All are thin, declarative DataFrame compositions so that Catalyst keeps filter pushdown, column
pruning and partial (map-side) aggregation.  Two helpers deal with scale explicitly:

* ``written`` stores a small intermediate as a table, so that Spark knows its size and chooses the
  join from it;
* ``materialize`` writes a frame to the shared checkpoint folder so that an expensive
  intermediate is computed once and lineage of iterative jobs stays short.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir, work_root

def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_counted(df: DataFrame, **counts: Column) -> tuple[DataFrame, dict[str, int]]:
    """``materialize``, with the number of ``rows`` and any further ``counts``, taken while the rows are written."""
    seen = Observation()
    df = materialize(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()]))
    # Where Spark finds that there are no rows at all, it observes nothing.
    return df, dict.fromkeys(["rows", *counts], 0) | seen.get


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new work folder and read it back.

    The written table has a known size, from which Spark decides between a broadcast and a shuffle
    join.  Unlike a cached frame it is never matched to a later query's plan.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def time_then_id_key(ts: str, id_col: str) -> Column:
    """One decimal that orders rows by timestamp ``ts``, then by bigint ``id_col``.

    Spark's hash aggregation keeps only fixed-width buffers, so ``min_by``/``max_by`` over a
    struct ordering falls back to sort-based aggregation.  This key (microseconds times 10^20 plus
    the id shifted to be non-negative) fits in decimal(38,0) for any timestamp before the year
    5000 and keeps the aggregate hash-based and map-side combinable.
    """
    return F.expr(
        f"CAST(unix_micros(`{ts}`) AS DECIMAL(38,0)) * CAST(100000000000000000000 AS DECIMAL(38,0))"
        f" + (CAST(`{id_col}` AS DECIMAL(38,0)) + CAST(9223372036854775808 AS DECIMAL(38,0)))")


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (exact match; NULL never matches)."""
    return df.where(F.col(col).isin(list(values)))


def valid_dimension_rows(df: DataFrame, end_col: str, valid_on) -> DataFrame:
    """Dimension rows not expired at ``valid_on``: ``end_col >= valid_on``; a NULL end never matches."""
    return df.where(F.col(end_col) >= F.lit(valid_on).cast("date"))


def dimension_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join to a dimension; every matching pair of rows yields a row."""
    return left.join(right, on=on, how=how)


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Sum of ``value`` by ``keys``, NULLs ignored, NULL when a group has no value."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias or f"sum_{value}"))


def pivot_sum(df: DataFrame, keys: Sequence[str], label: str, value: str,
              names: dict[str, str]) -> DataFrame:
    """One sum column per listed label (``names`` maps label -> column name) in one aggregate.

    Written as conditional sums rather than ``pivot`` so that the plan is a single partial plus
    final aggregation with no extra pass to find the labels.  Rows with other labels are filtered
    out before the shuffle.
    """
    labels = list(names)
    return (df.where(F.col(label).isin(labels))
            .groupBy(*keys)
            .agg(*[F.sum(F.when(F.col(label) == F.lit(lab), F.col(value))).alias(name)
                   for lab, name in names.items()]))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def partition_total(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Put each group's total of ``value`` on every row of the group."""
    return df.withColumn(alias, F.sum(value).over(Window.partitionBy(*keys)))


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  alias: str = "rank") -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``."""
    return df.withColumn(alias, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    alias: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered in ``alias``.

    ``row_number`` followed by a ``<= n`` filter lets Spark insert a partial group limit before the
    shuffle, so at most ``n`` rows per group and map task cross the network even for a hot group.
    """
    return rank_in_group(df, keys, order, alias).where(F.col(alias) <= n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def ordered_rows(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (),
                 position_col: str = "position") -> DataFrame:
    """Number rows by ``order`` (within ``keys``), so the order survives any later shuffle."""
    return df.withColumn(position_col,
                         F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def first_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row in ``order`` (a global top-1, planned as a per-partition top-k and a merge)."""
    return df.orderBy(*order).limit(1)


def correlated_sum(parent: DataFrame, child: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Each parent row with the sum of its child rows' ``value``; NULL when it has none."""
    sums = child.groupBy(key).agg(F.sum(value).alias(alias))
    return parent.join(sums, on=key, how="left")


def lookup_exactly_one(probes: DataFrame, table: DataFrame, keys: Sequence[str],
                       count_col: str = "matches", status_col: str = "status") -> DataFrame:
    """Each probe with the number of ``table`` rows sharing its keys and a found/missing/ambiguous status.

    The table is first reduced to one count per key (partial aggregation), so a key held by many
    rows never multiplies the probes.
    """
    counts = table.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    out = probes.join(counts, on=list(keys), how="left").withColumn(
        count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long"))
    return out.withColumn(
        status_col,
        F.when(F.col(count_col) == 1, "found").when(F.col(count_col) == 0, "missing")
        .otherwise("ambiguous"))


def affected_row_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row with the number of rows meeting each named condition."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def conform_rows(df: DataFrame, schema) -> DataFrame:
    """Copy rows unchanged into a target row type: select the schema's fields by name and cast."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def distributed_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                     alias: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order`` without sending a group to one task.

    A plain ranking window moves every row of a group into one task, so one hot group bounds the
    job.  Here the rows are range-partitioned on the group keys and the order (Spark samples the
    key distribution, so a hot group spreads over many partitions), numbered within each
    (partition, group) piece, and shifted by the number of the group's rows in earlier partitions.
    The offsets come from a table of one row per (partition, group).  The partitioned rows are
    checkpointed once, so numbering and offsets see the same partition assignment.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(k).asc() for k in keys] + list(order)
    # The range bounds come from a sample seeded per evaluation, so the partition assignment is
    # written once to the shared checkpoint folder and both uses below read that same assignment.
    ranged = materialize(df.repartitionByRange(parts, *sort_key)
                         .withColumn("__part", F.spark_partition_id()))
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part", *keys).orderBy(*order)))
    counts = local.groupBy("__part", *keys).agg(F.max("__local").alias("__rows"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", *keys,
                            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    out = local.join(written(offsets), on=["__part", *keys], how="inner")
    return out.withColumn(alias, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__part", "__local", "__offset")
