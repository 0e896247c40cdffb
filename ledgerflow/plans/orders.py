"""Orders: priced order lines, a change feed on lines, and order totals kept in step with it.

A line's amount is ``price * qty * (1 - discount_pct / 100)`` with its order's discount, exact at
eight decimal places.  An order's amount is the sum of its lines' amounts.

The change feed carries inserts (I), updates (U) and deletes (D) of lines with a sequence number.
A change is rejected, with the first failing rule as reason, when

* ``bad_op``: its op is NULL or not exactly I, U or D;
* ``unknown_order``: it inserts or updates a line into an order with no header;
* ``unknown_line``: it updates or deletes a line that neither exists nor was inserted by an
  accepted change with a lower sequence number.

Per line the accepted change with the highest sequence number decides the final state.  Only the
orders a batch touches (the orders changes carry and the orders the changed lines had) are
recomputed; all other stored amounts are kept.

Every step is a join or an aggregate keyed by line or order id.  "Latest change per line" is a
``max_by`` aggregate, which combines map-side, rather than a window.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import discount_factor, gross_amount, line_amount
from ledgerflow.operators.changes import latest_change_per_key
from ledgerflow.operators.relational import materialize, written
from ledgerflow.schemas import LINE_AMOUNT
from ledgerflow.sources.tables import read_table

# The operations a line change may carry: insert, update, delete.
CHANGE_OPS = ("I", "U", "D")
LINE_COLUMNS = ["line_id", "order_id", "price", "qty"]


def _first_day() -> Column:
    """A day before any change: the first day of lines that existed before the change feed."""
    return F.make_date(F.lit(1), F.lit(1), F.lit(1))


def _discounts(order_headers: DataFrame) -> DataFrame:
    return order_headers.select("order_id", "discount_pct")


def price_lines(lines: DataFrame, order_headers: DataFrame, how: str = "inner") -> DataFrame:
    """Lines with their order's discount and line_amount; ``how='left'`` keeps lines without header."""
    return lines.join(_discounts(order_headers), on="order_id", how=how).withColumn(
        "line_amount", line_amount(F.col("price"), F.col("qty"), F.col("discount_pct")))


def order_line_pricing(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Every line whose order has a header, priced with that order's discount."""
    return price_lines(order_lines, order_headers).select(
        "line_id", "order_id", "price", "qty", "discount_pct", "line_amount")


def order_line_orphans(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines whose order has no header; they cannot be priced."""
    return order_lines.join(order_headers.select("order_id"), on="order_id", how="left_anti").select(
        "line_id", "order_id", "price", "qty", F.lit("no_header").alias("reason"))


def order_values(lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per order with a header and lines: ``lines``, ``gross`` and ``net``, its value after discount.

    The discount is the same for a whole order, so lines are summed before the join: each task passes
    on one row per order, however many lines the order has.
    """
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        # 30 digits leave room for the factor's, so that the product keeps all eight decimal places.
        F.sum(gross_amount(F.col("price"), F.col("qty"))).cast("decimal(30,4)").alias("gross"))
    return sums.join(_discounts(order_headers), on="order_id").withColumn(
        "net", (F.col("gross") * discount_factor(F.col("discount_pct"))).cast(LINE_AMOUNT))


def order_amounts(lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Sum of line amounts per order that has lines."""
    return order_values(lines, order_headers).select("order_id", F.col("net").alias("amount"))


def order_amounts_recomputed(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order's amount recomputed from its current lines; NULL without priced lines."""
    sums = order_amounts(order_lines, order_headers)
    return order_headers.select("order_id").join(sums, on="order_id", how="left").select(
        "order_id", F.col("amount").cast(LINE_AMOUNT))


def order_totals_reconciliation(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose stored amount differs, NULL-safely, from the recomputed one."""
    recomputed = order_amounts(order_lines, order_headers).withColumnRenamed("amount", "recomputed_amount")
    both = order_headers.select("order_id", F.col("amount").alias("stored_amount")).join(
        recomputed, on="order_id", how="left")
    return both.where(~F.col("stored_amount").eqNullSafe(F.col("recomputed_amount"))).select(
        "order_id", F.col("stored_amount").cast(LINE_AMOUNT),
        F.col("recomputed_amount").cast(LINE_AMOUNT))


def discount_impact_by_order(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order with lines: line count, gross value, value after discount and the discount given."""
    agg = order_values(order_lines, order_headers)
    # Narrow both sides before subtracting: (38,4) - (38,8) would be cut to 6 decimal places.
    exact = F.col("gross").cast("decimal(30,8)") - F.col("net").cast("decimal(30,8)")
    return agg.select("order_id", F.col("lines").cast("long"), F.col("gross").cast("decimal(38,4)"), "net",
                      exact.cast(LINE_AMOUNT).alias("discount"))


# ---------------------------------------------------------------- change feed


def unique_changes(line_changes: DataFrame) -> DataFrame:
    """One row per sequence number: re-delivered copies share it and are identical."""
    return line_changes.dropDuplicates(["seq"])


def classify_changes(line_changes: DataFrame, order_lines: DataFrame,
                     order_headers: DataFrame) -> DataFrame:
    """Every distinct change with ``reason``: NULL when accepted, else the first failing rule.

    The distinct changes are written once, so that the feed is read once and its size is known: with a
    small batch of changes Spark needn't shuffle the order lines.  When each line is first known comes
    from an aggregate, so a line with very many changes spreads over tasks.
    """
    op = F.col("op")
    known_orders = order_headers.select("order_id").distinct().withColumn("__order_known", F.lit(True))
    ch = written(unique_changes(line_changes).join(known_orders, on="order_id", how="left"))
    stored = order_lines.join(ch.select("line_id").distinct(), on="line_id", how="left_semi").select(
        "line_id", F.lit(-1 << 63).cast("long").alias("__known_from"))
    inserted = ch.where((op == "I") & F.col("__order_known")).select("line_id", F.col("seq").alias("__known_from"))
    known_lines = stored.unionByName(inserted).groupBy("line_id").agg(F.min("__known_from").alias("__known_from"))
    ch = ch.join(known_lines, on="line_id", how="left")
    bad_op = op.isNull() | ~op.isin(list(CHANGE_OPS))
    unknown_order = op.isin("I", "U") & F.col("__order_known").isNull()
    unknown_line = op.isin("U", "D") & (F.col("__known_from").isNull() | (F.col("__known_from") >= F.col("seq")))
    reason = F.when(bad_op, "bad_op").when(unknown_order, "unknown_order").when(unknown_line, "unknown_line")
    return ch.withColumn("reason", reason).select(
        "seq", "op", "line_id", "order_id", "price", "qty", "changed_at", "reason")


def accepted_changes(line_changes, order_lines, order_headers) -> DataFrame:
    return classify_changes(line_changes, order_lines, order_headers).where(
        F.col("reason").isNull()).drop("reason")


def line_changes_rejects(line_changes, order_lines, order_headers) -> DataFrame:
    """Changes that cannot be applied, once per sequence number, with the reason."""
    return classify_changes(line_changes, order_lines, order_headers).where(
        F.col("reason").isNotNull()).select("seq", "op", "line_id", "order_id", "reason")


def line_changes_compacted(line_changes, order_lines, order_headers) -> DataFrame:
    """Per line, the accepted change with the highest sequence number."""
    return latest_line_changes(accepted_changes(line_changes, order_lines, order_headers))


def latest_line_changes(accepted: DataFrame) -> DataFrame:
    columns = ["line_id", "seq", "op", "order_id", "price", "qty"]
    return latest_change_per_key(accepted.select(*columns), ["line_id"]).select(*columns)


def apply_line_changes(order_lines: DataFrame, compacted: DataFrame) -> DataFrame:
    """Order lines after applying each line's deciding change (D removes, I/U upsert)."""
    kept = order_lines.join(compacted.select("line_id"), on="line_id", how="left_anti")
    upserts = compacted.where(F.col("op") != "D").select(*LINE_COLUMNS)
    return kept.select(*LINE_COLUMNS).unionByName(upserts)


def with_effects(compacted: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each line's deciding change with its ``effect`` on the table: inserted, updated, deleted or, for none, null."""
    changed = order_lines.join(compacted.select("line_id"), on="line_id", how="left_semi")
    old = changed.select("line_id", F.struct(*LINE_COLUMNS[1:]).alias("old"))
    removed, new = F.col("op") == "D", F.struct(*LINE_COLUMNS[1:])
    effect = (F.when(F.col("old").isNull(), F.when(~removed, "inserted")).when(removed, "deleted")
              .when(~F.col("old").eqNullSafe(new), "updated"))
    return compacted.join(old, on="line_id", how="left").withColumn("effect", effect).drop("old")


def effect_counts() -> dict[str, Column]:
    """Counts over ``with_effects``, named as in the audit table."""
    return {f"rows_{effect}": F.count_if(F.col("effect") == effect) for effect in ("inserted", "updated", "deleted")}


def order_lines_current(order_lines, order_headers, line_changes) -> DataFrame:
    """The order lines table after the change batch, each line priced (NULL without header)."""
    return priced_lines_after(order_lines, order_headers, line_changes_compacted(line_changes, order_lines, order_headers))


def priced_lines_after(order_lines: DataFrame, order_headers: DataFrame, compacted: DataFrame) -> DataFrame:
    return price_lines(apply_line_changes(order_lines, compacted), order_headers, how="left").select(
        *LINE_COLUMNS, "line_amount")


def touched_order_ids(accepted: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders carried by accepted changes plus the current orders of the lines they name."""
    carried = accepted.select("order_id")
    left_behind = order_lines.join(accepted.select("line_id").distinct(), on="line_id",
                                   how="left_semi").select("order_id")
    return carried.unionByName(left_behind).distinct()


def touched_orders(line_changes, order_lines, order_headers) -> DataFrame:
    """Distinct touched orders that have a header."""
    acc = accepted_changes(line_changes, order_lines, order_headers)
    return touched_order_ids(acc, order_lines).join(
        order_headers.select("order_id"), on="order_id", how="left_semi")


def refreshed_headers(order_headers: DataFrame, order_lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Order headers after accepted changes, with ``touched`` where the amount was computed anew."""
    new_lines = apply_line_changes(order_lines, latest_line_changes(accepted))
    touched = touched_order_ids(accepted, order_lines).withColumn("touched", F.lit(True))
    sums = order_amounts(new_lines.join(touched.select("order_id"), on="order_id", how="left_semi"),
                         order_headers).withColumnRenamed("amount", "__new_amount")
    out = order_headers.join(touched, on="order_id", how="left").join(sums, on="order_id", how="left")
    return out.select(
        "order_id", "order_date", "discount_pct",
        F.when(F.col("touched"), F.col("__new_amount")).otherwise(F.col("amount")).cast(LINE_AMOUNT).alias("amount"),
        F.col("touched").isNotNull().alias("touched"))


def order_totals_refresh(order_headers, order_lines, line_changes) -> DataFrame:
    """Order headers after a change batch: touched orders get recomputed amounts, others keep theirs.

    The accepted changes feed three branches (the line state and both kinds of touched order), so
    they are checkpointed once.
    """
    accepted = materialize(accepted_changes(line_changes, order_lines, order_headers))
    return refreshed_headers(order_headers, order_lines, accepted).drop("touched")


def _utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def order_amount_history(order_headers, order_lines, line_changes) -> DataFrame:
    """Day-by-day amounts of the orders each day's accepted changes touch.

    Each line's state after a change day is its highest-seq accepted change up to that day (a
    running ``max`` of ``(seq, ...)`` per line), which gives dated line versions.  Amounts are then
    a sweep, linear in the versions: a version adds its line amount on its first day and removes it
    on the day it ends, and each touched (day, order) pair reads the order's running sum on that
    day.  A running count of non-NULL amounts tells an empty sum (NULL) from a zero one.
    """
    acc = materialize(accepted_changes(line_changes, order_lines, order_headers).withColumn(
        "change_day", _utc_day(F.col("changed_at"))))
    per_line_day = acc.groupBy("line_id", "change_day").agg(
        F.max(F.struct("seq", "op", "order_id", "price", "qty")).alias("best"))
    w_run = (Window.partitionBy("line_id").orderBy("change_day")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w = Window.partitionBy("line_id").orderBy("change_day")
    states = per_line_day.select(
        "line_id", "change_day", F.max("best").over(w_run).alias("state"),
        F.lead("change_day").over(w).alias("valid_to")).select(
        "line_id", F.col("change_day").alias("valid_from"), "valid_to",
        F.col("state.op").alias("op"), F.col("state.order_id").alias("order_id"),
        F.col("state.price").alias("price"), F.col("state.qty").alias("qty"))
    first_change = states.groupBy("line_id").agg(F.min("valid_from").alias("valid_to"))
    originals = order_lines.join(first_change, on="line_id", how="left").select(
        "line_id", F.lit(None).cast("date").alias("valid_from"), "valid_to", F.lit("O").alias("op"),
        "order_id", "price", "qty")
    versions = originals.unionByName(states).where(F.col("op") != "D")

    # Touched orders per day: carried orders, and each named line's order just before that day.
    carried = acc.select("change_day", "order_id")
    named = acc.select("line_id", "change_day").distinct()
    prev = named.join(versions, on="line_id").where(
        (F.col("valid_from").isNull() | (F.col("valid_from") < F.col("change_day")))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("change_day")))
    ).select("change_day", "order_id")
    touched = materialize(carried.unionByName(prev).distinct()
                          .join(order_headers.select("order_id"), on="order_id", how="left_semi"))

    priced = (versions.join(touched.select("order_id").distinct(), on="order_id", how="left_semi")
              .join(_discounts(order_headers), on="order_id")
              .withColumn("amount", line_amount(F.col("price"), F.col("qty"), F.col("discount_pct")))
              .withColumn("known", F.when(F.col("amount").isNotNull(), 1).otherwise(0)))
    starts = priced.select("order_id", F.coalesce(F.col("valid_from"), _first_day()).alias("day"),
                           "amount", "known", F.lit(0).alias("marker"))
    ends = priced.where(F.col("valid_to").isNotNull()).select(
        "order_id", F.col("valid_to").alias("day"), (-F.col("amount")).alias("amount"),
        (-F.col("known")).alias("known"), F.lit(0).alias("marker"))
    markers = touched.select("order_id", F.col("change_day").alias("day"),
                             F.lit(None).cast(LINE_AMOUNT).alias("amount"), F.lit(0).alias("known"),
                             F.lit(1).alias("marker"))
    sweep = (Window.partitionBy("order_id").orderBy("day", "marker")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = starts.unionByName(ends).unionByName(markers).select(
        "order_id", "day", "marker", F.sum("amount").over(sweep).alias("running"),
        F.sum("known").over(sweep).alias("known_lines"))
    return swept.where(F.col("marker") == 1).select(
        F.col("day").alias("change_day"), "order_id",
        F.when(F.col("known_lines") > 0, F.col("running")).cast(LINE_AMOUNT).alias("amount"))


def order_change_activity(order_headers, order_lines, line_changes) -> DataFrame:
    """Per UTC change day and order with a header: accepted inserts, updates and deletes carrying it.

    A monitoring view of the change feed: which orders are being edited, and how, day by day.
    Counted with conditional counts in one aggregate over the accepted changes.
    """
    acc = materialize(accepted_changes(line_changes, order_lines, order_headers).withColumn(
        "change_day", _utc_day(F.col("changed_at"))))
    acc = acc.join(order_headers.select("order_id"), on="order_id", how="left_semi")
    return acc.groupBy("change_day", "order_id").agg(
        F.count_if(F.col("op") == "I").alias("inserts"),
        F.count_if(F.col("op") == "U").alias("updates"),
        F.count_if(F.col("op") == "D").alias("deletes"))


def order_line_moves(order_headers, order_lines, line_changes) -> DataFrame:
    """Accepted changes that put a live line on another order, with the order it left.

    A line's order just before a change is the order its previous accepted change left it on (none
    after a delete), or for its first change its order_lines row (none when the line is new).  A
    move is an accepted insert or update whose order differs from that held order; both orders'
    amounts change with it.  One window over each line's accepted changes, partitioned by line_id
    as the change classification already is, so no further shuffle of the feed is needed.
    """
    acc = accepted_changes(line_changes, order_lines, order_headers)
    w = Window.partitionBy("line_id").orderBy("seq")
    before = F.lag(F.struct("op", "order_id")).over(w)
    held = (F.when(F.row_number().over(w) == 1, F.col("__initial_order"))
            .when(before["op"] == "D", F.lit(None))
            .otherwise(before["order_id"]))
    initial = order_lines.select("line_id", F.col("order_id").alias("__initial_order"))
    steps = acc.join(initial, on="line_id", how="left").select(
        _utc_day(F.col("changed_at")).alias("change_day"), "seq", "line_id", "op",
        held.alias("from_order_id"), F.col("order_id").alias("to_order_id"))
    return steps.where(F.col("op").isin("I", "U") & (F.col("from_order_id") != F.col("to_order_id")))


def change_counts(before: DataFrame, after: DataFrame, key: str = "line_id",
                  compare: tuple[str, ...] = ("order_id", "price", "qty")) -> DataFrame:
    """One row: rows inserted, updated (any compared column differs NULL-safely) and deleted."""
    b = before.select(key, *[F.col(c).alias(f"b_{c}") for c in compare]).withColumn("__b", F.lit(True))
    a = after.select(key, *[F.col(c).alias(f"a_{c}") for c in compare]).withColumn("__a", F.lit(True))
    both = b.join(a, on=key, how="full_outer")
    differs = None
    for c in compare:
        d = ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        differs = d if differs is None else differs | d
    return both.agg(
        F.count_if(F.col("__b").isNull()).cast("long").alias("rows_inserted"),
        F.count_if(F.col("__b").isNotNull() & F.col("__a").isNotNull() & differs).cast("long")
        .alias("rows_updated"),
        F.count_if(F.col("__a").isNull()).cast("long").alias("rows_deleted"))


def change_audit(order_lines, order_headers, line_changes, run_id: str | None = None,
                 run_user: str | None = None, run_date=None, message: str = "order lines load") -> DataFrame:
    """The audit row of an order lines load: who, when, and rows inserted, updated and deleted.

    Only the lines that the feed names can differ, so the rest of the table isn't compared.
    """
    spark = order_lines.sparkSession
    compacted = line_changes_compacted(line_changes, order_lines, order_headers)
    counts = with_effects(compacted, order_lines).agg(*[count.alias(name) for name, count in effect_counts().items()])
    return counts.select(
        F.lit(run_id or uuid.uuid4().hex).alias("run_id"), F.lit("order_lines").alias("table_name"),
        F.lit(run_user or spark.sparkContext.sparkUser()).alias("run_user"),
        (F.lit(run_date).cast("date") if run_date is not None else F.current_date()).alias("run_date"),
        F.lit(None).cast("string").alias("error_code"), F.lit(None).cast("string").alias("error_text"),
        F.lit(message).alias("message"), "rows_inserted", "rows_updated", "rows_deleted")


# ---------------------------------------------------------------- job entry points


def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "order_headers"), read_table(spark, tables_dir, "order_lines"),
            read_table(spark, tables_dir, "line_changes"))


def order_line_pricing_job(spark, tables_dir):
    h, l_, _ = _tables(spark, tables_dir)
    return order_line_pricing(l_, h)


def order_line_orphans_job(spark, tables_dir):
    h, l_, _ = _tables(spark, tables_dir)
    return order_line_orphans(l_, h)


def order_amounts_recomputed_job(spark, tables_dir):
    h, l_, _ = _tables(spark, tables_dir)
    return order_amounts_recomputed(h, l_)


def order_totals_reconciliation_job(spark, tables_dir):
    h, l_, _ = _tables(spark, tables_dir)
    return order_totals_reconciliation(h, l_)


def discount_impact_by_order_job(spark, tables_dir):
    h, l_, _ = _tables(spark, tables_dir)
    return discount_impact_by_order(h, l_)


def line_changes_rejects_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return line_changes_rejects(c, l_, h)


def line_changes_compacted_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return line_changes_compacted(c, l_, h)


def order_lines_current_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return order_lines_current(l_, h, c)


def touched_orders_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return touched_orders(c, l_, h)


def order_totals_refresh_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return order_totals_refresh(h, l_, c)


def order_amount_history_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return order_amount_history(h, l_, c)


def change_audit_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return change_audit(l_, h, c)


def order_change_activity_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return order_change_activity(h, l_, c)


def order_line_moves_job(spark, tables_dir):
    h, l_, c = _tables(spark, tables_dir)
    return order_line_moves(h, l_, c)
