"""Keep order lines and order amounts current as line changes stream in.

Keyed streaming state holds all changes seen for an order line.  The line as the original table has it is
joined to them, so lines without changes never enter the state, however large the table is.  A micro-batch
judges only the lines it names, however long the log has become: a change that arrives late may make a
later one acceptable, and the highest accepted sequence number wins whatever the arrival order.  Copies
of a sequence number have no effect.

The first run stores the original lines under ``target``, and later runs go on from these.  The other tables
there are bucketed: ``order_lines`` (the current lines) and ``order_headers`` (amounts
kept current) by a hash of order_id, ``line_changes_rejects`` (the quarantine) by a hash of line_id.  The
first micro-batch writes every bucket; later ones read and rewrite only the buckets they touch.  A
micro-batch recomputes the amounts of the orders that its lines touch (every order their accepted changes
carry, and their original orders) and publishes lines, headers and quarantine together under its id,
after writing its audit row.

Because each line is rebuilt from its original and its whole accepted history, the drained result does
not depend on how the feed was cut into micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.plans import orders
from ledgerflow.plans.audit import audit_frame
from ledgerflow.schemas import INPUT_SCHEMAS, LINE_AMOUNT
from ledgerflow.session import new_work_dir
from ledgerflow.sources.sinks import (
    BUCKET_COL,
    bucket_of,
    full_refresh,
    has_published,
    is_committed,
    publish_buckets,
    read_buckets,
    read_published,
)
from ledgerflow.sources.tables import table_path, table_scan
from ledgerflow.streaming.common import batch_folder, drain, read_stream, use_rocksdb_state, write_batch

DEFAULT_BUCKETS = 64
LINES = INPUT_SCHEMAS["order_lines"]
CHANGES = INPUT_SCHEMAS["line_changes"]
REJECTS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("line_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("reason", T.StringType())])
# What a micro-batch finds out about each line it names.
JUDGED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", LINES),  # as it is now; NULL when deleted or never inserted
    T.StructField("changed", T.BooleanType()),  # whether any change was accepted
    T.StructField("orders", T.ArrayType(T.LongType())),  # orders whose amounts the accepted changes make stale
    T.StructField("rejects", T.ArrayType(REJECTS_SCHEMA)),
])


SEEN = T.StructType([*[CHANGES[name] for name in ("seq", "op", "order_id", "price", "qty")],
                     T.StructField("known_order", T.BooleanType())])


class LineChanges(StatefulProcessor):
    """Judges all changes of a line in sequence order whenever new ones arrive.

    Rows are changes, or carry the ``original`` line.  All changes of a line are held as one value, which is
    read and written once in a micro-batch.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.changes = handle.getValueState("changes", T.StructType([T.StructField("seen", T.ArrayType(SEEN))]))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        held = self.changes.get()
        seen = {change[0]: tuple(change) for change in held[0]} if held else {}
        original, before = None, len(seen)
        for row in rows:
            if row["original"] is not None:
                original = tuple(row["original"][name] for name in LINES.names)
            else:
                seen.setdefault(row["seq"], tuple(row[name] for name in SEEN.names))
        if len(seen) > before:
            changes = [seen[seq] for seq in sorted(seen)]
            self.changes.update((changes,))
            yield self._judge(key[0], original, changes)

    def _judge(self, line_id: int, original: tuple | None, changes: list[tuple]) -> Row:
        line, known, changed = original, original is not None, False
        touched, rejects = set(), []
        for seq, op, order_id, price, qty, known_order in changes:
            reason = ("bad_op" if op not in orders.CHANGE_OPS else "unknown_order" if op != "D" and not known_order
                      else "unknown_line" if op != "I" and not known else None)
            if reason:
                rejects.append((seq, op, line_id, order_id, reason))
                continue
            line = None if op == "D" else tuple({"line_id": line_id, "order_id": order_id, "price": price, "qty": qty}[name]
                                                for name in LINES.names)
            known = changed = True
            touched.add(order_id)
        if changed and original is not None:
            touched.add(original[LINES.names.index("order_id")])
        return Row(line_id=line_id, line=line, changed=changed, orders=sorted(touched), rejects=rejects)

    def close(self) -> None:
        pass


def _apply_batch(spark: SparkSession, judged: DataFrame, batch_id: int, original_lines: DataFrame,
                 original_headers: DataFrame, target: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Bring the published tables up to date with the lines that a micro-batch judged."""
    version = f"b{batch_id:012d}"
    # Also a replayed micro-batch must be gone through, or else its changes would be missing from the state.
    write_batch(judged, f"{target}/judged_lines", batch_id)
    if is_committed(spark, target, version):
        return
    judged = spark.read.schema(JUDGED).parquet(batch_folder(f"{target}/judged_lines", batch_id))
    changed = judged.where("changed")
    touched_orders = changed.select(F.explode("orders").alias("order_id")).distinct()

    def touched_buckets(keys: DataFrame, key: str) -> list[int]:
        return sorted(r[0] for r in keys.select(bucket_of(key, buckets)).distinct().collect())

    if has_published(spark, target, "line_changes_rejects#0"):
        # Every current row of a changed line, and every line of a touched order, lies in the
        # bucket of a touched order: only those buckets are read and rewritten.
        rewrite, quarantine = touched_buckets(touched_orders, "order_id"), touched_buckets(judged, "line_id")
        lines_now = read_buckets(spark, target, "order_lines", LINES, rewrite)
        headers_now = read_buckets(spark, target, "order_headers", INPUT_SCHEMAS["order_headers"], rewrite)
        rejects_now = read_buckets(spark, target, "line_changes_rejects", REJECTS_SCHEMA, quarantine)
    else:
        rewrite = quarantine = list(range(buckets))
        lines_now, headers_now = original_lines, original_headers
        rejects_now = spark.createDataFrame([], REJECTS_SCHEMA)

    new_lines = (lines_now.join(changed, "line_id", "left_anti").select(*orders.LINE_COLUMNS)
                 .unionByName(changed.where("line IS NOT NULL").select("line.*").select(*orders.LINE_COLUMNS)))
    flags = touched_orders.withColumn("__t", F.lit(True))
    sums = orders.order_amounts(new_lines.join(touched_orders, "order_id", "left_semi"),
                                headers_now).withColumnRenamed("amount", "__new")
    new_headers = headers_now.join(flags, "order_id", "left").join(sums, "order_id", "left").select(
        "order_id", "order_date", "discount_pct",
        F.when(F.col("__t"), F.col("__new")).otherwise(F.col("amount")).cast(LINE_AMOUNT).alias("amount"))
    new_rejects = rejects_now.join(judged, "line_id", "left_anti").select(*REJECTS_SCHEMA.names).unionByName(
        judged.select(F.inline("rejects")))
    counts = orders.change_counts(lines_now, new_lines).first()
    write_batch(audit_frame(spark, "order_lines", run_id=version,
                            message=f"order lines micro-batch {batch_id}", **counts.asDict()),
                f"{target}/audit", batch_id)
    publish_buckets(spark, target, {
        "order_lines": (new_lines.withColumn(BUCKET_COL, bucket_of("order_id", buckets)), rewrite),
        "order_headers": (new_headers.withColumn(BUCKET_COL, bucket_of("order_id", buckets)), rewrite),
        "line_changes_rejects": (new_rejects.withColumn(BUCKET_COL, bucket_of("line_id", buckets)), quarantine),
    }, version)


def run_stream_order_totals(spark: SparkSession, changes_path: str, order_lines: DataFrame,
                            order_headers: DataFrame, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            buckets: int = DEFAULT_BUCKETS) -> None:
    """Drain the change stream into the bucketed tables under ``target``."""
    use_rocksdb_state(spark)
    if not has_published(spark, target, "original_lines"):
        full_refresh(spark, order_lines.select(*LINES.names), target, "original_lines")
    order_lines = read_published(spark, target, "original_lines", LINES)
    known_orders = order_headers.select("order_id", F.lit(True).alias("known_order"))
    stream = read_stream(spark, changes_path, "line_changes", max_files_per_trigger)
    changes = stream.join(known_orders, "order_id", "left").select("line_id", *SEEN.names, F.lit(None).cast(LINES).alias("original"))
    # An inner join, so that Spark can broadcast a small micro-batch and needn't shuffle the lines.
    originals = order_lines.select("line_id", F.struct(*LINES.names).alias("original")).join(stream.select("line_id"), "line_id")
    judged = changes.unionByName(originals, allowMissingColumns=True).groupBy("line_id").transformWithState(
        LineChanges(), JUDGED, "Update", "None")
    query = (judged.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _apply_batch(spark, df, bid, order_lines, order_headers,
                                                        target, buckets))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    drain(query)


def current_headers(spark: SparkSession, target: str) -> DataFrame:
    return read_buckets(spark, target, "order_headers", INPUT_SCHEMAS["order_headers"])


def current_rejects(spark: SparkSession, target: str) -> DataFrame:
    return read_buckets(spark, target, "line_changes_rejects", REJECTS_SCHEMA)


def current_lines(spark: SparkSession, target: str, order_headers: DataFrame) -> DataFrame:
    """The published lines, priced like ``order_lines_current``."""
    lines = read_buckets(spark, target, "order_lines", INPUT_SCHEMAS["order_lines"])
    return orders.price_lines(lines, order_headers, how="left").select(
        "line_id", "order_id", "price", "qty", "line_amount")


def stream_order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change feed from the tables folder and return the order headers once drained."""
    work = new_work_dir(spark, "stream_order_totals")
    lines = table_scan(spark, table_path(tables_dir, "order_lines"), "order_lines")
    headers = table_scan(spark, table_path(tables_dir, "order_headers"), "order_headers")
    run_stream_order_totals(spark, table_path(tables_dir, "line_changes"), lines, headers,
                            f"{work}/tables", f"{work}/checkpoint")
    return current_headers(spark, f"{work}/tables")
