"""The streaming jobs.

Two patterns are used:

* Native stateful operators where Spark's streaming algebra expresses the
  job: de-duplication plus a streaming aggregation for store ratings, and
  streaming aggregations that keep what has arrived of each booking for
  payments, stock and the audit log. State lives
  in the checkpoint's state store; the file sink and the checkpoint together
  make a restart lose and repeat nothing.
* State per block of bookings (``applyInPandasWithState``) for line statuses,
  where every copy of a line must be known, as an earlier-inserted one
  replaces the accepted one. A micro-batch recomputes the
  result of the bookings it touched only and writes it under its batch id, so
  a replayed batch overwrites its own output.

Every job takes a ``Tables`` bundle for its static tables, the folder its
streams read from, an output folder and a checkpoint folder, and returns the
started ``StreamingQuery``; ``drain`` runs one until the input is used up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from piste.functions import enum_key, midnight
from piste.operators.acceptance import (
    ACCEPTED,
    LINE_COLUMNS,
    NULL_QUANTITY,
    UNKNOWN_ITEM,
    UNKNOWN_RENTAL,
    accepted_rentals,
    priced_gear,
)
from piste.operators.billing import payments_from_lines
from piste.operators.copies import expand_copies
from piste.operators.reports import season_revenue_change, store_of_employee
from piste.schema import EVENT_TYPES, RATING_RANGE, SCHEMAS
from piste.sources.tables import Tables, file_system
from piste.streaming import state
from piste.streaming.store import BatchLog


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>.parquet`` with the table's declared schema.

    The path may be one Parquet file or a folder of them; new files added to a
    folder are picked up as they arrive.
    """
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hadoop_path, fs = file_system(spark, path)
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


# Kept tables are compacted into a base snapshot every this many micro-batches.
COMPACT_EVERY = 100


def static_snapshot(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a static side of stream-static joins once per start and read it back.

    Each micro-batch then scans this compact table instead of recomputing it
    (for accepted bookings: a de-duplication and two semi-joins).
    """
    path = os.path.join(out_dir, "_static", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def drain(query: StreamingQuery) -> None:
    """Wait until a query started with an available-now trigger has used up its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Payments, and the season revenue they add up to


def current_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The payment table kept by ``stream_payments``: one row per paid rental."""
    view = BatchLog(os.path.join(out_dir, "payments")).current(spark, ["rental_id"])
    if view is None:
        return spark.createDataFrame([], "rental_id bigint, payment_date timestamp_ntz, amount decimal(10,2)")
    return view.select("rental_id", "payment_date", "amount")


def _line_sets(t: Tables, source: str, max_files, out_dir: str) -> DataFrame:
    """Stream of touched bookings with all their distinct valid lines so far.

    A native streaming aggregation keeps, per accepted booking, the set of
    its distinct priced lines (identical copies collapse), so the state is
    bounded by the distinct lines of one booking and no Python runs.
    """
    rentals = static_snapshot(
        accepted_rentals(t).select("rental_id", "customer_id", "employee_id", "start_date", "return_date"),
        out_dir,
        "accepted_rentals",
    )
    lines = (
        table_stream(t.spark, source, "rental_line", max_files)
        .where(F.col("quantity").isNotNull())
        .join(priced_gear(t), "equipment_id")
        .join(rentals, "rental_id")
    )
    return lines.groupBy("rental_id").agg(
        F.collect_set(F.struct("equipment_id", "inserted_at", "quantity", "price_per_day")).alias("lines"),
        *[F.max(c).alias(c) for c in ("customer_id", "employee_id", "start_date", "return_date")],
    )


def payments_of_line_sets(sets: DataFrame) -> DataFrame:
    """Payments of the bookings in ``sets``, from their line sets, as the batch job computes them."""
    rentals = sets.select("rental_id", "customer_id", "employee_id", "start_date", "return_date")
    lines = (
        sets.select("rental_id", F.explode("lines").alias("l"))
        .groupBy("rental_id", F.col("l.equipment_id").alias("equipment_id"))
        .agg(
            F.min(F.struct(F.col("l.inserted_at").alias("inserted_at"), F.col("l.quantity").alias("quantity"))).alias(
                "first"
            ),
            F.max("l.price_per_day").alias("price_per_day"),
        )
        .select("rental_id", "equipment_id", F.col("first.quantity").alias("quantity"), "price_per_day")
    )
    return payments_from_lines(lines, rentals).select("rental_id", "payment_date", "amount")


def stream_payments(
    t: Tables,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    available_now=True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Reprice each booking as its lines arrive; the payment table is ``current_payments``.

    Each booking's distinct lines live in the state of a streaming
    aggregation; a micro-batch prices the bookings it touched and writes
    their payments under its batch id.
    """
    payments_log = BatchLog(os.path.join(out_dir, "payments"))
    sets = _line_sets(t, source, max_files_per_trigger, out_dir)

    def each(df: DataFrame, batch_id: int) -> None:
        payments_log.write(payments_of_line_sets(df), batch_id)
        if batch_id and batch_id % compact_every == 0:
            payments_log.compact(df.sparkSession, ["rental_id"], batch_id)

    writer = sets.writeStream.outputMode("update").foreachBatch(each)
    return _start(writer, checkpoint, available_now)


def current_season_revenue(t: Tables, out_dir: str) -> DataFrame:
    """The season comparison over the payments that ``stream_payments`` keeps."""
    return season_revenue_change(t, current_payments(t.spark, out_dir))


# ---------------------------------------------------------------------------
# Line quarantine

LINE_KEY = ["rental_id", "equipment_id"]


def stream_quarantine_lines(
    t: Tables,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger=None,
    available_now=True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Validate lines as they arrive; accepted and quarantined rows go to two folders.

    The per-row rules come from stream-static joins. Each booking's rows live
    in the state store (distinct rows with their copy counts, per item), so a
    late but earlier-inserted copy takes over acceptance and the touched
    items' rows are rewritten with their new statuses.
    """
    status_log = BatchLog(os.path.join(out_dir, "lines"))
    known_rental = static_snapshot(accepted_rentals(t).select("rental_id"), out_dir, "accepted_rentals").select(
        "rental_id", F.lit(True).alias("_rental_ok")
    )
    known_item = priced_gear(t).select("equipment_id", F.lit(True).alias("_item_ok"))
    flagged = (
        table_stream(t.spark, source, "rental_line", max_files_per_trigger)
        .join(known_rental, "rental_id", "left")
        .join(known_item, "equipment_id", "left")
        .select(
            *LINE_COLUMNS,
            F.when(F.col("quantity").isNull(), F.lit(NULL_QUANTITY))
            .when(F.col("_rental_ok").isNull(), F.lit(UNKNOWN_RENTAL))
            .when(F.col("_item_ok").isNull(), F.lit(UNKNOWN_ITEM))
            .alias("rule"),
        )
    )
    blocks = flagged.withColumn("block", state.block_of("rental_id")).groupBy("block")
    statuses = blocks.applyInPandasWithState(
        state.line_statuses, state.STATUS_OUTPUT, state.STATUS_STATE, "update", "NoTimeout"
    )

    def each(df: DataFrame, batch_id: int) -> None:
        outcome = F.when(F.col("status") == ACCEPTED, F.lit("accepted")).otherwise(F.lit("quarantined"))
        status_log.write(df.withColumn("outcome", outcome), batch_id, partition_by=["outcome"])
        if batch_id and batch_id % compact_every == 0:
            status_log.compact(df.sparkSession, LINE_KEY, batch_id)

    return _start(statuses.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now)


def current_line_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Accepted and quarantined lines kept by ``stream_quarantine_lines``, as one table."""
    view = BatchLog(os.path.join(out_dir, "lines")).current(spark, LINE_KEY)
    return expand_copies(view.select(*LINE_COLUMNS, "status", "copies"), "copies")


# ---------------------------------------------------------------------------
# Stock on hand

STOCK_TOTALS = "equipment_id bigint, rented_units bigint, returned_units bigint"


def stock_changes(bookings: DataFrame) -> DataFrame:
    """How a micro-batch changes each item's rented and returned units: ``equipment_id, rented, returned``.

    ``bookings`` holds all lines and returns of the bookings it touched, each with the time of the micro-batch that
    brought it. What a booking contributed before is worked out from the earlier ones and taken off again.
    """
    newest = F.greatest(F.array_max("lines.arrived"), F.array_max("returns.arrived"))  # skips the null of an empty list
    earlier = lambda rows: F.filter(rows, lambda row: row["arrived"] < F.col("newest"))
    sides = F.array(
        F.struct(F.lit(-1).alias("sign"), earlier("lines").alias("lines"), earlier("returns").alias("returns")),
        F.struct(F.lit(1).alias("sign"), F.col("lines"), F.col("returns")),
    )
    lines = (
        bookings.withColumn("newest", newest)
        .select("rental_id", F.explode(sides).alias("side"))
        .select(
            "rental_id",
            "side.sign",
            F.col("side.returns.time_stamp").alias("returned_at"),
            F.explode("side.lines").alias("line"),
        )
        .groupBy("rental_id", "sign", F.col("line.equipment_id").alias("equipment_id"))
        .agg(F.min(F.struct("line.inserted_at", "line.quantity")).alias("first"), F.first("returned_at").alias("returned_at"))
    )
    times_back = F.size(F.filter("returned_at", lambda at: at >= F.col("first.inserted_at")))
    rented = F.col("sign") * F.col("first.quantity")
    return lines.groupBy("equipment_id").agg(F.sum(rented).alias("rented"), F.sum(rented * times_back).alias("returned"))


def stream_stock_on_hand(
    t: Tables, source: str, out_dir: str, checkpoint: str, max_files_per_trigger=None, available_now=True
) -> StreamingQuery:
    """Keep each item's stock current as lines and returns arrive on two streams.

    A native streaming aggregation keeps the distinct lines and the returns of
    each booking, and a micro-batch works out how the bookings it touched
    change each item's units. The item totals (one row per item) are written
    per batch id from the previous batch's totals, so a replay recomputes the
    same table.
    """
    totals_log = BatchLog(os.path.join(out_dir, "stock_totals"))
    spark = t.spark
    rentals = static_snapshot(accepted_rentals(t).select("rental_id"), out_dir, "accepted_rentals")
    arrived = F.current_timestamp().alias("arrived")  # the same in all rows of a micro-batch, also when it is replayed
    lines = (
        table_stream(spark, source, "rental_line", max_files_per_trigger)
        .where(F.col("quantity").isNotNull())
        .join(priced_gear(t).select("equipment_id"), "equipment_id")
        .join(rentals, "rental_id")
        .select("rental_id", F.struct("equipment_id", "quantity", "inserted_at", arrived).alias("line"))
    )
    returns = (
        table_stream(spark, source, "return_log", max_files_per_trigger)
        .where(enum_key(F.col("event_type")) == F.lit("RETURN"))
        .join(rentals, "rental_id")
        .select("rental_id", F.struct("time_stamp", arrived).alias("return"))
    )
    bookings = (
        lines.unionByName(returns, allowMissingColumns=True)
        .groupBy("rental_id")
        .agg(F.collect_set("line").alias("lines"), F.collect_list("return").alias("returns"))
    )

    def each(df: DataFrame, batch_id: int) -> None:
        previous = totals_log.latest_before(df.sparkSession, batch_id)
        if previous is None:
            previous = df.sparkSession.createDataFrame([], STOCK_TOTALS)
        totals = previous.join(stock_changes(df), "equipment_id", "full_outer").select(
            "equipment_id",
            (F.coalesce("rented_units", F.lit(0)) + F.coalesce("rented", F.lit(0))).alias("rented_units"),
            (F.coalesce("returned_units", F.lit(0)) + F.coalesce("returned", F.lit(0))).alias("returned_units"),
        )
        totals_log.write(totals, batch_id)

    return _start(bookings.writeStream.outputMode("update").foreachBatch(each), checkpoint, available_now)


def current_stock(t: Tables, out_dir: str) -> DataFrame:
    """Stock per gear row from the latest item totals."""
    spark = t.spark
    log = BatchLog(os.path.join(out_dir, "stock_totals"))
    ids = log.batch_ids(spark)
    totals = log.read_batch(spark, ids[-1]) if ids else spark.createDataFrame([], STOCK_TOTALS)
    return (
        t.gear.select("equipment_id", F.col("stock").alias("opening_stock"))
        .join(totals, "equipment_id", "left")
        .select(
            "equipment_id",
            "opening_stock",
            F.coalesce("rented_units", F.lit(0)).cast("bigint").alias("rented_units"),
            F.coalesce("returned_units", F.lit(0)).cast("bigint").alias("returned_units"),
        )
        .withColumn("stock", F.col("opening_stock") - F.col("rented_units") + F.col("returned_units"))
    )


# ---------------------------------------------------------------------------
# Audit log (append only)


def new_log_events(bookings: DataFrame) -> DataFrame:
    """The audit events that a micro-batch completes: ``time_stamp, rental_id, event_type``.

    ``bookings`` holds what has arrived of the bookings it touched, each part with the time of the micro-batch that
    brought it, and the newest of these times. An event is due when both its own row and its booking are there, so it is new if the later of the two is.
    """
    known = F.col("rental.arrived")
    due = lambda at: F.greatest("rental.arrived", at) == F.col("newest")  # skips a null

    def event(time_stamp, event_type, at):
        return F.struct(time_stamp.alias("time_stamp"), event_type.alias("event_type"), at.alias("at"))

    def payment(item):
        of_item = F.filter("lines", lambda line: line["equipment_id"] == item)
        first = F.array_min(F.transform(of_item, lambda line: line["arrived"]))
        return event(midnight(F.col("rental.start_date")), F.lit("PAYMENT"), first)

    rental = event(midnight(F.col("rental.start_date")), F.lit("RENTAL"), known)
    recorded = F.transform("events", lambda row: event(row["time_stamp"], row["event_type"], row["arrived"]))
    payments = F.transform(F.array_distinct("lines.equipment_id"), payment)
    events = F.when(known.isNotNull(), F.concat(F.array(rental), payments, recorded))
    events = F.filter(events.when(F.col("rental_id").isNull(), recorded), lambda row: due(row["at"]))
    complete = bookings.select("rental_id", F.explode(events).alias("event"))
    return complete.select("event.time_stamp", "rental_id", "event.event_type")


def stream_event_log(
    t: Tables, source: str, out_dir: str, checkpoint: str, max_files_per_trigger=None, available_now=True
) -> StreamingQuery:
    """Append audit events as bookings, lines and returns arrive; the log has no ids here.

    Each stream is read once. A native streaming aggregation keeps what has
    arrived of each booking, so lines and returns wait there for their
    booking. Recorded events without a booking are kept apart by their time.
    Events are written under the batch id, so a replay appends nothing twice.
    """
    log = BatchLog(os.path.join(out_dir, "log"))
    spark, arrived = t.spark, F.current_timestamp().alias("arrived")
    rentals = (
        table_stream(spark, source, "rental", max_files_per_trigger)
        .join(t.renter.select("customer_id").distinct(), "customer_id")
        .join(t.staff.select("employee_id").distinct(), "employee_id")
        .select("rental_id", F.struct(arrived, "start_date").alias("rental"))
    )
    lines = (
        table_stream(spark, source, "rental_line", max_files_per_trigger)
        .where("quantity IS NOT NULL AND rental_id IS NOT NULL")
        .join(priced_gear(t).select("equipment_id"), "equipment_id")
        .select("rental_id", F.struct("equipment_id", arrived).alias("line"))
    )
    key = enum_key(F.col("event_type"))
    recorded = table_stream(spark, source, "return_log", max_files_per_trigger).where(key.isin(*EVENT_TYPES))
    recorded = recorded.select(
        "rental_id",
        F.struct("time_stamp", key.alias("event_type"), arrived).alias("event"),
        F.when(F.col("rental_id").isNull(), F.col("time_stamp")).alias("apart"),
    )
    bookings = (
        rentals.unionByName(lines, allowMissingColumns=True)
        .unionByName(recorded, allowMissingColumns=True)
        .withColumn("arrived", arrived)
        .groupBy("rental_id", "apart")
        .agg(
            F.min("rental").alias("rental"),
            F.collect_set("line").alias("lines"),
            F.collect_list("event").alias("events"),
            F.max("arrived").alias("newest"),
        )
    )
    writer = bookings.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: log.write(new_log_events(df), batch_id))
    return _start(writer, checkpoint, available_now)


def current_event_log(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = BatchLog(os.path.join(out_dir, "log")).read(spark)
    return rows.select("time_stamp", "rental_id", "event_type")


# ---------------------------------------------------------------------------
# Store ratings


def stream_store_ratings(
    t: Tables, source: str, out_dir: str, checkpoint: str, max_files_per_trigger=None, available_now=True
) -> StreamingQuery:
    """Keep each store's rating count and mean current as ratings arrive.

    Identical rating rows count once even when they arrive apart (streaming
    de-duplication); the per-store aggregate is kept in the state store and
    written whole (one row per store) after each micro-batch.
    """
    lo, hi = RATING_RANGE
    score = F.col("rating")
    rentals = t.rental.select("rental_id").distinct()
    ratings = (
        table_stream(t.spark, source, "rating", max_files_per_trigger)
        .dropDuplicates()
        .where(score.isNull() | score.between(lo, hi))
        .join(rentals, "rental_id")
        .join(store_of_employee(t), "employee_id")
    )
    per_store = ratings.groupBy("shop_id").agg(
        F.count("rating").alias("ratings"), F.sum("rating").alias("rating_total")
    )
    target = os.path.join(out_dir, "store_ratings")
    writer = per_store.writeStream.outputMode("complete").foreachBatch(
        lambda df, i: df.write.mode("overwrite").parquet(target)
    )
    return _start(writer, checkpoint, available_now)


def current_store_ratings(t: Tables, out_dir: str) -> DataFrame:
    per_store = t.spark.read.parquet(os.path.join(out_dir, "store_ratings"))
    mean = F.when(
        F.col("ratings") > 0,
        (F.col("rating_total").cast("decimal(20,0)") / F.col("ratings")),
    )
    return per_store.join(t.shop.select("shop_id", "shop_name"), "shop_id").select(
        "shop_id", "shop_name", "ratings", F.round(mean, 4).cast("decimal(14,4)").alias("average_rating")
    )
