"""Each stream equals its batch twin once drained, also after a stop and a restart."""

import datetime as dt
import glob
import os
import shutil

import pytest

from oracle import normalized
from piste import load_tables
from piste.operators import acceptance, billing, events, inventory, reports
from piste.schema import SCHEMAS
from piste.streaming import jobs as J
from piste.streaming import state
from piste.streaming.store import BatchLog
from seed import seed_tables

STREAMED = ("rental", "rental_line", "return_log", "rating")


def _split_source(t, scratch: str) -> str:
    """Write each streamed table as several files, to be fed in two rounds."""
    full = os.path.join(scratch, "all")
    for name in STREAMED:
        getattr(t, name).repartition(4).write.parquet(os.path.join(full, f"{name}.parquet"))
    return full


def _feed(full: str, live: str, first_half: bool) -> None:
    for name in STREAMED:
        files = sorted(glob.glob(os.path.join(full, f"{name}.parquet", "part-*.parquet")))
        half = len(files) // 2
        chosen = files[:half] if first_half else files[half:]
        target = os.path.join(live, f"{name}.parquet")
        os.makedirs(target, exist_ok=True)
        for f in chosen:
            shutil.copy(f, target)


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.collect())


CASES = {
    "payments": (J.stream_payments, lambda t, out: J.current_payments(t.spark, out), lambda t: billing.rental_payments(t)),
    "season_revenue": (
        J.stream_payments,
        J.current_season_revenue,
        lambda t: reports.season_revenue_change(t),
    ),
    "quarantine": (
        J.stream_quarantine_lines,
        lambda t, out: J.current_line_status(t.spark, out),
        lambda t: acceptance.quarantine_rental_lines(t),
    ),
    "stock": (J.stream_stock_on_hand, lambda t, out: J.current_stock(t, out), lambda t: inventory.stock_on_hand(t)),
    "event_log": (
        J.stream_event_log,
        lambda t, out: J.current_event_log(t.spark, out),
        lambda t: events.event_log(t).select("time_stamp", "rental_id", "event_type"),
    ),
    "store_ratings": (J.stream_store_ratings, lambda t, out: J.current_store_ratings(t, out), lambda t: reports.store_ratings(t)),
}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_after_restart(odd, scratch_dir, name):
    job, current, twin = CASES[name]
    full = _split_source(odd, scratch_dir)
    live = os.path.join(scratch_dir, "live")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _feed(full, live, first_half=True)
    J.drain(job(odd, live, out, ck, max_files_per_trigger=1))
    _feed(full, live, first_half=False)
    J.drain(job(odd, live, out, ck, max_files_per_trigger=1))
    _same(current(odd, out), twin(odd))


def test_batch_replayed_after_a_crash_leaves_one_payment_per_rental(odd, scratch_dir):
    full = _split_source(odd, scratch_dir)
    live = os.path.join(scratch_dir, "live")
    _feed(full, live, first_half=True)
    _feed(full, live, first_half=False)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    payments_log = BatchLog(os.path.join(out, "payments"))

    def write_then_crash(df, batch_id):
        payments_log.write(J.payments_of_line_sets(df), batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash after the sink wrote batch 1")

    query = (
        J._line_sets(odd, live, 1, out)
        .writeStream.outputMode("update")
        .foreachBatch(write_then_crash)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(Exception):
        J.drain(query)
    # The restart replays batch 1, whose output is already there, and goes on.
    J.drain(J.stream_payments(odd, live, out, ck, max_files_per_trigger=1))
    view = J.current_payments(odd.spark, out)
    assert view.count() == view.select("rental_id").distinct().count()
    _same(view, billing.rental_payments(odd))


def test_compaction_keeps_the_current_rows(spark, scratch_dir):
    log = BatchLog(os.path.join(scratch_dir, "kept"))
    batches = [
        [(1, "a"), (2, "b")],
        [(2, "c"), (3, "d")],
        [(1, "e")],
        [(3, "f"), (4, "g")],
    ]
    for i, rows in enumerate(batches):
        log.write(spark.createDataFrame(rows, "k bigint, v string"), i)
        if i == 1:
            log.compact(spark, ["k"], i)
    expected = [(1, "e"), (2, "c"), (3, "f"), (4, "g")]
    assert sorted(tuple(r) for r in log.current(spark, ["k"]).collect()) == expected
    # Compacting again through the same batch, as a replay would, changes nothing.
    log.compact(spark, ["k"], 1)
    log.compact(spark, ["k"], 3)
    assert sorted(tuple(r) for r in log.current(spark, ["k"]).collect()) == expected


def test_compacted_stream_equals_batch(odd, scratch_dir):
    full = _split_source(odd, scratch_dir)
    live = os.path.join(scratch_dir, "live")
    _feed(full, live, first_half=True)
    _feed(full, live, first_half=False)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    J.drain(J.stream_quarantine_lines(odd, live, out, ck, max_files_per_trigger=1, compact_every=2))
    assert os.path.isdir(os.path.join(out, "lines_base"))
    _same(J.current_line_status(odd.spark, out), acceptance.quarantine_rental_lines(odd))


def test_lines_without_a_booking_or_a_time_are_quarantined(spark, scratch_dir):
    at = dt.datetime(2024, 2, 1)
    rows = [(None, 11, 1, at), (None, 11, 1, at), (1, None, 1, at), (1, 14, 2, None), (1, 14, 1, at), (None, None, None, None)]
    t = seed_tables(spark)
    t = t.replace(rental_line=spark.createDataFrame(rows, SCHEMAS["rental_line"]))
    live = _split_source(t, scratch_dir)
    J.drain(J.stream_quarantine_lines(t, live, f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=1))
    _same(J.current_line_status(spark, f"{scratch_dir}/out"), acceptance.quarantine_rental_lines(t))


def test_neighbouring_bookings_share_a_call_of_python(spark):
    """A call costs as much as hundreds of lines."""
    blocks = spark.range(100_000).select(state.block_of("id").alias("block")).distinct()
    assert blocks.count() <= 200


@pytest.mark.parametrize(("job", "streams"), [(J.stream_stock_on_hand, 2), (J.stream_event_log, 3)])
def test_streams_are_read_once_and_without_python(odd, scratch_dir, job, streams):
    live = _split_source(odd, scratch_dir)
    query = job(odd, live, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    J.drain(query)
    assert len(query.lastProgress["sources"]) == streams
    plan = query._jsq.explainInternal(True)
    assert "Python" not in plan and "Pandas" not in plan
