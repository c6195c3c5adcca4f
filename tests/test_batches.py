"""Batches of new activity on the seed tables: what each declared rule rejects, and what an accepted batch changes."""

import datetime as dt
from decimal import Decimal

import pytest

from piste.operators import billing, events, inventory
from piste.plans import batches
from piste.sources import ledger
from piste.sources.ledger import Ledger
from seed import seed_tables

DAY = dt.date(2025, 1, 10)
AT = dt.datetime(2025, 1, 10, 10)
RENTAL = (70, 2, DAY, dt.date(2025, 1, 12), 3)
LINE = (70, 11, 2, AT)
BACK = (dt.datetime(2025, 1, 10, 18), 70, "RETURN")

BROKEN = {
    "a booking without a customer": ("rental", "not_null", (71, None, DAY, DAY, 3)),
    "a booking without an id": ("rental", "not_null", (None, 2, DAY, DAY, 3)),
    "a negative booking id": ("rental", "domain", (-1, 2, DAY, DAY, 3)),
    "two bookings with one id": ("rental", "primary_key", (70, 3, DAY, DAY, 3)),
    "a booking id in use": ("rental", "primary_key", (1, 2, DAY, DAY, 3)),
    "an unknown customer": ("rental", "foreign_key", (71, 999, DAY, DAY, 3)),
    "an unknown employee": ("rental", "foreign_key", (71, 2, DAY, DAY, 999)),
    "a line without a quantity": ("rental_line", "not_null", (70, 12, None, AT)),
    "a negative quantity": ("rental_line", "domain", (70, 12, -5, AT)),
    "a line sent twice": ("rental_line", "primary_key", LINE),
    "a line that exists": ("rental_line", "primary_key", (1, 11, 1, AT)),
    "a line of an unknown booking": ("rental_line", "foreign_key", (999, 12, 1, AT)),
    "a line of an unknown item": ("rental_line", "foreign_key", (70, 999, 1, AT)),
    "more units than there are": ("gear", "stock_underflow", (70, 12, 5000, AT)),
    "a return without a time": ("return_log", "not_null", (None, 70, "RETURN")),
    "a return without an event type": ("return_log", "not_null", (AT, 70, None)),
    "an unknown event type": ("return_log", "enum", (AT, 70, "RETRUN")),
    "a return of an unknown booking": ("return_log", "foreign_key", (AT, 999, "RETURN")),
}


def delivered(spark, day=DAY, rental=(), line=(), back=()):
    """Batches of one day, or of the day that each row begins with if ``day`` is None."""
    rows = lambda values: [(day, *row) if day else row for row in values]
    return batches.Deliveries(
        spark.createDataFrame(rows(rental), "batch_day date, rental_id long, customer_id long, start_date date, return_date date, employee_id long"),
        spark.createDataFrame(rows(line), "batch_day date, rental_id long, equipment_id long, quantity long, inserted_at timestamp_ntz"),
        spark.createDataFrame(rows(back), "batch_day date, time_stamp timestamp_ntz, rental_id long, event_type string"),
    )


@pytest.fixture(scope="module")
def t(spark):
    return seed_tables(spark)


@pytest.fixture(scope="module")
def stock(t):
    return inventory.stock_on_hand(t).select("equipment_id", "stock").checkpoint()


def test_one_bad_row_rejects_its_batch(spark, t, stock):
    """Each fault is delivered on a day of its own, with a booking of its own."""
    expected, new = {}, [[], [], []]
    for i, (table, rule, bad) in enumerate(BROKEN.values()):
        day = DAY + dt.timedelta(i)
        expected[day] = {(table, rule): 1}
        for rows, name, good in zip(new, batches.ACTIVITY, (RENTAL, LINE, BACK), strict=True):
            for row in [good, bad] if name == table or (name, table) == ("rental_line", "gear") else [good]:
                rows.append((day, *[{70: 100 + i, 71: 200 + i}.get(value, value) for value in row]))
    new = delivered(spark, None, *new)
    violations, _ = batches.weigh_batches(batches.concerned(t, new), new, stock)
    assert violations == expected


def state(books):
    """All rows that readers of a ledger see."""
    tables = {name: books.read(name) for name in (*batches.ACTIVITY, "log")}
    tables |= {"payment": books.latest("payment", ["rental_id"]), "stock": books.latest("stock", ["equipment_id"])}
    return {name: sorted(map(str, rows.drop("run").collect())) for name, rows in tables.items()}


def test_all_tables_change_together_or_not_at_all(spark, t, stock, scratch_dir, monkeypatch):
    books = Ledger(spark, scratch_dir)
    batches.open_ledger(t, books, stock)
    before = state(books)
    late = (5, 11, 1, AT)  # for a booking that was paid before
    new = delivered(spark, DAY, [RENTAL], [LINE, late], [BACK])

    refused = delivered(spark, DAY, [RENTAL], [LINE, (70, 12, None, AT)])
    assert batches.apply_batches(t, books, refused)[DAY]
    assert state(books) == before and books.runs() == ["base"]

    find = ledger.file_system

    def stop_before_the_marker(spark, path):
        if "day-" in path:
            raise RuntimeError("stopped")
        return find(spark, path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ledger, "file_system", stop_before_the_marker)
        batches.apply_batches(t, books, new)
    assert state(books) == before

    for _ in range(2):  # applying the same batch again replaces what it added
        assert not batches.apply_batches(t, books, new)[DAY]
        after = t.replace(
            rental=t.rental.union(new.rental.drop("batch_day")),
            rental_line=t.rental_line.union(new.rental_line.drop("batch_day")),
            return_log=t.return_log.union(new.return_log.drop("batch_day")),
        )
        assert {r.rental_id: r.amount for r in books.latest("payment", ["rental_id"]).collect()} == {
            r.rental_id: r.amount for r in billing.rental_payments(after).collect()
        }
        assert books.latest("stock", ["equipment_id"]).exceptAll(inventory.stock_on_hand(after).select("equipment_id", "stock")).isEmpty()
        log, expected = books.read("log"), events.event_log(after)
        columns = ["time_stamp", "rental_id", "event_type"]
        assert log.count() == expected.count() and log.select(columns).exceptAll(expected.select(columns)).isEmpty()
        assert sorted(r.log_id for r in log.collect()) == list(range(1, log.count() + 1))
        assert books.read("rental_line").count() == after.rental_line.count()

    with pytest.raises(ValueError, match="later batches"):
        batches.apply_batches(t, books, delivered(spark, dt.date(2025, 1, 9), [(71, 2, DAY, DAY, 3)]))


def test_batches_build_on_each_other(spark, t, stock, scratch_dir):
    books = Ledger(spark, scratch_dir)
    batches.open_ledger(t, books, stock)
    assert not batches.apply_batches(t, books, delivered(spark, DAY, [RENTAL], [LINE]))[DAY]
    next_day = dt.date(2025, 1, 11)
    again = batches.apply_batches(t, books, delivered(spark, next_day, [RENTAL]))
    assert again[next_day] == {("rental", "primary_key"): 1}
    more = delivered(spark, next_day, line=[(70, 31, 1, AT)])
    assert not batches.apply_batches(t, books, more)[next_day]
    paid = {r.rental_id: r.amount for r in books.latest("payment", ["rental_id"]).collect()}
    prices = {r.equipment_id: r.price_per_day for r in t.gear.collect()}
    assert paid[70] == 2 * (2 * prices[11] + prices[31]) == Decimal("160.00")
    log = books.read("log").select("time_stamp", "rental_id", "event_type")
    whole = delivered(spark, DAY, [RENTAL], [LINE, (70, 31, 1, AT)]).added_to(t)
    assert log.exceptAll(events.event_log(whole).drop("log_id")).isEmpty() and log.count() == events.event_log(whole).count()
