"""The one-rental walk-through and the edge cases, each starting from the seed."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from piste.operators import (
    acceptance,
    billing,
    demand,
    events,
    inventory,
    invoices,
    maintenance,
    prices,
    quality,
    reports,
    returns,
    reviews,
)
from piste.plans import batches
from piste.schema import SCHEMAS
from piste.sources.ledger import Ledger
from seed import seed_rows, seed_tables

D = Decimal


def _with(spark, **extra):
    rows = seed_rows()
    for name, added in extra.items():
        rows[name] = rows[name] + added
    return seed_tables(spark, rows)


def _stock(t, items, as_of=None):
    df = inventory.stock_at_time(t, as_of) if as_of else inventory.stock_on_hand(t)
    got = {r.equipment_id: r.stock for r in df.collect()}
    return [got[i] for i in items]


WALK_LINES = [(31, i, 1, dt.datetime(2025, 12, 22, 9, k)) for k, i in enumerate((11, 22, 31, 43))]
WALK_RENTAL = [(31, 1, dt.date(2025, 12, 22), dt.date(2025, 12, 27), 2)]
WALK_RETURN = [(dt.datetime(2025, 12, 22, 18, 0), 31, "RETURN")]


def test_walk_through(spark):
    t = _with(spark, rental=WALK_RENTAL, rental_line=WALK_LINES, return_log=WALK_RETURN)
    items = (11, 22, 31, 43)
    assert _stock(t, items, "2025-12-22 08:00:00") == [20, 15, 30, 25]
    assert _stock(t, items, "2025-12-22 12:00:00") == [19, 14, 29, 24]
    assert _stock(t, items) == [20, 15, 30, 25]
    payments = {r.rental_id: r.amount for r in billing.rental_payments(t).collect()}
    assert len(payments) == 31 and payments[31] == D("530.00")
    assert events.event_log(t).count() == 158
    assert [tuple(r) for r in reports.most_rented_category(t).collect()] == [("SKI BOOTS", 33)]
    avg = reports.rental_averages(t).collect()[0]
    assert (avg.avg_rental_duration, avg.avg_payment_amount) == (D("5.2258"), D("725.758065"))
    assert [r.shop_id for r in reports.most_profitable_store(t).collect()] == [3]


def test_rental_without_lines_is_logged_but_not_paid(spark):
    t = _with(spark, rental=[(40, 2, dt.date(2024, 1, 3), dt.date(2024, 1, 5), 3)])
    assert billing.rental_payments(t).where("rental_id = 40").count() == 0
    assert invoices.invoice_header_lookup(t, 40).count() == 0
    assert events.rental_events(t).where("rental_id = 40").count() == 1
    unpaid = returns.unpaid_rentals(t).collect()
    assert [(r.rental_id, r.rejected_lines) for r in unpaid] == [(40, 0)]


def test_same_day_and_reversed_dates(spark):
    t = _with(
        spark,
        rental=[(41, 2, dt.date(2024, 1, 3), dt.date(2024, 1, 3), 3), (42, 2, dt.date(2024, 1, 8), dt.date(2024, 1, 6), 3)],
        rental_line=[(41, 11, 1, dt.datetime(2024, 1, 3)), (42, 11, 1, dt.datetime(2024, 1, 8))],
    )
    got = {r.rental_id: r.amount for r in billing.rental_payments(t).where("rental_id > 40").collect()}
    assert got == {41: D("0.00"), 42: D("-40.00")}
    labels = {r.rental_id: r.total_amount for r in invoices.invoice_header(t).where("rental_id > 40").collect()}
    assert labels == {41: "0.00€", 42: "-40.00€"}


def test_underflow_is_reported_and_rejects_the_batch(spark):
    rental = [(43, 2, dt.date(2025, 1, 10), dt.date(2025, 1, 12), 3)]
    line = [(43, 11, 21, dt.datetime(2025, 1, 10, 10))]
    t = _with(spark, rental=rental, rental_line=line)
    under = inventory.stock_underflow(t).collect()
    assert [(r.equipment_id, r.rental_id, r.stock_after) for r in under] == [(11, 43, -1)]
    result = batches.apply_rental_batch(t, "2025-01-10", "2025-01-11").collect()
    by_rule = {r.rule: r.violations for r in result}
    assert by_rule["stock_underflow"] == 1
    assert not result[0].accepted


def test_clean_batch_is_accepted(spark, scratch_dir):
    rental = [(44, 2, dt.date(2025, 1, 10), dt.date(2025, 1, 12), 3)]
    line = [(44, 11, 2, dt.datetime(2025, 1, 10, 10))]
    t = _with(spark, rental=rental, rental_line=line)
    result = batches.apply_rental_batch(t, "2025-01-10", "2025-01-11", scratch_dir).collect()
    assert all(r.accepted for r in result) and sum(r.violations for r in result) == 0
    books = Ledger(spark, scratch_dir)
    _, added = books.runs()
    changes = books.read("payment", [added]).collect()
    assert [(r.rental_id, r.amount) for r in changes] == [(44, D("80.00"))]
    appended = books.read("log", [added]).orderBy("log_id").collect()
    assert [(r.log_id, r.event_type) for r in appended] == [(153, "RENTAL"), (154, "PAYMENT")]


def test_null_stock_item_is_accepted_and_stays_null(spark):
    rows = seed_rows()
    rows["gear"] = [g if g[0] != 54 else (54, "SNOWBOARD", "HEAD", "x", D("52"), None) for g in rows["gear"]]
    rows["rental"] += [(45, 2, dt.date(2024, 2, 3), dt.date(2024, 2, 5), 3)]
    rows["rental_line"] += [(45, 54, 1, dt.datetime(2024, 2, 3))]
    t = seed_tables(spark, rows)
    assert billing.rental_payments(t).where("rental_id = 45").count() == 1
    assert inventory.stock_on_hand(t).where("equipment_id = 54").collect()[0].stock is None


def test_second_return_restocks_again(spark):
    t = _with(spark, return_log=[(dt.datetime(2023, 1, 5), 1, "RETURN")])
    assert _stock(t, (11, 22, 31, 43)) == [21, 16, 31, 26]
    repeat = returns.repeated_returns(t).collect()
    assert [(r.rental_id, r.returns, r.extra_units) for r in repeat] == [(1, 2, 4)]


def test_return_without_rental_is_logged_only(spark):
    t = _with(spark, return_log=[(dt.datetime(2023, 1, 5), None, "RETURN")])
    assert _stock(t, (11, 22, 31, 43)) == [20, 15, 30, 25]
    assert events.event_log(t).count() == 153
    status = [r.status for r in returns.record_returns(t).where(F.col("rental_id").isNull()).collect()]
    assert status == ["no_rental"]


def test_payment_after_midnight_on_the_last_season_day_is_in_neither_season(spark):
    t = seed_tables(spark)
    late = spark.createDataFrame(
        [(1, dt.datetime(2023, 5, 31, 10, 0), D("100.00"))], "rental_id bigint, payment_date timestamp_ntz, amount decimal(10,2)"
    )
    row = reports.season_revenue_change(t, late).collect()[0]
    assert tuple(row) == (D("0.00"), D("0.00"), None)


def test_season_edges(spark):
    rows = seed_rows()
    rows["rental"] = []
    rows["rental_line"] = []
    t = seed_tables(spark, rows)
    row = reports.season_revenue_change(t).collect()[0]
    assert tuple(row) == (None, None, None)
    rows = seed_rows()
    keep = {r[0] for r in rows["rental"] if r[2] >= dt.date(2023, 12, 1)}
    rows["rental"] = [r for r in rows["rental"] if r[0] in keep]
    rows["rental_line"] = [r for r in rows["rental_line"] if r[0] in keep]
    row = reports.season_revenue_change(seed_tables(spark, rows)).collect()[0]
    assert (row.season_1_revenue, row.season_2_revenue, row.percentage_increase) == (D("0.00"), D("10550.00"), None)


def test_ties_go_to_the_lowest_key(spark):
    rows = seed_rows()
    rows["rating"] = [(r, e, 4, text) for r, e, _, text in rows["rating"]]
    t = seed_tables(spark, rows)
    ranking = [(r.shop_id, r.average_rating, r.rank) for r in reports.store_rating_ranking(t).orderBy("rank").collect()]
    assert ranking == [(1, D("4.0000"), 1), (2, D("4.0000"), 2), (3, D("4.0000"), 3)]
    assert [r.shop_id for r in reports.best_rated_store(t).collect()] == [1]


def test_rating_scores(spark):
    # A NULL score for employee 11 (store 3), a 0 for employee 8 (store 2), a 6 for employee 10.
    extra = [(2, 11, None, None), (3, 8, 0, "zero"), (4, 10, 6, "six")]
    t = _with(spark, rating=extra)
    bad = [tuple(r) for r in quality.rating_range_violations(t).collect()]
    assert bad == [(4, 10, 6)]
    ranking = {r.shop_id: (r.ratings, r.average_rating) for r in reports.store_rating_ranking(t).collect()}
    assert ranking[2] == (10, D("3.5000"))
    assert ranking[3] == (9, D("4.1111"))


def test_emails_equal_ignoring_case_and_accents(spark):
    rows = seed_rows()
    # Made-up addresses for the test: the same mailbox typed three ways.
    rows["renter"] += [
        (26, "Ana", "Silva", "Jose.Lopez@example.test", None),
        (27, "Ana", "Silva", "josé.lopez@example.test  ", None),
        (28, "Ana", "Silva", " jose.lopez@example.test", None),
    ]
    rows["renter"] = [r if r[0] != 5 else (5, "N", "F", "jose.lopez@example.test", None) for r in rows["renter"]]
    t = seed_tables(spark, rows)
    got = {r.customer_id: r.email_key for r in quality.duplicate_emails(t).collect()}
    assert got == {5: "Jose.Lopez@example.test", 26: "Jose.Lopez@example.test", 27: "Jose.Lopez@example.test"}
    merged = {r.old_customer_id: (r.new_customer_id, r.rentals_moved) for r in maintenance.merge_duplicate_renters(t).collect()}
    assert merged == {26: (5, 0), 27: (5, 0)}


def test_delete_restrict_and_cascade(spark):
    t = _with(
        spark,
        rental=[(60, 2, dt.date(2024, 3, 3), dt.date(2024, 3, 4), 3)],
        return_log=[(dt.datetime(2024, 3, 4), 60, "return ")],
    )
    blocked = {(r.parent_table, r.parent_key): r.blocking_rows for r in maintenance.delete_restrict_report(t).collect()}
    assert blocked[("rental", 1)] == 5
    assert ("rental", 60) not in blocked
    deleted = [tuple(r) for r in maintenance.delete_rentals_cascade(t).collect()]
    assert deleted == [(60, 2)]


def test_identical_line_copies_accept_exactly_one(spark):
    copy = [(1, 11, 1, dt.datetime(2022, 12, 22, 0, 0))]
    t = _with(spark, rental_line=copy)
    status = acceptance.quarantine_rental_lines(t).where("rental_id = 1 AND equipment_id = 11").collect()
    assert sorted(r.status for r in status) == ["accepted", "duplicate_key"]
    assert billing.rental_payments(t).where("rental_id = 1").collect()[0].amount == D("530.00")


def test_price_change_reprices_only_touched_bookings(spark):
    rows = seed_rows()
    rows["gear_price_change"] = [(11, dt.datetime(2024, 5, 1), D("30.00"))]
    t = seed_tables(spark, rows)
    repriced = {r.rental_id: r.amount for r in billing.price_as_of_last_line(t).collect()}
    # Rentals whose last line came after the change pay 30.00 a day for item 11.
    assert repriced[29] == D("660.00") + D("10") * 2 * 3
    assert repriced[1] == D("530.00")


def test_batches_in_sequence_see_only_accepted_state(spark, scratch_dir):
    day, at = dt.date, dt.datetime
    t = seed_tables(spark)
    one, two, three, four = (day(2025, 1, d) for d in (10, 11, 12, 13))
    rental = [(one, 70, 2, one, three, 3), (two, 71, 3, two, three, 3), (three, 71, 3, two, three, 3)]
    line = [
        (one, 70, 11, 2, at(2025, 1, 10, 10)),
        (two, 71, 12, None, at(2025, 1, 11, 10)),  # no quantity: the batch is rejected
        (three, 71, 12, 1, at(2025, 1, 12, 9)),  # delivered again, corrected
        (four, 70, 13, 5000, at(2025, 1, 13, 9)),  # more than there is
    ]
    back = [(three, at(2025, 1, 12, 17), 70, "RETURN"), (three, at(2025, 1, 12, 17), None, "RETURN")]
    new = batches.Deliveries(
        spark.createDataFrame(rental, "batch_day date, rental_id long, customer_id long, start_date date, return_date date, employee_id long"),
        spark.createDataFrame(line, "batch_day date, rental_id long, equipment_id long, quantity long, inserted_at timestamp_ntz"),
        spark.createDataFrame(back, "batch_day date, time_stamp timestamp_ntz, rental_id long, event_type string"),
    )
    counted = spark.createDataFrame([(11, 20), (12, 7), (12, 3), (13, 9)], "equipment_id long, units long")
    before = t.rental.count(), t.rental_line.count(), t.return_log.count(), events.log_events(t).count()
    rows = batches.apply_batches_in_sequence(t, new, counted, scratch_dir).orderBy("batch_day").collect()
    assert [(r.accepted, r.violations) for r in rows] == [(True, 0), (False, 1), (True, 0), (False, 1)]
    books = Ledger(spark, scratch_dir)
    table = books.read
    assert table("rental").count() == before[0] + 2
    assert table("rental_line").count() == before[1] + 2
    assert table("return_log").count() == before[2] + 2
    assert {r.equipment_id: r.stock for r in books.latest("stock", ["equipment_id"]).collect()} == {11: 20, 12: 9, 13: 9}
    prices = {r.equipment_id: r.price_per_day for r in t.gear.collect()}
    paid = {r.rental_id: r.amount for r in books.latest("payment", ["rental_id"]).collect()}
    assert len(paid) == billing.rental_payments(t).count() + 2
    assert (paid[70], paid[71]) == (2 * 2 * prices[11], prices[12])
    log = table("log", books.runs()[1:]).collect()
    assert sorted(r.event_type for r in log) == ["PAYMENT", "PAYMENT", "RENTAL", "RENTAL", "RETURN", "RETURN"]
    assert min(r.log_id for r in log) == before[3] + 1


def test_returns_later_in_the_day_do_not_cover_a_shortage(spark, scratch_dir):
    day, at = dt.date, dt.datetime
    one, two, three = (day(2025, 1, d) for d in (10, 11, 12))
    rental = [(one, 70, 2, one, three, 3), (two, 71, 3, two, three, 3), (three, 72, 3, three, three, 3)]
    line = [
        (one, 70, 11, 2, at(2025, 1, 10, 10)),
        (two, 71, 11, 1, at(2025, 1, 11, 9)),  # none is left until the evening
        (three, 72, 11, 1, at(2025, 1, 12, 10)),
    ]
    back = [(two, at(2025, 1, 11, 17), 70, "RETURN"), (three, at(2025, 1, 12, 9), 70, "RETURN")]
    new = batches.Deliveries(
        spark.createDataFrame(rental, "batch_day date, rental_id long, customer_id long, start_date date, return_date date, employee_id long"),
        spark.createDataFrame(line, "batch_day date, rental_id long, equipment_id long, quantity long, inserted_at timestamp_ntz"),
        spark.createDataFrame(back, "batch_day date, time_stamp timestamp_ntz, rental_id long, event_type string"),
    )
    counted = spark.createDataFrame([(11, 2)], "equipment_id long, units long")
    rows = batches.apply_batches_in_sequence(seed_tables(spark), new, counted, scratch_dir).orderBy("batch_day").collect()
    assert [r.accepted for r in rows] == [True, False, True]
    assert [tuple(r) for r in Ledger(spark, scratch_dir).latest("stock", ["equipment_id"]).collect()] == [(11, 1)]


def test_key_change_follows_references_but_not_manager_links(spark):
    rows = seed_rows()
    rows["shop"] = [(1, "Store 1", 1, 6000)] + rows["shop"][1:]
    t = seed_tables(spark, rows)
    mapping = spark.createDataFrame([(1, 101)], "old bigint, new bigint")
    changed = maintenance.cascade_key_update(t, "staff", mapping)
    staff_ids = {r.employee_id for r in changed.staff.collect()}
    assert 101 in staff_ids and 1 not in staff_ids
    # manager_id is not a declared reference, so it keeps the old value in both tables.
    assert {r.manager_id for r in changed.staff.where("shop_id = 1").collect()} == {None, 1}
    assert changed.shop.where("shop_id = 1").collect()[0].manager_id == 1
    assert changed.rental.where("employee_id = 1").count() == 0
    assert changed.rating.where("employee_id = 101").count() == t.rating.where("employee_id = 1").count()


def test_update_delete_and_replace(spark):
    t = seed_tables(spark)
    shops = maintenance.update_where(t.shop, F.col("shop_id") == 2, {"manager_id": F.lit(5).cast("bigint")})
    assert {r.shop_id: r.manager_id for r in shops.collect()} == {1: None, 2: 5, 3: None}
    kept = maintenance.delete_where(t.rating, F.col("rating") < 4)
    assert kept.count() == t.rating.where("rating >= 4").count()
    nulls = spark.createDataFrame([(1, None)], "id bigint, v bigint")
    assert maintenance.delete_where(nulls, F.col("v") > 0).count() == 1
    new_rows = spark.createDataFrame([(2, 11, 5, dt.datetime(2023, 1, 1))], SCHEMAS["rental_line"])
    replaced = maintenance.replace_by_key(t.rental_line, new_rows, ["rental_id"])
    assert [tuple(r)[:3] for r in replaced.where("rental_id = 2").collect()] == [(2, 11, 5)]
    assert replaced.count() == t.rental_line.count() - 2 + 1


def test_append_rows_fills_omitted_columns_only(spark):
    from piste.sources.tables import append_rows, register_views

    t = seed_tables(spark)
    # Columns in another order; manager_id omitted, shop_id given as NULL.
    rows = spark.createDataFrame([("Ines", "Costa", None)], "first_name string, last_name string, shop_id bigint")
    staff = append_rows(t.staff, rows, "staff")
    added = staff.where("first_name = 'Ines'").collect()[0]
    assert (added.employee_id, added.manager_id, added.shop_id) == (0, None, None)
    register_views(t.replace(staff=staff), prefix="shop_")
    assert spark.sql("SELECT count(*) AS n FROM shop_staff").collect()[0].n == 13


def test_update_join_sets_matched_rows(spark):
    t = seed_tables(spark)
    stock = spark.createDataFrame([(11, 99)], "equipment_id bigint, new_stock bigint")
    gear = maintenance.update_join(t.gear, stock, ["equipment_id"], {"stock": F.col("new_stock")})
    got = {r.equipment_id: r.stock for r in gear.collect()}
    assert got[11] == 99 and got[12] == 20 and gear.columns == t.gear.columns


def test_many_copies_expand_back_exactly(spark):
    from piste.operators.copies import expand_copies

    counts = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25)], "k string, copies bigint")
    got = expand_copies(counts, "copies", chunk=10).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"a": 3, "c": 25}


def test_a_key_sent_many_times_accepts_one_copy(spark):
    copies = [(1, 11, 1, dt.datetime(2022, 12, 22, 0, 0))] * 40
    t = _with(spark, rental_line=copies)
    status = acceptance.line_status(t).where("rental_id = 1 AND equipment_id = 11").groupBy("status").count().collect()
    assert {r.status: r["count"] for r in status} == {"accepted": 1, "duplicate_key": 40}


def test_more_copies_than_a_chunk_take_the_same_path(spark):
    from piste.operators.copies import CHUNK, expand_copies

    counts = spark.createDataFrame([("a", CHUNK + 1), ("b", 2)], "k string, copies bigint")
    got = {r.k: r["count"] for r in expand_copies(counts).groupBy("k").count().collect()}
    assert got == {"a": CHUNK + 1, "b": 2}


def test_nothing_is_open_without_a_recorded_return(spark):
    t = seed_tables(spark)
    assert returns.open_rentals(t.replace(return_log=t.return_log.limit(0))).collect() == []


def test_returns_are_logged_once_and_restocked(spark, scratch_dir):
    t = seed_tables(spark)
    returns.record_returns(t, scratch_dir)
    logged = spark.read.parquet(f"{scratch_dir}/log").count()
    returns.record_returns(t, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/log").count() == logged == t.return_log.count()
    stock = {r.equipment_id: r.stock for r in spark.read.parquet(f"{scratch_dir}/stock").collect()}
    assert stock == {r.equipment_id: r.stock for r in inventory.stock_levels(t).collect()}


def test_lines_that_took_more_than_was_left(spark):
    day, at = dt.date, dt.datetime
    t = _with(
        spark,
        rental=[(80, 2, day(2025, 1, 10), day(2025, 1, 13), 3), (81, 3, day(2025, 1, 12), day(2025, 1, 15), 3), (82, 4, day(2025, 1, 9), day(2025, 1, 14), 3)],
        # Of 20 helmets 15 are taken first, then 8 more, which leaves three too few on the 12th, then 2.
        rental_line=[(80, 11, 15, at(2025, 1, 2)), (81, 11, 8, at(2025, 1, 3)), (82, 11, 2, at(2025, 1, 3))],
    )
    found = {tuple(r) for r in demand.overbooked_lines(t).collect()}
    assert found == {(81, 11, 1, 3, day(2025, 1, 12)), (82, 11, 1, 5, day(2025, 1, 12))}


def test_price_periods(spark):
    day, at = dt.date, dt.datetime
    rows = seed_rows()
    rows["rental"], rows["rental_line"] = [(1, 1, day(2024, 1, 5), day(2024, 1, 6), 2), (2, 1, day(2024, 1, 5), day(2024, 1, 6), 2)], []
    rows["gear_price_change"] = [
        (11, at(2024, 1, 1), D("20.00")),  # as before: starts no period
        (11, at(2024, 1, 3), D("21.00")),
        (11, at(2024, 1, 3), D("22.00")),  # the higher of two at once counts
        (11, at(2024, 1, 4), None),
        (11, at(2024, 1, 9), D("20.00")),
        (999, at(2024, 1, 9), D("20.00")),
    ]
    rows["rental_line"] = [(1, 11, 2, at(2024, 1, 2, 23)), (2, 11, 3, at(2024, 1, 3)), (2, 12, 1, at(2024, 1, 3))]
    found = prices.gear_price_periods(seed_tables(spark, rows)).orderBy("period")
    assert [tuple(r)[1:] for r in found.where("equipment_id = 11").collect()] == [
        (1, D("20.00"), None, at(2024, 1, 3), 2),
        (2, D("22.00"), at(2024, 1, 3), at(2024, 1, 9), 3),
        (3, D("20.00"), at(2024, 1, 9), None, 0),
    ]
    assert [tuple(r)[1:] for r in found.where("equipment_id = 12").collect()] == [(1, D("22.50"), None, None, 1)]
    assert found.where("equipment_id = 999").isEmpty()


def test_words_of_reviews(spark):
    rows = seed_rows()
    # Reviews made up for the test: one accent stored in two ways, a repeated word, and letters of other scripts.
    texts = ["Caf\u00e9 caf\u00e9, OK!", "cafe\u0301-ok", "ok2ok", "\u6ed1\u96ea \u039f\u039a", None, "12 !"]
    rows["rating"] = [(r, e, score, text) for (r, e, _, _), score, text in zip(rows["rating"], (5, 4, 4, 1, 1, 1), texts)]
    found = {tuple(r) for r in reviews.review_words(seed_tables(spark, rows)).collect()}
    assert found == {
        ("caf\u00e9", 2, D("4.5000")),
        ("ok", 3, D("4.3333")),
        ("\u6ed1\u96ea", 1, D("1.0000")),
        ("\u03bf\u03ba", 1, D("1.0000")),
    }


def test_new_item_ids_reach_every_table(spark, scratch_dir):
    rows = seed_rows()
    # A ski whose old id is the new id of a helmet: neither is renumbered twice.
    rows["gear"] = [(10000001, "Skis ", *g[2:]) if g[0] == 31 else g for g in rows["gear"] if g[0] in (11, 12, 31)]
    rows["gear"].append((5, "SLED", "HEAD", "x", D("9"), 1))
    rows["rental_line"] = [(1, item, 1, dt.datetime(2024, 1, 1)) for item in (11, 11, 10000001, 77)]
    t = seed_tables(spark, rows)
    counts = spark.createDataFrame([(11, 4), (12, 4)], "equipment_id long, units long")
    moved = {tuple(r) for r in maintenance.renumber_gear(t, t.rental_line.limit(0), counts, scratch_dir).collect()}
    assert moved == {(11, 10000001, 3), (12, 10000002, 1), (10000001, 30000001, 1), (5, 70000001, 0)}
    items = lambda name: sorted(r.equipment_id for r in spark.read.parquet(f"{scratch_dir}/{name}").collect())
    assert items("gear") == [10000001, 10000002, 30000001, 70000001]
    assert items("rental_line") == [77, 10000001, 10000001, 30000001]
    assert items("stock_count") == [10000001, 10000002]


def test_entered_payments_get_ids_dates_and_events(spark, scratch_dir, monkeypatch):
    books, event = Ledger(spark, scratch_dir), "time_stamp timestamp_ntz, rental_id long, event_type string"
    table = "payment_id long, rental_id long, payment_date timestamp_ntz, amount decimal(10,2)"
    paid = [(7, 1, dt.datetime(2023, 1, 1), D("5.00"))]
    books.write("base", {"payment": spark.createDataFrame(paid, table), "log": spark.createDataFrame([], event)})
    entered = spark.createDataFrame([(3, D("1.00")), (2, D("2.00"))], "rental_id long, amount decimal(10,2)")

    def stop(*_):
        raise RuntimeError("stopped")

    # A run that stops after its payments leaves nothing to see, and the next one replaces them.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Ledger, "write", lambda self, run, tables: (tables["payment"].write.parquet(f"{scratch_dir}/payment/run={run}"), stop()))
        billing.append_payments(entered, books, "entered")
    assert books.read("payment").count() == 1
    for _ in range(2):
        rows = billing.append_payments(entered, books, "entered").orderBy("payment_id").collect()
        assert [(r.payment_id, r.rental_id, r.amount, r.appended) for r in rows] == [
            (7, 1, D("5.00"), False), (8, 2, D("2.00"), True), (9, 3, D("1.00"), True)
        ]
        assert rows[0].payment_date == dt.datetime(2023, 1, 1) and rows[1].payment_date == rows[2].payment_date
        log = sorted(tuple(r)[:3] for r in books.read("log").collect())
        assert log == [(rows[1].payment_date, 2, "PAYMENT"), (rows[1].payment_date, 3, "PAYMENT")]


def test_a_return_without_an_event_type_restocks_nothing(spark):
    t = _with(spark, return_log=[(dt.datetime(2024, 3, 1), 1, None)])
    row = returns.record_returns(t).where("event_type IS NULL").first()
    assert (row.status, row.units_back) == ("bad_event_type", 0)


def test_a_store_without_an_id_misses_a_required_value(spark):
    t = _with(spark, shop=[(None, "New", None, 100)])
    missing = {(r.table_name, r.column_name): r.nulls for r in quality.missing_required_values(t).collect()}
    assert missing["shop", "shop_id"] == 1
