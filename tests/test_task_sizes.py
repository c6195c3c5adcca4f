"""Steps that sort a booking's rows several times keep their number of tasks, however small the rows are compressed."""

import pytest

from piste.operators import acceptance, billing, events, inventory, maintenance, quality, returns
from seed import seed_tables

JOBS = {
    "payment_events": events.payment_events,
    "paid_rentals": billing.paid_rentals,
    "stock_movements": inventory.stock_movements,
    "units_per_return": lambda t: returns.units_per_return(acceptance.valid_returns(t), acceptance.accepted_lines(t)),
    "unpaid_rentals": returns.unpaid_rentals,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_partitions_are_not_merged(spark, name):
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert JOBS[name](seed_tables(spark)).rdd.getNumPartitions() >= wanted


def test_small_partitions_of_deletable_rentals_are_not_merged(spark):
    t, limit = seed_tables(spark), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    some = {name: getattr(t, name).where("rental_id <= 20") for name in ("rating", "rental_line")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as where no table is small enough to broadcast
    try:
        parts = maintenance.deletable_rentals(t.replace(**some)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert parts >= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_checked_tables_are_dealt_out(spark):
    plan = quality.failing_rows(seed_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= len(quality.GROWING)
