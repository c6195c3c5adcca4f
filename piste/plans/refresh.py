"""The full refresh: every derived table rebuilt from the raw tables in one run.

Writes, under the output folder: ``line_status`` (partitioned by outcome,
accepted or quarantined), ``accepted_rentals``, ``payment``, ``paid_rentals``
(payments with their booking's customer, employee and dates, by month), ``stock``,
``log``, ``violations`` (one row per failing row and rule) and the report
tables under ``reports/``. Accepted rentals and lines are written once and
read back, which cuts the lineage and lets payments, stock and the log share
them instead of recomputing them.

Every table is written with overwrite, and Spark's commit protocol only
publishes a table once its write job has finished, so a second run, or a
stopped run started again, leaves the same tables with nothing missing or
repeated.
"""

from __future__ import annotations

import functools
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piste.operators.acceptance import ACCEPTED, accepted_rentals, line_status, priced_gear
from piste.operators.billing import paid_rentals
from piste.operators.events import event_log
from piste.operators.inventory import stock_levels
from piste.operators.quality import failing_rows
from piste.operators.reports import monthly_revenue, season_revenue_change, store_profit_ranking
from piste.sources.tables import load_tables


def refresh_all_tables(spark: SparkSession, raw_folder: str, out_folder: str) -> DataFrame:
    """Rebuild the derived tables; returns ``table_name, rows`` per written table."""
    t = load_tables(spark, raw_folder)

    def path(name: str) -> str:
        return os.path.join(out_folder, name)

    def write(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path(name))
        return spark.read.parquet(path(name))

    def write_payments(rentals: DataFrame, lines: DataFrame) -> None:
        paid = paid_rentals(t, rentals, lines).withColumn("month", F.trunc("start_date", "month"))
        payments = write(paid.repartition("month"), "paid_rentals", "month")
        write(payments.select("rental_id", "payment_date", "amount"), "payment")
        write(store_profit_ranking(t, payments=payments), "reports/store_profit_ranking")
        write(season_revenue_change(t, payments), "reports/season_revenue_change")
        write(monthly_revenue(t, payments), "reports/monthly_revenue")

    # Tables that do not need each other are written side by side, so that no job's last tasks leave the cluster idle.
    with ThreadPoolExecutor() as pool:
        jobs = [pool.submit(write, failing_rows(t), "violations")]
        rentals = write(accepted_rentals(t), "accepted_rentals")
        status = line_status(t, rentals=rentals).withColumn(
            "outcome", F.when(F.col("status") == ACCEPTED, F.lit("accepted")).otherwise(F.lit("quarantined"))
        )
        line_rows = write(status, "line_status", "outcome")
        lines = (
            line_rows.where(F.col("outcome") == "accepted")
            .select("rental_id", "equipment_id", "quantity", "inserted_at")
            .join(priced_gear(t), "equipment_id")
        )
        jobs.append(pool.submit(write_payments, rentals, lines))
        jobs.append(pool.submit(write, stock_levels(t, rentals=rentals, lines=lines), "stock"))
        event_log(t, path("log"), rentals, lines)
        for job in jobs:
            job.result()

    def rows(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")

    written = [
        rows("accepted_lines", line_rows.where(F.col("outcome") == "accepted")),
        rows("quarantined_lines", line_rows.where(F.col("outcome") == "quarantined")),
        rows("payment", spark.read.parquet(path("payment"))),
        rows("stock", spark.read.parquet(path("stock"))),
        rows("log", spark.read.parquet(path("log"))),
        rows("violations", spark.read.parquet(path("violations"))),
    ]
    return functools.reduce(lambda a, b: a.unionByName(b), written)


def _refresh_all_tables_sql() -> str:
    from piste.operators.acceptance import ACCEPTED_SQL, QUARANTINE_RENTAL_LINES_SQL
    from piste.operators.events import EVENT_LOG_SQL
    from piste.operators.quality import VALIDATE_TABLES_SQL

    return f"""
SELECT 'accepted_lines' AS table_name, count(*) AS rows FROM ({QUARANTINE_RENTAL_LINES_SQL}) WHERE status = 'accepted'
UNION ALL
SELECT 'quarantined_lines', count(*) FROM ({QUARANTINE_RENTAL_LINES_SQL}) WHERE status <> 'accepted'
UNION ALL
SELECT 'payment', count(*) FROM ({ACCEPTED_SQL} SELECT * FROM acc_payment)
UNION ALL
SELECT 'stock', count(*) FROM gear
UNION ALL
SELECT 'log', count(*) FROM ({EVENT_LOG_SQL})
UNION ALL
SELECT 'violations', CAST(sum(violations) AS BIGINT) FROM ({VALIDATE_TABLES_SQL})
"""


REFRESH_ALL_TABLES_SQL = _refresh_all_tables_sql()
