"""Reporting chains: follow each employee's manager links to the top.

The walk is a loop of joins with the staff table, one link per round, until
every walk has stopped; rounds are bounded by the longest chain. Each walk
carries the ids it has visited, so a cycle stops it. The planner picks the
join by the staff table's measured size (a broadcast while it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piste.sources.tables import Tables

TOP = "top"
MISSING = "missing"
CYCLE = "cycle"


def staff_reporting_chain(t: Tables) -> DataFrame:
    links = t.staff.select(F.col("employee_id").alias("_next"), F.col("manager_id").alias("_next_manager"))
    walks = t.staff.select(
        "employee_id",
        F.col("employee_id").alias("current"),
        F.col("manager_id").alias("next_id"),
        F.array(F.col("employee_id")).alias("visited"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("ends"),
    )
    finished = []
    active = walks
    for _ in range(t.staff.count() + 1):
        step = active.join(links, active["next_id"] == links["_next"], "left")
        ends = (
            F.when(F.col("next_id").isNull(), F.lit(TOP))
            .when(F.col("_next").isNull(), F.lit(MISSING))
            .when(F.array_contains(F.col("visited"), F.col("next_id")), F.lit(CYCLE))
        )
        step = step.withColumn("ends", ends)
        done = step.where(F.col("ends").isNotNull()).select("employee_id", "depth", F.col("current").alias("top_employee_id"), "ends")
        finished.append(done)
        active = step.where(F.col("ends").isNull()).select(
            "employee_id",
            F.col("next_id").alias("current"),
            F.col("_next_manager").alias("next_id"),
            F.concat(F.col("visited"), F.array(F.col("next_id"))).alias("visited"),
            (F.col("depth") + 1).alias("depth"),
            F.lit(None).cast("string").alias("ends"),
        ).cache()
        if active.isEmpty():
            break
    result = finished[0]
    for f in finished[1:]:
        result = result.unionByName(f)
    return result.select("employee_id", F.col("depth").cast("int").alias("depth"), "top_employee_id", "ends")


STAFF_REPORTING_CHAIN_SQL = """
WITH RECURSIVE walk(employee_id, cur, next_id, visited, depth, ends) AS (
  SELECT employee_id, employee_id, manager_id, [employee_id], 0, CAST(NULL AS VARCHAR) FROM staff
  UNION ALL
  SELECT w.employee_id,
         CASE WHEN s.employee_id IS NOT NULL AND NOT list_contains(w.visited, w.next_id) THEN w.next_id ELSE w.cur END,
         s.manager_id,
         list_append(w.visited, w.next_id),
         CASE WHEN s.employee_id IS NOT NULL AND NOT list_contains(w.visited, w.next_id) THEN w.depth + 1 ELSE w.depth END,
         CASE WHEN w.next_id IS NULL THEN 'top' WHEN s.employee_id IS NULL THEN 'missing'
              WHEN list_contains(w.visited, w.next_id) THEN 'cycle' END
  FROM walk w LEFT JOIN staff s ON s.employee_id = w.next_id
  WHERE w.ends IS NULL
)
SELECT employee_id, CAST(depth AS INT) AS depth, cur AS top_employee_id, ends FROM walk WHERE ends IS NOT NULL
"""
