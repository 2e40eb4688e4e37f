"""Alerts on orders that stay pending. All orders are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from stratum import schemas
from stratum.streaming import stuck_orders

FIRST = dt.date(2026, 1, 1)


def arrive(spark, folder, days):
    """Each day's (order id, status) pairs as one file, in the order they were sent."""
    for day in sorted(days):
        rows = [(str(order), status, i, (FIRST + dt.timedelta(day)).isoformat()) if order is not None else
                (None, status, i, (FIRST + dt.timedelta(day)).isoformat()) for i, (order, status) in enumerate(days[day])]
        df = spark.createDataFrame(rows, "order_id string, order_status string, sent int, load_date string")
        whole = df.withColumns({"source_file_name": F.format_string("f%05d", "sent"), "ingestion_timestamp": F.lit("2026-01-01").cast("timestamp")})
        cols = [F.col(f.name) if f.name in whole.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.BRONZE_ORDERS]
        whole.select(cols).coalesce(1).write.mode("append").parquet(folder)


def alerts(spark, work):
    stuck_orders.start_stuck_order_alerts(spark, f"{work}/in", f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    return sorted((r.order_id, (r.pending_since - FIRST).days, (r.alert_date - FIRST).days)
                  for r in spark.read.schema(stuck_orders.ALERTS).parquet(f"{work}/alerts").collect())


def expected(days):
    """The same alerts, day by day in memory."""
    found, waits = [], {}
    for day in range(max(days) + 1):
        last = {str(o): s.strip().lower() for o, s in days.get(day, []) if o is not None and s.strip().lower() in ("pending", "completed", "cancelled")}
        for order in [o for o, since in waits.items() if day > since + 7]:
            found.append((order, waits[order], waits.pop(order) + 7))
        for order, status in last.items():
            if status != "pending":
                waits.pop(order, None)
            else:
                waits.setdefault(order, day)
    return sorted(found + [(o, s, s + 7) for o, s in waits.items() if max(days) >= s + 7])


def test_waits_end_by_time_or_by_another_status(spark, workdir):
    days = {0: [("late", "pending"), ("done", "Pending "), ("last day", "pending"), ("again", "pending"), ("twice", "completed"), ("twice", "pending")],
            3: [("done", "completed"), ("late", "returned")],
            7: [("last day", "cancelled"), ("again", "pending")]}
    arrive(spark, f"{workdir}/in", days)
    first = alerts(spark, workdir)
    assert first == [("again", 0, 7), ("late", 0, 7), ("twice", 0, 7)] == expected(days)
    later = {8: [("again", "pending")], 15: [(None, "pending")]}  # a record without an id still moves time on
    arrive(spark, f"{workdir}/in", later)
    assert alerts(spark, workdir) == sorted([*first, ("again", 8, 15)]) == expected(days | later)


def test_alerts_equal_a_day_by_day_count(spark, workdir):
    pick = random.Random(5)
    days = {day: [(pick.randrange(60), pick.choice(["pending", "pending", "pending", "completed", "lost"])) for _ in range(9)] for day in range(0, 40, 2)}
    arrive(spark, f"{workdir}/in", {d: r for d, r in days.items() if d < 21})
    alerts(spark, workdir)
    arrive(spark, f"{workdir}/in", {d: r for d, r in days.items() if d >= 21})
    assert alerts(spark, workdir) == expected(days)


def test_nothing_is_remembered_of_orders_that_no_longer_wait(spark, workdir):
    days = {0: [(i, "pending") for i in range(5)] + [(i, "completed") for i in range(5, 90)], 2: [(0, "completed")], 9: [(1, "pending")]}
    arrive(spark, f"{workdir}/in", days)
    assert alerts(spark, workdir) == expected(days) == [(str(i), 0, 7) for i in range(1, 5)]
    kept = spark.read.schema(stuck_orders.WAITS).parquet(f"{workdir}/checkpoint_waits/turn=0").collect()
    assert sorted((r.order_id or "", r.since) for r in kept) == [("", FIRST + dt.timedelta(9)), ("1", FIRST + dt.timedelta(9))]
