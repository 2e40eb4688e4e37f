"""Alerts on orders that stay pending, from the stream of bronze order records.

What is remembered of an order is the day since which it waits. It is gone once the wait has
ended, so the state grows with the orders that wait now, not with those ever seen. Days are
load dates: the newest one seen is the time. Each batch writes the waits it leaves in place
of those that the batch before last left; the last batch's stay, in case one is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stratum import schemas
from stratum.plans import silver
from stratum.streaming import state

ALERTS = "order_id string, pending_since date, alert_date date"
# The open waits, and one row without an order for the newest day seen.
WAITS = StructType([StructField("order_id", StringType()), StructField("since", DateType())])


def _waits_over_days(records: Column, days: int) -> Column:
    """From an order's (day, pending) records in ascending order: ``since``, the day on which
    a wait began that is still open, and ``stuck``, the days on which those began that took too long."""
    nothing = F.struct(F.lit(None).cast("date").alias("since"), F.array().cast("array<date>").alias("stuck"))

    def step(so_far: Column, record: Column) -> Column:
        over = F.coalesce(record.day > F.date_add(so_far.since, days), F.lit(False))
        still_open = F.when(~over, so_far.since)
        return F.struct(F.when(record.pending, F.coalesce(still_open, record.day)).alias("since"),
                        F.when(over, F.array_append(so_far.stuck, so_far.since)).otherwise(so_far.stuck).alias("stuck"))

    return F.aggregate(records, nothing, step)


def order_waits(records: DataFrame, open_waits: DataFrame, before: dt.date | None, now: dt.date | None,
                days: int = 7) -> DataFrame:
    """``order_id``, ``since`` and ``stuck`` of the orders that wait at the end of the day
    ``now`` or whose wait has reached ``days`` days, from the bronze records of the days
    after ``before`` and the waits open then.

    A wait begins on the first load date that leaves an order pending, and ends without an
    alert if another status arrives up to the day of the alert. Records without an order id
    or with an unknown status don't count."""
    known = (silver.prepare_orders(records).where(F.col("order_id").isNotNull() & F.col("status_std").isin(silver.ALLOWED_STATUSES))
             .where(F.lit(True) if before is None else F.col("day") > F.lit(before)))
    arrival = F.struct(*silver.ARRIVAL, *silver.ORDER_TIE_BREAK)
    arrived = known.select("order_id", "day", (F.col("status_std") == "pending").alias("pending"), arrival.alias("arrival"))
    # An open wait counts as a pending record of the day on which it began.
    waiting = open_waits.select("order_id", F.col("since").alias("day"), F.lit(True).alias("pending"),
                                F.lit(None).cast(arrived.schema["arrival"].dataType).alias("arrival"))
    # Dealt out by order once, for both groupings.
    daily = (arrived.unionByName(waiting).repartition("order_id").groupBy("order_id", "day")
             .agg(F.max(F.struct("arrival", "pending")).alias("last")))
    found = daily.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("day", F.col("last.pending").alias("pending")))).alias("records"))
    found = found.select("order_id", _waits_over_days(F.col("records"), days).alias("waits")).select("order_id", "waits.*")
    due = F.date_add("since", days) <= F.lit(now)
    return found.select("order_id", F.when(~due, F.col("since")).alias("since"),
                        F.when(due, F.array_append("stuck", F.col("since"))).otherwise(F.col("stuck")).alias("stuck")
                        ).where("since is not null or size(stuck) > 0")


def start_stuck_order_alerts(spark: SparkSession, bronze_src: str, alerts_path: str, checkpoint: str,
                             days: int = 7, files_per_batch: int = 8) -> StreamingQuery:
    """Append an alert to ``alerts_path`` for each order that stays pending for ``days`` days.

    Load dates must arrive in order, each in one file. Those that are no date are ignored. A
    batch that is repeated after a restart replaces its alerts, so none is raised twice."""
    day = F.try_to_date(F.col("load_date"), "yyyy-MM-dd")
    stream = (spark.readStream.schema(schemas.BRONZE_ORDERS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(bronze_src).select(*silver.RAW_ORDER_COLUMNS, *silver.ARRIVAL, day.alias("day")).where("day is not null"))
    waits_path = f"{checkpoint.rstrip('/')}_waits"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.createDataFrame([], WAITS)
        if batch_id:
            earlier = spark.read.schema(WAITS).parquet(f"{waits_path}/turn={(batch_id - 1) % 2}")
        before = earlier.where("order_id is null").agg(F.max("since")).first()[0]
        now = max((d for d in (before, batch.agg(F.max("day")).first()[0]) if d), default=None)
        waits = order_waits(batch, earlier.where("order_id is not null"), before, now, days).persist()
        alerts = waits.select("order_id", F.explode("stuck").alias("pending_since"))
        state.write_batch(alerts.withColumn("alert_date", F.date_add("pending_since", days)), alerts_path, batch_id)
        left = waits.where("since is not null").select("order_id", "since")
        left.unionByName(spark.createDataFrame([(None, now)], WAITS)).write.mode("overwrite").parquet(f"{waits_path}/turn={batch_id % 2}")
        waits.unpersist()

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return state.read_all(spark, alerts_path, StructType.fromDDL(ALERTS))
