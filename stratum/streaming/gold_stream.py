"""Streaming silver-to-gold: daily category sales kept current as curated
orders arrive, with exact distinct order counts.

Distinct counts cannot be merged from per-batch counts, so the state holds one
row per (order_date, category, order_id, batch) with that batch's unit and
revenue sums, in a table partitioned by order date. Each batch reads the state
of the order dates it touches (partition-pruned by a semi-join), replaces its
own rows there, rewrites only those dates' state and gold partitions, and
leaves every other date alone. A batch re-run after a restart replaces its own
earlier contribution instead of adding it twice. With a lateness cutoff, rows
older than the cutoff are ignored, so order dates before the newest load date
minus the cutoff are never read or rewritten again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from stratum import schemas
from stratum.operators.aggregates import countable_rows, round_half_up
from stratum.session import checkpoint_root
from stratum.sources import filesystem, storage
from stratum.streaming import state

STATE = StructType([StructField("category", StringType()), StructField("order_id", StringType()),
                    StructField("batch", LongType()), StructField("quantity", LongType()),
                    StructField("amount", DoubleType()), StructField("order_date", DateType())])

HORIZON = StructType([StructField("first_open", StringType())])


def _gold(state_rows: DataFrame) -> DataFrame:
    return state_rows.groupBy("order_date", "category").agg(
        F.count_distinct("order_id").cast("int").alias("total_orders"),
        F.sum("quantity").cast("int").alias("total_quantity"),
        round_half_up(F.sum("amount")).alias("total_sales"))


def start_category_sales(spark: SparkSession, curated_src: str, gold_path: str, state_root: str,
                         checkpoint: str, files_per_batch: int = 8,
                         max_lateness_days: int | None = None) -> StreamingQuery:
    """Keep gold category sales current from a stream of curated order files.

    With ``max_lateness_days``, rows without a load date or arriving more than
    that many days after their order day are ignored. Load dates must then arrive in
    order: what is remembered of an order day is dropped once a load has arrived that
    is too late for it, and rows of that day no longer count."""
    stream = (spark.readStream.schema(schemas.CURATED_ORDERS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(curated_src))
    state_path = f"{state_root.rstrip('/')}/open_groups"
    horizon_path = f"{state_root.rstrip('/')}/horizon"
    checkpoint_root(spark)

    def closed_days(batch_id: int) -> tuple[str | None, list[str]]:
        """The first order day still open, and the days that the batch before last has closed.
        A batch closes no day for itself, so it can be run again."""
        first = [state.read_before(spark, horizon_path, HORIZON, b).agg(F.max("first_open")).first()[0] for b in (batch_id - 1, batch_id)]
        held = sorted(n.split("=")[1] for n in filesystem.names(spark, state_path) if n.startswith("order_date="))
        return first[1], [d for d in held if first[1] and (first[0] or "") <= d < first[1]]

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, closed = countable_rows(batch), []
        if max_lateness_days is not None:
            load_day = F.try_to_date(F.col("load_date"), "yyyy-MM-dd")
            rows = rows.where(load_day.isNotNull()
                              & (F.datediff(load_day, F.col("order_date")) <= max_lateness_days))
            state.write_batch(rows.agg(F.date_sub(F.max(load_day), max_lateness_days).cast("string").alias("first_open")), horizon_path, batch_id)
            first_open, closed = closed_days(batch_id)
            if first_open:
                rows = rows.where(F.col("order_date") >= first_open)
        mine = (rows.groupBy("order_date", "category", "order_id")
                .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.sum("order_amount").alias("amount"))
                .withColumn("batch", F.lit(batch_id).cast("bigint"))
                .select(*[f.name for f in STATE.fields])).persist()
        touched = mine.select("order_date").distinct()
        previous = (storage.read_layer(spark, state_path, STATE, missing_ok=True)
                    .join(touched, "order_date", "left_semi")
                    .where(F.col("batch") != batch_id))
        # The merged state replaces partitions it was read from, so its lineage
        # is cut with a reliable checkpoint in the shared checkpoint folder first.
        merged = previous.unionByName(mine).checkpoint(eager=True)
        # One row without an order takes the place of all that was remembered of a closed day.
        emptied = spark.createDataFrame([(d,) for d in closed], "order_date string").select(
            *(F.col(f.name).cast(f.dataType) if f.name == "order_date" else F.lit(None).cast(f.dataType).alias(f.name) for f in STATE))
        storage.overwrite_partitioned(merged.unionByName(emptied), state_path, "order_date", dynamic=True)
        storage.overwrite_partitioned(_gold(merged), gold_path, "order_date", dynamic=True)
        mine.unpersist()

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
