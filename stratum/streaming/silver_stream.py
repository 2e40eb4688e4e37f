"""Streaming bronze-to-silver and the streamed product lookup.

Files are taken in the order they land, and every row of an earlier batch counts
as arriving before every row of a later one. The state is the set
of order ids seen so far, with their row counts, one folder per batch; a new
row's rank is its rank within the batch plus its id's earlier count, which is
exactly its rank over the whole stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratum import schemas
from stratum.functions import blank_to_null
from stratum.operators.dedup import DEFAULT_HOT_ROWS, hot_keys
from stratum.operators.quality import classify
from stratum.plans import silver
from stratum.sources import storage
from stratum.streaming import state

SEEN = StructType([StructField("order_id", StringType()), StructField("_seen", LongType())])


def classify_batch(spark: SparkSession, batch: DataFrame, seen_root: str, batch_id: int) -> DataFrame:
    orders = batch.select(*silver.BRONZE_ORDER_COLUMNS).withColumns({c: blank_to_null(c) for c in silver.ORDER_KEYS})
    hot = hot_keys(orders, ["order_id"], DEFAULT_HOT_ROWS)[0]
    seen = state.read_before(spark, seen_root, SEEN, batch_id).groupBy("order_id").agg(F.sum("_seen").alias("_seen"))
    # Joined before they are ranked, orders are moved once for both. Rows without an id have no
    # rank and stay out of it, as the join would bring them all together.
    known = silver.rank_orders(orders.where(F.col("order_id").isNotNull()).join(seen, "order_id", "left"), hot=hot)
    known = known.withColumn("dup_rank", (F.col("dup_rank") + F.coalesce(F.col("_seen"), F.lit(0))).cast("int")).drop("_seen")
    unknown = orders.where(F.col("order_id").isNull()).withColumn("dup_rank", F.lit(None).cast("int"))
    return classify(silver.prepare_orders(known.unionByName(unknown)), silver.order_rules())


def start_silver(spark: SparkSession, bronze_src: str, lookup: DataFrame, curated_path: str, rejected_path: str,
                 state_root: str, checkpoint: str, run_id: str, files_per_batch: int = 8) -> StreamingQuery:
    """Curate a stream of bronze order files into curated and rejected tables."""
    stream = (spark.readStream.schema(schemas.BRONZE_ORDERS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(bronze_src))
    seen_root = f"{state_root.rstrip('/')}/seen_ids"

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(spark, batch, seen_root, batch_id).persist()
        accepted = classified.where(F.col("rejection_reason").isNull())
        curated = silver.curate(accepted, lookup, run_id)
        # A load date may span batches: each batch has a folder of its own, which a repeat replaces.
        for rows, path in ((curated, curated_path), (silver.quarantine(classified, run_id), rejected_path)):
            storage.overwrite_partitioned(rows, f"{path.rstrip('/')}/batch={batch_id}", "load_date", dynamic=False)
        ids = (classified.where(F.col("order_id").isNotNull()).groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("_seen")))
        state.write_batch(ids, seen_root, batch_id)
        classified.unpersist()

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


WINNER = StructType([StructField(n, StringType()) for n in
                     ["product_id", "product_name", "category", "brand", "load_date", "source_file_name"]])


def start_product_lookup(spark: SparkSession, bronze_src: str, state_root: str, checkpoint: str,
                         files_per_batch: int = 8) -> StreamingQuery:
    """Maintain the first complete record per product id from streamed bronze
    product files; a winner, once set, is never replaced."""
    stream = (spark.readStream.schema(schemas.BRONZE_PRODUCTS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(bronze_src))
    root = f"{state_root.rstrip('/')}/product_winners"

    def process(batch: DataFrame, batch_id: int) -> None:
        keep = [f.name for f in WINNER.fields]
        candidates = silver.product_lookup(batch, keep=keep)
        known = state.read_before(spark, root, WINNER, batch_id).select("product_id")
        state.write_batch(candidates.join(known, "product_id", "left_anti"), root, batch_id)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def product_winners(spark: SparkSession, state_root: str) -> DataFrame:
    return state.read_all(spark, f"{state_root.rstrip('/')}/product_winners", WINNER)
