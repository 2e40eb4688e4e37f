"""Continuous raw-to-bronze ingest of order files as they land."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum import schemas
from stratum.plans import bronze
from stratum.sources import landing
from stratum.sources.filelog import FileLog


def start_order_ingest(spark: SparkSession, src: str, bronze_path: str, checkpoint: str, run_id: str,
                       files_per_batch: int = 4, available_now: bool = True) -> StreamingQuery:
    """Stream the lines of order files arriving under ``src`` into bronze.

    Files are read as text with a fixed schema (no inference). Each micro-batch
    types the records, stamps its processing time as the ingest time and the
    load date from the file path, skips files already loaded, and appends the rows
    of the others all at once; a batch re-run after a restart therefore adds
    nothing twice."""
    lines = (spark.readStream.format("text").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch).load(src))
    rows = lines.select(*landing.line_columns(spark, src))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The reader packs many small files by number, the largest together: dealt out anew, the lines
        # keep all tasks busy. They are used for their rows and for the list of files, and read once.
        batch = batch.repartition(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append(batch)
        finally:
            batch.unpersist()

    def append(batch: DataFrame) -> None:
        log = FileLog(spark, bronze_path, schemas.BRONZE_ORDERS)
        new, _ = log.new_files(batch)
        parsed = landing.parse_orders(landing.non_blank(new))
        out = parsed.withColumns({
            "source_file_name": F.col("file_name"),
            "ingestion_timestamp": F.current_timestamp(),
            "load_date": bronze.load_date_column(bronze.FROM_PATH, None, None),
            "pipeline_run_id": F.lit(run_id),
        }).select(*schemas.names(schemas.BRONZE_ORDERS))
        log.append(out, batch, run_id)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
