"""Streaming cleaning of ocean readings as they are loaded."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reefline.operators import readings as R
from reefline.operators.readings import CLEAN_SCHEMA, QUARANTINE_SCHEMA
from reefline.session import new_run_dir
from reefline.sources.tables import OCEAN_READINGS
from reefline.streaming.sinks import read_appended, source_glob, write_batch_once

def start_clean_readings_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Start the stream: deduplicate by reading_id, classify, write clean and quarantine.

    Deduplication keeps every seen reading_id in the checkpointed state, so a
    copy delivered months later is still dropped; no watermark applies, so
    readings with old observation dates are accepted.
    """
    reader = spark.readStream.schema(OCEAN_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    classified = R.classify_readings(reader.parquet(source).dropDuplicates(["reading_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_once(R.clean_rows(batch), f"{out_dir}/clean", batch_id)
            write_batch_once(R.quarantine_rows(batch), f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/clean", CLEAN_SCHEMA)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings log read as a stream; returns the clean table it wrote."""
    run = new_run_dir(spark, "stream_clean_readings")
    query = start_clean_readings_stream(spark, source_glob(data_dir, "ocean_readings"),
                                        f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    return clean_table(spark, f"{run}/out")
