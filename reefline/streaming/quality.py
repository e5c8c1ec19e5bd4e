"""Per-site reading quality kept current from the readings stream.

A live survey loader is watched by two checkpointed streaming queries over the
same delivery log:

- deliveries: rows delivered per site (every copy counts);
- readings: distinct readings per site, and how many of them are clean,
  quarantined and bleached.  Each ``reading_id`` is counted once: the query
  deduplicates in its state, so a copy delivered months later is not counted
  again.

Both are streaming aggregations by site in update mode: the per-site state is
small (one row per site), partial counts are combined before the shuffle, and
each micro-batch writes only the sites it changed, once per batch id.  Joining
the latest row per site of the two tables gives the same report as the batch
``site_quality`` over everything delivered so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefline.operators import readings as R
from reefline.session import new_run_dir
from reefline.sources.tables import OCEAN_READINGS
from reefline.streaming.sinks import read_latest, source_glob, write_batch_once

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("site_name", T.StringType()), T.StructField("rows", T.LongType()),
])
READINGS_SCHEMA = T.StructType([
    T.StructField("site_name", T.StringType()), T.StructField("readings", T.LongType()),
    T.StructField("clean", T.LongType()), T.StructField("quarantined", T.LongType()),
    T.StructField("bleached", T.LongType()),
])


@dataclass
class SiteQualityStreams:
    """The two running queries; ``awaitTermination`` waits for both."""

    deliveries: StreamingQuery
    readings: StreamingQuery

    def awaitTermination(self) -> None:
        self.deliveries.awaitTermination()
        self.readings.awaitTermination()

    def stop(self) -> None:
        self.deliveries.stop()
        self.readings.stop()


def _start(counts: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_site_quality_streams(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> SiteQualityStreams:
    """Start the deliveries and readings queries, each with its own checkpoint."""
    def read() -> DataFrame:
        reader = spark.readStream.schema(OCEAN_READINGS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    deliveries = read().groupBy("site_name").agg(F.count(F.lit(1)).alias("rows"))
    clean = F.col("reason").isNull()
    readings = (R.classify_readings(read().dropDuplicates(["reading_id"]))
                .groupBy("site_name").agg(
                    F.count(F.lit(1)).alias("readings"),
                    F.count_if(clean).alias("clean"),
                    F.count_if(~clean).alias("quarantined"),
                    F.count_if(clean & (F.col("label") == 1)).alias("bleached")))
    return SiteQualityStreams(
        _start(deliveries, f"{out_dir}/deliveries", f"{checkpoint}/deliveries", available_now),
        _start(readings, f"{out_dir}/readings", f"{checkpoint}/readings", available_now))


def site_quality_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current report: per site, rows, readings, clean, quarantined, bleached."""
    deliveries = read_latest(spark, f"{out_dir}/deliveries", DELIVERIES_SCHEMA, ["site_name"])
    readings = read_latest(spark, f"{out_dir}/readings", READINGS_SCHEMA, ["site_name"])
    # Both sides hold one row per site, so the join cannot fan out.
    return deliveries.join(readings, "site_name").select(
        "site_name", "rows", "readings", "clean", "quarantined", "bleached")


def stream_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site reading quality kept current from the readings log read as a stream."""
    run = new_run_dir(spark, "stream_site_quality")
    streams = start_site_quality_streams(spark, source_glob(data_dir, "ocean_readings"),
                                         f"{run}/out", f"{run}/checkpoint")
    streams.awaitTermination()
    return site_quality_table(spark, f"{run}/out")
