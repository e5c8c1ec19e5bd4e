"""What the readings say about each reef site over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reefline.session import materialize

#: Weeks whose heat adds up, the current one included.
HEAT_WEEKS = 12
#: Degrees above a site's warmest month from which a week counts; just under 1, against rounding.
HOTSPOT = 0.999999


def heat_stress(clean: DataFrame) -> DataFrame:
    """Degree heating weeks of every site and week (Monday to Sunday) with a reading.

    ``baseline`` is the highest of a site's calendar-month means.  A week at
    least 1 degree above it is a hotspot, and ``heating_weeks`` adds up the
    hotspots of the last 12 calendar weeks; weeks without readings add 0.

    Readings are summed by site, week and month first, with map-side
    combining.  All further steps work on that table, where even the busiest
    site has a few rows for each week.
    """
    parts = materialize(clean.groupBy("site_name", F.date_trunc("week", "obs_date").cast("date").alias("week_start"), "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_bleached"), F.sum("sst").alias("sst")))
    months = parts.groupBy("site_name", "month").agg((F.sum("sst") / F.sum("n")).alias("mean"))
    baselines = months.groupBy("site_name").agg(F.max("mean").alias("baseline"))
    weeks = parts.groupBy("site_name", "week_start").agg(
        F.sum("n").alias("n_readings"), F.sum("n_bleached").alias("n_bleached"), (F.sum("sst") / F.sum("n")).alias("mean_sst"))
    above = F.col("mean_sst") - F.col("baseline")
    # Days since a Monday, so that the window spans calendar weeks and not rows.
    number = F.datediff("week_start", F.lit("1970-01-05").cast("date"))
    last_weeks = Window.partitionBy("site_name").orderBy(number).rangeBetween(-7 * (HEAT_WEEKS - 1), 0)
    return weeks.join(baselines, "site_name").select(
        "site_name", "week_start", "n_readings", "n_bleached", "mean_sst", "baseline",
        F.sum(F.when(above >= HOTSPOT, above).otherwise(0.0)).over(last_weeks).alias("heating_weeks"))


def nearest_readings(photos: DataFrame, clean: DataFrame) -> DataFrame:
    """Each photo with its own site's reading nearest in time, before or after.

    ``photos`` holds ``site_name`` and ``shot_date`` beside its other columns,
    which are kept.  Ties go to the earlier day, then to the smallest
    ``reading_id``.  Adds ``reading_id``, ``days_apart`` (negative when the
    reading is older) and ``reading_label``, null for a site without readings.

    Days are matched, not rows: a site has one candidate for each day it was
    read and one question for each day it was photographed, so its timeline is
    as long as the survey took, however many readings and photos it has.
    """
    read = clean.groupBy("site_name", F.col("obs_date").alias("day")).agg(
        F.min(F.struct("reading_id", "label")).alias("reading")).withColumn("found", F.struct("day", "reading"))
    asked = photos.select("site_name", F.col("shot_date").alias("day")).distinct()
    timeline = asked.join(read, ["site_name", "day"], "full")
    by_day = Window.partitionBy("site_name").orderBy("day")
    before = F.last("found", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("found", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    both = timeline.select("site_name", "day", before.alias("before"), after.alias("after"))
    is_later = F.col("before").isNull() | (F.datediff("after.day", "day") < F.datediff("day", "before.day"))
    nearest = both.select("site_name", F.col("day").alias("shot_date"),
                          F.when(is_later, F.col("after")).otherwise(F.col("before")).alias("found"))
    return photos.join(nearest, ["site_name", "shot_date"], "left").select(
        *[photos[c] for c in photos.columns], F.col("found.reading.reading_id").alias("reading_id"),
        F.datediff("found.day", photos["shot_date"]).alias("days_apart"), F.col("found.reading.label").alias("reading_label"))
