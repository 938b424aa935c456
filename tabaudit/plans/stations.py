"""Jobs for people who maintain stations: outages, drifting sensors, the curated hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.functions.timeparse import hour_start, measurement_time, parse_mdy_date
from tabaudit.operators.dedup import latest_per_key
from tabaudit.plans.air import RANGE_FLAGS, SENTINEL, STATIONS, check_suite, readings
from tabaudit.plans.common import dataset_output, load
from tabaudit.plans.exports import air_csv_ingest
from tabaudit.sources.tables import fresh_path, write_table

# What one sensor block measures; it fails as a whole.
SENSOR_BLOCK = ("sensor_co", "sensor_o3", "temperature", "rel_humidity", "abs_humidity")
HOURLY_MEANS = ("co_gt", "c6h6_gt", "nox_gt", "no2_gt", "temperature", "rel_humidity")
EXPORTED = ("co_gt", "nmhc_gt", "c6h6_gt", "nox_gt", "no2_gt", "temperature", "rel_humidity", "abs_humidity")


def _measured_at():
    return measurement_time(F.col("reading_date"), F.col("reading_time"))


def sensor_agreement_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and mean difference of the two carbon-monoxide instruments, per station and month."""
    co, sensor = F.col("co_gt"), F.col("sensor_co")
    finite = (co != SENTINEL) & ~F.isnan(co) & (F.abs(co) != float("inf"))
    pairs = (
        readings(spark, data_dir)
        .withColumn("month", F.trunc(parse_mdy_date(F.col("reading_date")), "month"))
        .where(F.col("month").isNotNull() & finite & (sensor != SENTINEL))
    )
    spread = F.stddev_pop(co) * F.stddev_pop(sensor)
    constant = (F.min(co) == F.max(co)) | (F.min(sensor) == F.max(sensor))
    return pairs.groupBy("station_id", "month").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.when(~constant, F.try_divide(F.covar_pop(co, sensor), spread)).alias("co_correlation"),
        F.avg(sensor - co).alias("mean_difference"),
    )


def _runs(states: DataFrame, within: list[str]) -> DataFrame:
    """Neighbouring ``states`` (start, end, n_times, down) that agree, joined into one each."""
    in_order = Window.partitionBy(*within).orderBy("start")
    changed = F.when(F.lag("down").over(in_order) == F.col("down"), 0).otherwise(1)
    return (
        states.withColumn("_changed", changed)
        .withColumn("_run", F.sum("_changed").over(in_order))
        .groupBy(*within, "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_times").alias("n_times"), F.first("down").alias("down"))
        .drop("_run")
    )


def station_outage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage of a station's sensor block: first and last time down, and when it was back.

    Runs are found within each month first, so that a station with very many
    readings is spread over tasks; only the runs are put in order per station.
    """
    missing = [F.col(c).isNull() | (F.col(c) == SENTINEL) for c in SENSOR_BLOCK]
    down = missing[0]
    for other in missing[1:]:
        down = down & other
    times = (
        readings(spark, data_dir)
        .select("station_id", _measured_at().alias("start"), down.alias("down"))
        .where(F.col("start").isNotNull())
        .groupBy("station_id", "start")
        .agg(F.bool_and("down").alias("down"))
        .select("station_id", F.trunc("start", "month").alias("month"), "start", F.col("start").alias("end"), F.lit(1).alias("n_times"), "down")
    )
    runs = _runs(_runs(times, ["station_id", "month"]), ["station_id"])
    back = F.lead("start").over(Window.partitionBy("station_id").orderBy("start"))
    return (
        runs.withColumn("back_at", back)
        .where("down")
        .select("station_id", F.col("start").alias("outage_start"), F.col("end").alias("outage_end"), "n_times", "back_at")
    )


def air_curated_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of each registered station's current, cleaned readings (written).

    Readings without a measurement time or of an unknown station are written
    beside it with their reason, to ``air_curated_quarantine``.
    """
    registered = load(spark, data_dir, STATIONS).select(F.col("station_id").alias("_known")).distinct()
    current = check_suite(latest_per_key(readings(spark, data_dir), "reading_id", "received_at"))
    judged = (
        current.withColumn("hour_start", hour_start(_measured_at()))
        .join(registered, F.col("station_id") == F.col("_known"), "left")
        .withColumn("reason", F.when(F.col("hour_start").isNull(), "no measurement time").when(F.col("_known").isNull(), "unknown station"))
        .drop("_known")
    )
    judged = write_table(judged, fresh_path(spark, "judged-readings"))  # both outputs start from it
    write_table(judged.where("reason is not null").drop("hour_start"), dataset_output(spark, "air_curated_quarantine", data_dir))
    failing = F.greatest(*[F.coalesce(~F.col(flag), F.lit(False)).cast("int") for flag in RANGE_FLAGS])
    hourly = (
        judged.where("reason is null")
        .groupBy("station_id", "hour_start")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum(failing).alias("n_failing"),
            *[F.avg(F.when(~F.isnan(c), F.col(c))).alias(f"{c}_mean") for c in HOURLY_MEANS],
        )
    )
    return write_table(hourly, dataset_output(spark, "air_curated_hourly", data_dir))


def air_export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that a station never delivered, filled from its CSV exports (written).

    Of several lines for one hour, the first line of the first file counts.
    """
    hour = hour_start(_measured_at()).alias("hour_start")
    measures = [F.when(F.col(c) != SENTINEL, F.col(c)).alias(c) for c in EXPORTED]
    exported = (
        air_csv_ingest(spark, data_dir)
        .select("station_id", hour, F.struct("file_name", "line_no", *measures).alias("line"))
        .where("station_id is not null and hour_start is not null")
        .groupBy("station_id", "hour_start")
        .agg(F.min("line").alias("line"))
    )
    delivered = readings(spark, data_dir).select("station_id", hour).distinct()
    recovered = exported.join(delivered, ["station_id", "hour_start"], "left_anti")
    filled = recovered.select("station_id", "hour_start", *[f"line.{c}" for c in EXPORTED], "line.file_name", "line.line_no")
    return write_table(filled, dataset_output(spark, "air_export_backfill", data_dir))
