"""Data-quality jobs over hourly and minute air-quality readings.

The readings table holds one row per measurement delivery:
``reading_id, station_id, reading_date (M/D/YYYY text), reading_time
(HH:MM:SS text)``, the pollutant and weather columns, and ``received_at``.
Missing values are written as ``-200``; "cleaned" below means that code has
been turned into NULL in every numeric column.  Every job reads the whole
table; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.functions.columns import describe_schema, select_by_type
from tabaudit.functions.predicates import count_where, in_levels, in_range
from tabaudit.functions.timeparse import measurement_time, parse_mdy_date, seconds_between
from tabaudit.operators.checks import LevelsCheck, MissingCheck, RangeCheck, apply_checks, outcome, sample_outcomes
from tabaudit.operators.cleaning import nullify_sentinels
from tabaudit.operators.dedup import distinct_rows, latest_per_key, version_report
from tabaudit.operators.summaries import (
    approx_distinct,
    approx_quantiles,
    extrema,
    flag_counts,
    frequencies,
    merge_summaries,
    missing_report,
)
from tabaudit.plans.common import dataset_output, load
from tabaudit.sources.snapshots import BucketTable
from tabaudit.sources.tables import write_table

READINGS = "air_readings"
STATIONS = "stations"
# Code the analysers write for a missing value.
SENTINEL = -200
# Measurement days the date check accepts.
ALLOWED_DATES = ("3/10/2021", "3/11/2021", "3/12/2021")
# Measured quantities (every numeric column except the ids).
MEASURES = (
    "co_gt",
    "nmhc_gt",
    "c6h6_gt",
    "nox_gt",
    "no2_gt",
    "sensor_co",
    "sensor_o3",
    "temperature",
    "rel_humidity",
    "abs_humidity",
)

# The standard check suite on cleaned readings, in flag order.
CHECK_SUITE = (
    RangeCheck("temperature", 0, 40),
    RangeCheck("c6h6_gt", lower=0),
    RangeCheck("rel_humidity", upper=80),
    LevelsCheck("reading_date", ALLOWED_DATES),
    MissingCheck("nmhc_gt"),
)
RANGE_FLAGS = ("temperature_in_range", "c6h6_gt_in_range", "rel_humidity_in_range")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table as delivered."""
    return load(spark, data_dir, READINGS)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings with -200 turned into NULL in every numeric column (not written)."""
    return nullify_sentinels(readings(spark, data_dir), SENTINEL)


def check_suite(df: DataFrame) -> DataFrame:
    """Clean a readings frame and append the five suite flags (one projection)."""
    return apply_checks(nullify_sentinels(df, SENTINEL), CHECK_SUITE, strict=True)


def suite_flags() -> dict:
    """The suite's flag expressions, to evaluate over cleaned readings."""
    return {c.flag_name(): c.expr() for c in CHECK_SUITE}


# --- cleaning and row checks -------------------------------------------------


def air_sentinel_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings with -200 turned into NULL in every numeric column."""
    return write_table(cleaned(spark, data_dir), dataset_output(spark, "air_sentinel_clean", data_dir))


def air_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned readings with the five suite flags appended."""
    flagged = check_suite(readings(spark, data_dir))
    return write_table(flagged, dataset_output(spark, "air_check_suite", data_dir))


def temperature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with ``temperature_in_range`` (0 to 40, both inclusive)."""
    return apply_checks(cleaned(spark, data_dir), [RangeCheck("temperature", 0, 40)], strict=True)


def benzene_lower_bound_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with ``c6h6_gt_in_range`` (at least 0, no upper bound)."""
    return apply_checks(cleaned(spark, data_dir), [RangeCheck("c6h6_gt", lower=0)], strict=True)


def humidity_upper_bound_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with ``rel_humidity_in_range`` (at most 80, no lower bound)."""
    return apply_checks(cleaned(spark, data_dir), [RangeCheck("rel_humidity", upper=80)], strict=True)


def date_levels_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as given with ``reading_date_in_levels`` for the allowed days."""
    return apply_checks(readings(spark, data_dir), [LevelsCheck("reading_date", ALLOWED_DATES)], strict=True)


def hydrocarbon_missing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with ``nmhc_gt_is_missing``."""
    return apply_checks(cleaned(spark, data_dir), [MissingCheck("nmhc_gt")], strict=True)


def text_range_check_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """A range check aimed at the text column ``reading_date`` leaves the table unchanged.

    The misfit is found from the schema, logged, and no flag is added.
    """
    return apply_checks(readings(spark, data_dir), [RangeCheck("reading_date", 0, 10)])


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the numeric columns of the readings, in schema order."""
    return select_by_type(readings(spark, data_dir), "numeric")


def air_outcome_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to two example rows for each outcome of a missing-then-range check.

    Outcomes of ``temperature`` after cleaning: missing, pass (0 to 35) and
    fail; the examples are the first rows by ``(reading_id, received_at)``.
    One scan; each task keeps at most two rows per outcome before the shuffle.
    """
    checked = apply_checks(
        cleaned(spark, data_dir),
        [MissingCheck("temperature"), RangeCheck("temperature", 0, 35)],
        strict=True,
    )
    sample = sample_outcomes(
        checked,
        outcome(F.col("temperature_in_range"), F.col("temperature")),
        order_by=[F.col("reading_id"), F.col("received_at")],
        n=2,
    )
    return sample.select("reading_id", "reading_date", "temperature", "temperature_is_missing", "temperature_in_range")


def rows_failing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings whose temperature fails 0 to 40; NULL temperature is neither.

    ``temperature IS NOT NULL`` on the raw column reaches the parquet scan.
    The range test itself stays on the cleaned value: pushing it down as
    ``< 0 OR > 40`` could let file statistics, which leave NaN out, skip
    row groups holding NaN readings that do fail the check.
    """
    raw = readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    return nullify_sentinels(raw, SENTINEL).filter(~in_range(F.col("temperature"), 0, 40))


def rows_in_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings (as given) measured on one of the allowed days, exact text match."""
    return readings(spark, data_dir).filter(F.col("reading_date").isin(list(ALLOWED_DATES)))


def rows_missing_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings without a temperature (NULL or -200 before cleaning).

    The test is written on the raw column so the parquet scan receives it
    (``IsNull`` or ``EqualTo -200``) and skips row groups that cannot match.
    """
    raw = readings(spark, data_dir)
    missing = raw.filter(F.col("temperature").isNull() | (F.col("temperature") == F.lit(SENTINEL)))
    return nullify_sentinels(missing, SENTINEL)


def missing_rows_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings missing carbon monoxide, then readings missing nitrogen oxides, duplicates kept."""
    df = cleaned(spark, data_dir).select("reading_id", "received_at", "co_gt", "nox_gt")
    return df.filter(F.col("co_gt").isNull()).unionByName(df.filter(F.col("nox_gt").isNull()))


def distinct_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct measurement-date text with its allowed-days flag."""
    df = readings(spark, data_dir)
    return df.select(
        "reading_date", in_levels(F.col("reading_date"), ALLOWED_DATES).alias("reading_date_in_levels")
    ).distinct()


def nulls_first_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned readings by hydrocarbons, missing values on top."""
    df = apply_checks(cleaned(spark, data_dir), [MissingCheck("nmhc_gt")], strict=True)
    return (
        df.orderBy(F.col("nmhc_gt").asc_nulls_first(), F.col("reading_id"), F.col("received_at"))
        .limit(5)
        .select("nmhc_gt_is_missing", "nmhc_gt", "reading_id")
    )


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five readings by ``(reading_id, received_at)``."""
    return readings(spark, data_dir).orderBy("reading_id", "received_at").limit(5)


def key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id, time and temperature columns of every reading, in that order."""
    return readings(spark, data_dir).select("reading_id", "received_at", "station_id", "temperature")


# --- summaries ---------------------------------------------------------------


def air_minmax_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: min and max of every numeric column, -200 codes included."""
    return extrema(readings(spark, data_dir))


def air_minmax_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of every numeric column per measurement-date text, in one aggregate."""
    return extrema(readings(spark, data_dir), by="reading_date")


def air_minmax_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: min and max temperature over all readings as given."""
    return extrema(readings(spark, data_dir), "temperature")


def air_minmax_one_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max temperature per station, as given."""
    return extrema(readings(spark, data_dir), "temperature", by="station_id")


def merge_grouped_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date temperature and humidity extrema computed apart, joined on the date."""
    df = readings(spark, data_dir)
    return merge_summaries(
        extrema(df, "temperature", by="reading_date"),
        extrema(df, "rel_humidity", by="reading_date"),
        on="reading_date",
    )


def air_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the measurement-date text, sorted, NULL first."""
    return frequencies(readings(spark, data_dir), "reading_date")


def schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(position, column_name, data_type)`` of the readings table."""
    return describe_schema(readings(spark, data_dir))


def column_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, -200 codes, NaN and missing share of each numeric column."""
    return missing_report(readings(spark, data_dir), SENTINEL)


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column (exact for small cardinalities)."""
    return approx_distinct(readings(spark, data_dir))


def approx_quantiles_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th, 50th and 95th percentiles of each measured quantity after cleaning."""
    return approx_quantiles(cleaned(spark, data_dir), MEASURES)


def station_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date text: rows, then min, max and mean of four quantities."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in ("temperature", "rel_humidity", "co_gt", "no2_gt"):
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), F.avg(c).alias(f"{c}_mean")]
    return cleaned(spark, data_dir).groupBy("station_id", "reading_date").agg(*aggs)


def station_check_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """True, false and NULL counts of each suite check per station, with the pass share."""
    df = cleaned(spark, data_dir)
    counts = flag_counts(df, suite_flags(), by=["station_id"])
    share = F.try_divide(F.col("n_true").cast("double"), (F.col("n_true") + F.col("n_false")).cast("double"))
    return counts.withColumn("pass_share", share)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: how many readings have a known measurement time and how late they came."""
    df = readings(spark, data_dir)
    measured = measurement_time(F.col("reading_date"), F.col("reading_time"))
    delay = seconds_between(F.col("received_at"), measured)
    return (
        df.select("station_id", delay.alias("delay"))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("delay").alias("n_timed"),
            count_where(F.col("delay") > 3600).alias("n_late_hour"),
            count_where(F.col("delay") > 86400).alias("n_late_day"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose date is NULL (``null``) or not a real strict M/D/YYYY day (``format``)."""
    df = readings(spark, data_dir)
    problem = F.when(F.col("reading_date").isNull(), F.lit("null")).when(
        parse_mdy_date(F.col("reading_date"), strict=True).isNull(), F.lit("format")
    )
    return df.select("reading_id", "station_id", "reading_date", "received_at", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def station_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids of readings that the station registry does not know.

    Readings are aggregated per station first (partial aggregation absorbs a
    hot station), so the anti-join only sees one row per station id.
    """
    per_station = (
        readings(spark, data_dir)
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    known = load(spark, data_dir, STATIONS).select("station_id")
    return per_station.join(known, "station_id", "left_anti")


# --- duplicates and versions ---------------------------------------------------


def air_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with identical repeated rows removed; redeliveries kept.

    Identical rows share their reading id, so only ids that occur more than
    once are de-duplicated in full.
    """
    return distinct_rows(readings(spark, data_dir))


def air_readings_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the readings into the current table: one row per id, latest delivery wins.

    Merging is idempotent, so re-applying a batch leaves the table unchanged,
    and later batches rewrite only the buckets of their readings.
    """
    path = table_path or dataset_output(spark, "air_readings_upsert", data_dir)
    return BucketTable(spark, path).merge(readings(spark, data_dir), key="reading_id", order_col="received_at")


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading id, the latest delivery (no stored table)."""
    return latest_per_key(readings(spark, data_dir), "reading_id", "received_at")


def reading_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids delivered in two or more versions, when, and which columns changed.

    Deliveries of a reading that arrived at the same instant are identical
    copies, so only ids with more than one arrival time are examined in full.
    """
    return version_report(readings(spark, data_dir), "reading_id", "received_at", time_identifies_version=True)



def flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with the five suite flags, chained in one projection (not written)."""
    return check_suite(readings(spark, data_dir))


def wrapped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings passed through the fluent wrapper and handed back unchanged."""
    from tabaudit.audit import Audit

    return Audit(readings(spark, data_dir)).df


def date_counts_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date frequency table copied to pandas (row-capped) and loaded back."""
    from tabaudit.sources.pandas_io import from_pandas, to_pandas

    counts = air_date_counts(spark, data_dir)
    return from_pandas(spark, to_pandas(counts), schema=counts.schema)


def station_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measurement day: how many of the 24 hours delivered a reading.

    Uses the parsed UTC measurement time (readings without one are left out)
    and counts each hour once however many readings it has, so a station that
    reports every minute and one that reports hourly both reach 24.  The
    distinct (station, day, hour) triples are found with partial aggregation
    before the shuffle, so a minute-level station adds no skew.
    """
    seconds = F.unix_seconds(measurement_time(F.col("reading_date"), F.col("reading_time")))
    hours = (
        readings(spark, data_dir)
        .select(
            "station_id",
            F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).alias("day"),
            F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int").alias("hour"),
        )
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    return hours.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("n_hours"),
        (F.count(F.lit(1)) / F.lit(24.0)).alias("coverage"),
    )
