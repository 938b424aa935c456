"""Series derived from station readings: gaps closed, months restated, carbon monoxide estimated, neighbours compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabaudit.functions.timeparse import measurement_time, parse_mdy_date
from tabaudit.operators.cleaning import nullify_sentinels
from tabaudit.operators.dedup import distinct_rows, latest_per_key
from tabaudit.operators.nearest import nearest_places
from tabaudit.plans.air import SENTINEL, STATIONS, readings
from tabaudit.plans.common import load
from tabaudit.plans.stations import HOURLY_MEANS, air_curated_hourly

RESTATED = ("temperature", "co_gt", "no2_gt")
PREDICTORS = ("sensor_co", "temperature", "rel_humidity")


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def fill_hours(hourly: DataFrame, columns: list[str], most_hours: int = 6) -> DataFrame:
    """Every hour of each station from its first to its last, with short gaps of ``columns`` interpolated.

    A missing value lies on the straight line between the nearest finite ones
    of the station before and after it, if these are ``most_hours`` apart at
    most; otherwise it is NULL.  ``filled_columns`` names the interpolated ones.
    """
    in_order = Window.partitionBy("station_id").orderBy("hour_start")
    hour = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(F.lead("hour_start").over(in_order) - hour, F.col("hour_start"))
    point = lambda c: F.when(_finite(F.col(c)), F.struct(F.unix_seconds("hour_start").alias("t"), F.col(c).alias("v")))
    # Rows are an hour apart at least, so the ends of a short gap are at most so many rows away.
    # They are found before missing hours become rows: those then needn't be sorted or kept in memory.
    before, after = in_order.rowsBetween(-most_hours, 0), in_order.rowsBetween(1, most_hours)
    known = hourly.select("station_id", "hour_start", until.alias("until"), *columns).select(
        "station_id",
        F.col("hour_start").alias("known_at"),
        "until",
        *columns,
        *[F.last(point(c), ignorenulls=True).over(before).alias(f"{c}_before") for c in columns],
        *[F.first(point(c), ignorenulls=True).over(after).alias(f"{c}_after") for c in columns],
    )
    around = known.withColumn("hour_start", F.explode(F.sequence("known_at", "until", hour))).withColumns(
        {c: F.when((F.col("hour_start") == F.col("known_at")) & _finite(F.col(c)), F.col(c)) for c in columns}
    )

    def line(c: str) -> Column:
        a, b = F.col(f"{c}_before"), F.col(f"{c}_after")
        share = (F.unix_seconds("hour_start") - a["t"]) / (b["t"] - a["t"])
        return F.when(F.col(c).isNull() & (b["t"] - a["t"] <= most_hours * 3600), a["v"] + (b["v"] - a["v"]) * share)

    return around.select(
        "station_id",
        "hour_start",
        *[F.coalesce(F.col(c), line(c)).alias(c) for c in columns],
        F.array_compact(F.array(*[F.when(line(c).isNotNull(), F.lit(c)) for c in columns])).alias("filled_columns"),
    )


def air_hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated hourly means of each station without missing hours, gaps of up to six hours interpolated."""
    return fill_hours(air_curated_hourly(spark, data_dir), [f"{c}_mean" for c in HOURLY_MEANS])


def air_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of each station as first reported when the month had ended, and as they are now.

    A delivery is in a month's first report if no later delivery of its reading
    arrived before the month's end, and in the current one if none arrived at all.
    """
    deliveries = distinct_rows(
        nullify_sentinels(readings(spark, data_dir), SENTINEL).select("reading_id", "station_id", "reading_date", "reading_time", "received_at", *RESTATED)
    )
    measured = measurement_time(F.col("reading_date"), F.col("reading_time"))
    replaced = F.lead("received_at").over(Window.partitionBy("reading_id").orderBy("received_at"))
    month = F.when(measured.isNotNull(), F.trunc(parse_mdy_date(F.col("reading_date")), "month"))
    ended = F.timestamp_seconds(F.unix_date(F.add_months("month", 1)) * 86_400)  # UTC in every session
    placed = (
        deliveries.withColumn("replaced_at", replaced)
        .withColumn("month", month)
        .withColumn("first", (F.col("received_at") < ended) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= ended)))
        .withColumn("current", F.col("replaced_at").isNull())
        .where(F.col("month").isNotNull() & (F.col("first") | F.col("current")))
    )
    mean = lambda c, report: F.avg(F.when(F.col(report) & ~F.isnan(c), F.col(c))).alias(f"{c}_mean_{report}")
    return placed.groupBy("station_id", "month").agg(
        F.count_if("first").alias("n_first"),
        F.count_if("current").alias("n_current"),
        *[mean(c, report) for c in RESTATED for report in ("first", "current")],
    )


def _least_squares(rows: DataFrame, group: str, y: str, x: tuple[str, str, str]) -> DataFrame:
    """For each group the row count ``n`` and the plane of least squares: ``base``, ``slope0`` to ``slope2``.

    The slopes solve the normal equations of the standardized predictors; they
    are NULL where a predictor is constant or follows from the others.
    """
    pairs = [(i, j) for i in range(3) for j in range(i)]
    sums = rows.groupBy(group).agg(
        F.count("*").alias("n"),
        F.avg(y).alias("y"),
        *[F.avg(c).alias(f"x{i}") for i, c in enumerate(x)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(x)],
        *[F.covar_pop(c, y).alias(f"c{i}") for i, c in enumerate(x)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i, j in pairs],
    )
    scaled = sums.select(
        "*",
        *[F.try_divide(f"c{i}", f"s{i}").alias(f"r{i}") for i in range(3)],
        *[F.try_divide(F.col(f"c{i}{j}"), F.col(f"s{i}") * F.col(f"s{j}")).alias(f"r{i}{j}") for i, j in pairs],
    )
    one = F.lit(1.0)
    r = [[one if i == j else F.col(f"r{max(i, j)}{min(i, j)}") for j in range(3)] for i in range(3)]
    minor = lambda i, j: r[(i + 1) % 3][(j + 1) % 3] * r[(i + 2) % 3][(j + 2) % 3] - r[(i + 1) % 3][(j + 2) % 3] * r[(i + 2) % 3][(j + 1) % 3]
    determinant = sum((r[0][j] * minor(0, j) for j in range(1, 3)), r[0][0] * minor(0, 0))
    solved = scaled.withColumn("det", determinant).withColumn("det", F.when(F.col("det") > 1e-9, F.col("det")))
    slopes = [sum((F.col(f"r{i}") * minor(i, j) for i in range(1, 3)), F.col("r0") * minor(0, j)) / F.col("det") / F.col(f"s{j}") for j in range(3)]
    solved = solved.select(group, "n", "y", "x0", "x1", "x2", *[s.alias(f"slope{j}") for j, s in enumerate(slopes)])
    base = F.col("y") - F.col("slope0") * F.col("x0") - F.col("slope1") * F.col("x1") - F.col("slope2") * F.col("x2")
    return solved.select(group, "n", base.alias("base"), "slope0", "slope1", "slope2")


def co_gt_calibrated_fill(spark: SparkSession, data_dir: str, fewest: int = 30) -> DataFrame:
    """Carbon monoxide where the reference analyser gave none, estimated from the low-cost sensor.

    Each station's sensor is calibrated against its analyser, with temperature
    and humidity, over all readings that have the four values.
    """
    columns = ("co_gt", *PREDICTORS)
    usable = {c: _finite(F.col(c).cast("double")) & (F.col(c) != SENTINEL) for c in columns}
    rows = latest_per_key(readings(spark, data_dir).select("reading_id", "station_id", "received_at", *columns), "reading_id", "received_at")
    rows = rows.select("reading_id", "station_id", *[F.when(usable[c], F.col(c).cast("double")).alias(c) for c in columns]).dropna(subset=list(PREDICTORS))
    fits = _least_squares(rows.where("co_gt is not null"), "station_id", "co_gt", PREDICTORS).withColumnRenamed("station_id", "fitted_station")
    estimate = F.col("base") + F.col("slope0") * F.col(PREDICTORS[0]) + F.col("slope1") * F.col(PREDICTORS[1]) + F.col("slope2") * F.col(PREDICTORS[2])
    return (
        rows.where("co_gt is null")
        .join(fits, F.col("station_id").eqNullSafe(F.col("fitted_station")), "left")
        .select("reading_id", "station_id", F.coalesce("n", F.lit(0)).alias("n_calibration"), F.when(F.col("n") >= fewest, estimate).alias("co_gt_estimate"))
    )


def station_neighbour_temperatures(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The hourly temperature of each station beside the median of its ``k`` nearest stations.

    Every hourly value is sent to the stations that have its own as a
    neighbour, and one grouped aggregate brings them together.
    """
    hourly = air_curated_hourly(spark, data_dir).where("temperature_mean is not null").select("station_id", "hour_start", "temperature_mean")
    near = nearest_places(load(spark, data_dir, STATIONS), "station_id", "latitude", "longitude", k)
    near = near.select(F.col("station_id").alias("of"), F.col("neighbour").alias("station_id"), "rank")
    sent = hourly.join(near, "station_id").select(F.col("of").alias("station_id"), "hour_start", "temperature_mean", "rank")
    value = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("temperature_mean")))
    together = (
        hourly.withColumn("rank", F.lit(0))
        .unionByName(sent)
        .repartition("station_id", "hour_start")  # a task's own rows rarely share an hour, so grouping them first would only fill its memory
        .groupBy("station_id", "hour_start")
        .agg(value(0).alias("temperature_mean"), F.array_sort(F.array_compact(F.array(*[value(i + 1) for i in range(k)]))).alias("theirs"))
        .where("temperature_mean is not null and size(theirs) > 0")
    )
    n = F.size("theirs")
    middle = (F.get("theirs", F.floor((n - 1) / 2).cast("int")) + F.get("theirs", F.floor(n / 2).cast("int"))) / 2
    return together.select("station_id", "hour_start", "temperature_mean", n.alias("n_neighbours"), middle.alias("neighbour_median"))
