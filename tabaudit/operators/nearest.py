"""The nearest other places of each place on a sphere, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 21  # the finest cells are about six metres wide on Earth


def angle_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The angle at the centre of the sphere, in radians to twelve places, between places in degrees.

    On Earth twelve places are micrometres, so places that are equally far
    apart stay so after rounding.
    """
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    square = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * F.asin(F.sqrt(F.least(square, F.lit(1.0)))), 12)


def nearest_places(places: DataFrame, id_col: str, lat_col: str, lon_col: str, k: int) -> DataFrame:
    """``id, neighbour, rank`` of the ``k`` other places nearest to each, the smaller id first among equally distant ones.

    Space is cut into cubes, halved from level to level.  The smallest cube
    around a place that holds ``k`` others bounds how far the ``k`` nearest can
    be, so only the cubes next to it, one level up, are searched.  Of places
    with the same coordinates, only the first ``k + 1`` ids can be neighbours of
    anything.  With ``k`` others or fewer, all are neighbours.  Repeated rows
    count once; rows without an id or a valid coordinate are left out.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    finest = {axis: F.least(F.floor((a + 1) * 2 ** (LEVELS - 1)), F.lit(2**LEVELS - 1)) for axis, a in axes.items()}
    points = (
        places.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lat_col}`").alias("lat"), F.col(f"`{lon_col}`").alias("lon"))
        .where("id is not null and abs(lat) <= 90 and abs(lon) <= 360")
        .distinct()
        .withColumns(finest)
    )
    cube = ["level", *axes]
    at_level = {axis: F.expr(f"shiftright({axis}, {LEVELS} - level)") for axis in axes}
    in_cubes = lambda df: df.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumns(at_level)

    enough = in_cubes(points).groupBy(*cube).count().where((F.col("count") > k) & (F.col("level") > 0)).select(*cube)
    smallest = in_cubes(points).join(enough, cube, "left_semi").groupBy("id").agg(F.max("level").alias("level"))
    # One level up; at level 0 one cube holds everything.
    searches = points.join(smallest, "id", "left").withColumn("level", F.coalesce("level", F.lit(1)) - 1).withColumns(at_level)
    steps = F.when(F.col("level") == 0, F.array(F.lit(0))).otherwise(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    for axis in axes:
        searches = searches.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step"))
    searches = searches.select(F.col("id").alias("of"), F.col("lat").alias("of_lat"), F.col("lon").alias("of_lon"), *cube)

    same_place = Window.partitionBy("lat", "lon").orderBy("id")
    targets = in_cubes(points.withColumn("n", F.row_number().over(same_place)).where(F.col("n") <= k + 1))
    by_distance = Window.partitionBy("of").orderBy(angle_between(F.col("of_lat"), F.col("of_lon"), F.col("lat"), F.col("lon")), "id")
    return (
        searches.join(targets, cube)
        .where(F.col("of") != F.col("id"))
        .withColumn("rank", F.row_number().over(by_distance))
        .where(F.col("rank") <= k)
        .select(F.col("of").alias(id_col), F.col("id").alias("neighbour"), "rank")
    )
