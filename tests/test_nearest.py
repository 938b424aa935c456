"""Nearest places against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tabaudit.operators import nearest_places


def plain_neighbours(places: list[tuple], k: int) -> dict:
    def angle(a, b):
        half = lambda x, y: math.sin(math.radians(x - y) / 2) ** 2
        square = half(a[1], b[1]) + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * half(a[2], b[2])
        return round(2 * math.asin(math.sqrt(min(1.0, square))), 12)

    return {a[0]: [b[0] for b in sorted((b for b in places if b[0] != a[0]), key=lambda b: (angle(a, b), b[0]))[:k]] for a in places}


def found(spark, places: list[tuple], k: int) -> dict:
    table = spark.createDataFrame(places, "station long, lat double, lon double")
    rows = nearest_places(table, "station", "lat", "lon", k).orderBy("station", "rank").collect()
    out: dict = {}
    for row in rows:
        out.setdefault(row.station, []).append(row.neighbour)
        assert row["rank"] == len(out[row.station])
    return out


@pytest.mark.parametrize("k", [1, 3, 7])
def test_equal_to_all_pairs(spark, k):
    rng = random.Random(k)
    spread = [(i, math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(150)]
    town = [(1000 + i, 45 + rng.gauss(0, 0.01), 9 + rng.gauss(0, 0.01)) for i in range(150)]
    one_mast = [(2000 + i, 45.001, 9.001) for i in range(40)]
    edges = [(3000, 90.0, 0.0), (3001, -90.0, 0.0), (3002, 0.0, 180.0), (3003, 0.0, -180.0), (3004, 0.0, 0.0), (3005, 0.0, 90.0)]
    row = [(4000 + i, -30.0, 20 + i / 10) for i in range(20)]  # equally far on both sides
    places = spread + town + one_mast + edges + row
    assert found(spark, places, k) == plain_neighbours(places, k)


def test_few_repeated_and_missing_places(spark):
    places = [(1, 10.0, 10.0), (1, 10.0, 10.0), (2, -80.0, 170.0), (3, None, 5.0), (None, 1.0, 1.0), (4, float("nan"), 1.0)]
    assert found(spark, places, 3) == {1: [2], 2: [1]}
    assert found(spark, places[:1], 3) == {}
    assert found(spark, [], 3) == {}
