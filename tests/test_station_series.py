"""Series of stations without expected-result SQL: the calibration against numpy's least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tabaudit.plans.station_series import PREDICTORS, co_gt_calibrated_fill, fill_hours, station_neighbour_temperatures


def plain_estimates(readings: pd.DataFrame) -> dict:
    latest = readings.sort_values("received_at").groupby("reading_id", dropna=False).tail(1)
    values = latest[["co_gt", *PREDICTORS]].astype(float)
    usable = np.isfinite(values) & (values != -200)
    found = {}
    for station, rows in latest.groupby("station_id", dropna=False):
        own, ok = values.loc[rows.index], usable.loc[rows.index]
        fit, fill = own[ok.all(axis=1)], own[~ok["co_gt"] & ok[list(PREDICTORS)].all(axis=1)]
        design = lambda part: np.column_stack([np.ones(len(part)), part[list(PREDICTORS)]])
        solution, _, rank, _ = np.linalg.lstsq(design(fit), fit["co_gt"], rcond=None) if len(fit) else (None, None, 0, None)
        estimates = design(fill) @ solution if len(fit) >= 30 and rank == 4 else [None] * len(fill)
        found |= {int(i): (station, len(fit), e) for i, e in zip(rows.loc[fill.index, "reading_id"], estimates, strict=True)}
    return found


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_calibrated_carbon_monoxide(spark, dataset, sf01, odd_dir):
    folder = sf01 if dataset == "sf0.01" else odd_dir
    want = plain_estimates(pd.read_parquet(f"{folder}/air_readings.parquet"))
    got = {r.reading_id: (r.station_id, r.n_calibration, r.co_gt_estimate) for r in co_gt_calibrated_fill(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 50
    for key, (station, n, estimate) in want.items():
        assert got[key][:2] == (station, n)
        assert got[key][2] == (None if estimate is None else pytest.approx(estimate, rel=1e-6, abs=1e-6))


def test_no_estimate_from_a_constant_sensor(spark, tmp_path):
    from datetime import datetime

    rows = [(i, 1, 1.0 + i % 3, 900, 10.0 + i, 50.0 - i % 7, datetime(2021, 3, 1)) for i in range(40)] + [(99, 1, None, 900, 1.0, 2.0, datetime(2021, 3, 1))]
    table = spark.createDataFrame(rows, "reading_id long, station_id long, co_gt double, sensor_co int, temperature double, rel_humidity double, received_at timestamp")
    table.write.parquet(f"{tmp_path}/air_readings.parquet")
    assert [tuple(r) for r in co_gt_calibrated_fill(spark, str(tmp_path)).collect()] == [(99, 1, 40, None)]


def test_missing_hours_are_made_after_the_last_sort(spark):
    from datetime import datetime, timedelta

    start = datetime(2021, 3, 1)
    known = {0: (1.0, None), 1: (None, 5.0), 4: (3.0, float("nan")), 11: (10.0, 6.0), 17: (float("inf"), None), 18: (24.0, 7.0)}
    rows = [(1, start + timedelta(hours=h), a, b) for h, (a, b) in known.items()]
    filled = fill_hours(spark.createDataFrame(rows, "station_id long, hour_start timestamp, a double, b double"), ["a", "b"])
    out = {int((r.hour_start - start).total_seconds() // 3600): (r.a, r.b, r.filled_columns) for r in filled.collect()}
    assert sorted(out) == list(range(19))
    assert [out[h][0] for h in range(5)] == [1.0, 1.5, 2.0, 2.5, 3.0]
    assert all(out[h] == (None, None, []) for h in [*range(5, 11), *range(12, 18)])
    assert out[1] == (1.5, 5.0, ["a"]) and out[4] == (3.0, None, []) and out[18] == (24.0, 7.0, [])
    plan = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert 0 <= plan.index("Generate explode") < plan.index("Window") and plan.count("Sort [") == 1


def test_neighbours_are_grouped_only_after_the_shuffle(spark, sf001):
    plan = station_neighbour_temperatures(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max") < plan.index("Exchange hashpartitioning")
