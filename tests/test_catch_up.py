"""Curating dates one by one, catching up, and the trend under equal weather (all values made up)."""

import datetime as dt

import numpy as np
import pytest

from gridlake import schemas
from gridlake.operators import models
from gridlake.plans.curate import catch_up_job

CLOCK = dt.datetime(2024, 2, 1)


def feeds(spark, rows):
    """Both raw feeds for rows of city, date, temperature and landing time."""
    return (spark.createDataFrame([(c, d, t, t, t, 0.0, 1.0, at) for c, d, t, at in rows], schemas.RAW_WEATHER),
            spark.createDataFrame([(c, "R", d, 10.0, 10.0, 10.0, 24, at) for c, d, _, at in rows], schemas.RAW_ENERGY))


def catch_up(spark, lake, rows, extra=()):
    weather, energy = feeds(spark, rows)
    landings = weather.select("date", "ingested_at").unionByName(
        spark.createDataFrame(list(extra), "date string, ingested_at string"))
    out = catch_up_job(spark, weather, energy, landings, lake, CLOCK)
    return {str(r["date"]): (r["outcome"], r["rows_before"], r["rows_after"]) for r in out.collect()}


def test_trend_equals_least_squares(spark):
    pick = np.random.default_rng(3)
    rows = [("R", dt.date(2022 + i % 2, 1, 1) + dt.timedelta(days=i), float(t), float(d))
            for i, (t, d) in enumerate(zip(pick.uniform(20, 100, 200), pick.uniform(1e4, 2e4, 200)))]
    rows += [("flat", dt.date(2022, 1, day), 50.0, float(day)) for day in range(1, 9)]
    joined = spark.createDataFrame(rows, "region_id string, date date, temp_mean_f double, avg_demand_mwh double")
    got = {(r["region_id"], r["year"]): r for r in models.weather_adjusted_trend(joined).collect()}
    assert set(got) == {("R", 2022), ("R", 2023)}
    regressors = lambda t: np.column_stack([np.ones(len(t)), np.maximum(0, 65 - t), np.maximum(0, t - 65)])
    normal = regressors(np.array([r[2] for r in rows[:200]])).mean(axis=0)
    adjusted = []
    for year in (2022, 2023):
        days = [r for r in rows[:200] if r[1].year == year]
        fit = np.linalg.lstsq(regressors(np.array([r[2] for r in days])), np.array([r[3] for r in days]), rcond=None)[0]
        adjusted.append(normal @ fit)
        row = got["R", year]
        assert [row["heat"], row["cool"], row["adjusted_mwh"]] == pytest.approx([fit[1], fit[2], adjusted[-1]])
    assert got["R", 2022]["change_pct"] is None
    assert got["R", 2023]["change_pct"] == pytest.approx(100 * (adjusted[1] / adjusted[0] - 1))
