"""Queries without reference SQL, checked against brute force on collected rows."""

import math
import os

import numpy as np
import pytest

from gridlake.operators import models
from gridlake.plans import common, demand, reports
from gridlake.sources.tables import read_table


@pytest.fixture(scope="module")
def region_days(spark, data_dir):
    rd = models.region_days(common.joined_rows(spark, os.path.join(data_dir, "sf0.01"))).collect()
    by = {}
    for r in rd:
        by.setdefault(r.region_id, []).append((r.temp, r.demand))
    return by


def _fit(x, y):
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef, float(((x @ coef - y) ** 2).sum())


def test_degree_day_model_matches_lstsq(spark, data_dir, region_days):
    got = {r.region_id: r for r in reports.demand_temperature_model(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for region, pts in region_days.items():
        t = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        x = np.column_stack([np.ones_like(t), np.maximum(0, 65 - t), np.maximum(0, t - 65)])
        if len(pts) < 3 or np.linalg.matrix_rank(x) < 3:
            assert region not in got
            continue
        coef, sse = _fit(x, y)
        r = got[region]
        assert r.days == len(pts)
        assert np.allclose([r.base, r.heat, r.cool], coef, rtol=1e-6, atol=1e-6)
        assert math.isclose(r.rmse, math.sqrt(sse / len(pts)), rel_tol=1e-6, abs_tol=1e-6)


def test_balance_point_matches_grid_search(spark, data_dir, region_days):
    got = {r.region_id: r for r in reports.balance_point_temperature(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for region, pts in region_days.items():
        t = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        best = None
        for k in range(81):
            c = 40.0 + 0.5 * k
            x = np.column_stack([np.ones_like(t), np.maximum(0, c - t), np.maximum(0, t - c)])
            if np.linalg.matrix_rank(x) < 3:
                continue
            coef, sse = _fit(x, y)
            if best is None or sse < best[1] * (1 - 1e-9) - 1e-9:
                best = (c, sse, coef)
        if len(pts) < 4 or best is None:
            assert region not in got
            continue
        r = got[region]
        assert r.balance_f == best[0], region
        assert math.isclose(r.sse, best[1], rel_tol=1e-6, abs_tol=1e-3)


def _within_rank(sorted_vals, value, q):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    tol = max(1, int(0.01 * n))
    lo = np.searchsorted(sorted_vals, value, side="left") + 1
    hi = np.searchsorted(sorted_vals, value, side="right")
    return lo - tol <= target <= hi + tol


def test_demand_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = demand.demand_quantiles_approx(spark, root).collect()
    from gridlake.operators.demand import counted_values
    vals = {}
    for r in counted_values(read_table(spark, root, "demand_readings")).collect():
        vals.setdefault(r.respondent, []).append(float(r.value))
    for r in got:
        v = np.sort(np.array(vals[r.respondent]))
        assert r.readings == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(v, x, q)


def test_forecast_backtest_matches_numpy(spark, data_dir):
    import datetime as dt
    from gridlake.operators import models as m
    joined = common.joined_rows(spark, os.path.join(data_dir, "sf0.01"))
    cutoff = dt.date(2025, 1, 1)
    got = {r.region_id: r for r in m.demand_forecast_backtest(joined, cutoff).collect()}
    pts = {}
    for r in m.region_days(joined).collect():
        pts.setdefault(r.region_id, []).append((r.date, r.temp, r.demand))
    assert got
    for region, rows in pts.items():
        tr = [(t, y) for d, t, y in rows if d < cutoff]
        te = [(t, y) for d, t, y in rows if d >= cutoff]
        feats = lambda ps: np.column_stack([np.ones(len(ps)), [max(0, 65 - t) for t, _ in ps],
                                            [max(0, t - 65) for t, _ in ps]])
        if len(tr) < 3 or np.linalg.matrix_rank(feats(tr)) < 3 or not te:
            assert region not in got
            continue
        coef, _ = _fit(feats(tr), np.array([y for _, y in tr]))
        err = feats(te) @ coef - np.array([y for _, y in te])
        r = got[region]
        assert r.test_days == len(te) and r.train_days == len(tr)
        assert math.isclose(r.mae, float(np.abs(err).mean()), rel_tol=1e-6)
        assert math.isclose(r.bias, float(err.mean()), rel_tol=1e-6, abs_tol=1e-6)


def test_sensitivity_of_constant_days(spark):
    rows = [("T", f"2024-01-0{i}", 50.0, 10.0 * i) for i in range(1, 5)] \
        + [("D", f"2024-01-0{i}", 10.0 * i, 7.0) for i in range(1, 5)] \
        + [("L", f"2024-01-0{i}", 10.0 * i, 5.0 + 2 * i) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "region_id string, date string, temp_mean_f double, avg_demand_mwh double")
    got = {r.region_id: r for r in models.regional_temp_sensitivity(df).collect()}
    assert (got["T"].days, got["T"].slope_per_10f, got["T"].r2) == (4, None, None)
    assert got["D"].slope_per_10f == 0.0 and got["D"].r2 is None
    assert abs(got["L"].slope_per_10f - 2) < 1e-9 and abs(got["L"].r2 - 1) < 1e-9


def test_balance_point_takes_the_lowest_tied_candidate(spark):
    # No day lies between 45 and 47 degrees, and every breakpoint between fits exactly as well.
    rows = []
    for k in range(12):
        temps = [20.0, 30.0, 40.0, 45.0, 47.0, 55.0, 65.0, 75.0]
        rows += [(f"R{k}", f"2024-02-{i + 1:02d}", t, 1e5 * (k + 1) + (9.0 * (45 - t) if t <= 45 else 4.0 * (t - 47)))
                 for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, "region_id string, date string, temp_mean_f double, avg_demand_mwh double")
    import numpy as np

    def error(t, temp, y):
        x = np.column_stack([np.ones(len(temp)), np.maximum(0, t - temp), np.maximum(0, temp - t)])
        return float(((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum())
    for r in models.balance_point_temperature(df).collect():
        temp, y = (np.array([row[i] for row in rows if row[0] == r.region_id]) for i in (2, 3))
        errors = {40 + k / 2: error(40 + k / 2, temp, y) for k in range(81)}
        least = min(errors.values())
        assert r.balance_f == min(t for t, e in errors.items() if e <= least * (1 + 1e-6) + 1e-6)
