"""Restated demand history, its versions and filled gaps, on small feeds made up for these tests."""

import datetime as dt

import pytest

from gridlake import schemas
from gridlake.operators import demand, models
from gridlake.plans.demand import keep_versions, restate


def energy(spark, rows):
    """Landed records from (city, region, date, average, landing time)."""
    return spark.createDataFrame([(c, r, d, a, a, a, 24, t) for c, r, d, a, t in rows], schemas.RAW_ENERGY)


def test_a_moved_and_a_misspelt_city_get_a_full_history(spark, scratch):
    landed = energy(spark, [
        ("Oslo", "N", "2024-01-01", 1.0, "2024-01-02"), ("Oslo", "N", "2024-01-01", 5.0, "2024-03-01"),
        ("Bergen", "N", "2024-01-01", 4.0, "2024-03-01"), ("Rome", "S", "2024-01-01", 9.0, "2024-01-02"),
        ("Rome", "S", "2024-01-02", None, "2024-01-03")])
    cities = spark.createDataFrame([("Oslo",), ("Rome",), ("ROME",)], "city string")
    regions = spark.createDataFrame([("Oslo", "S"), (" rome", "S"), ("Rome ", "S"), ("Bergen", "N")],
                                    "city string, region_id string")
    current = demand.respelt_map(regions, cities)
    rows = restate(landed, current, f"{scratch}/restated").select("city", "region_id", "date", "avg_demand_mwh").collect()
    day = dt.date(2024, 1, 1)
    # " rome" fits two listed names; the first by code point is meant.
    assert sorted(map(tuple, rows)) == [("Bergen", "N", day, 4.0), ("Oslo", "S", day, 9.0), ("ROME", "S", day, 9.0)]


def test_gaps_are_estimated_from_temperature(spark):
    temps = {1: 45.0, 2: 55.0, 3: 75.0, 4: 85.0, 5: 60.0, 6: 50.0}
    curve = lambda t: 100 + 2 * max(0, 65 - t) + 3 * max(0, t - 65)
    weather = spark.createDataFrame(
        [("a", f"2024-01-0{d}", t + s) for d, t in temps.items() for s in (-1.0, 1.0)] + [("a", "2024-01-01", 900.0)],
        "city string, date string, temp_mean_f double")
    for name in schemas.RAW_WEATHER.fieldNames():
        if name not in weather.columns:
            weather = weather.selectExpr("*", f"cast(null as string) as {name}")
    landed = energy(spark, [("a", "R", f"2024-01-0{d}", curve(temps[d]), "x") for d in (1, 2, 3, 4)]
                    + [("a", "R", "2024-01-05", -7.0, "x"), ("b", "Q", "2024-01-02", 8.0, "x")])
    regions = spark.createDataFrame([("a", "R")], "city string, region_id string")
    got = {(r.region_id, r.date.day): r for r in models.demand_gap_fill(
        weather, landed, regions, dt.date(2024, 1, 1), dt.date(2024, 1, 7)).collect()}
    assert len(got) == 14
    assert [got["R", d].source for d in range(1, 8)] == ["measured"] * 4 + ["estimated"] * 2 + ["missing"]
    for d in range(1, 7):
        assert got["R", d].temp_f == pytest.approx(temps[d])
        assert got["R", d].demand_mwh == pytest.approx(curve(temps[d]))
    assert got["R", 5].error_mwh == pytest.approx(0, abs=1e-6) and got["R", 1].error_mwh is None
    assert [got["Q", d].source for d in (1, 2)] == ["missing", "measured"] and got["Q", 1].demand_mwh is None


def test_empty_feeds_give_no_days(spark):
    empty = [spark.createDataFrame([], s) for s in (schemas.RAW_WEATHER, schemas.RAW_ENERGY)]
    regions = spark.createDataFrame([("a", "R")], "city string, region_id string")
    assert models.demand_gap_fill(*empty, regions, None, None).count() == 0


def readings(spark, rows):
    """Readings of region R from (period, value, fetch time)."""
    return spark.createDataFrame([("R", p, "D", v, "megawatthours", dt.datetime.fromisoformat(t)) for p, v, t in rows],
                                 schemas.DEMAND_READINGS)


def test_versions_close_when_later_readings_arrive(spark, scratch):
    first = readings(spark, [("2024-01-01T00", "10", "2024-01-02T05:00"), ("2024-01-01T01", "20", "2024-01-02T05:00"),
                             ("2024-01-01T00", "10", "2024-01-03T05:00"), ("2024-01-05T00", None, "2024-01-06T05:00"),
                             ("nonsense", "1", "2024-01-06T05:00")])
    new = readings(spark, [("2024-01-01T00", "30", "2024-01-04T05:00"), ("2024-01-01T00", "10", "2024-01-09T05:00"),
                           ("2024-01-01T00", "10", "2024-01-09T05:00")])
    path = f"{scratch}/versions"
    shown = lambda df: sorted((r.date.day, r.known_from.day, r.known_until and r.known_until.day, r.avg_demand_mwh, r.hours_collected)
                              for r in df.collect())
    assert shown(keep_versions(first, first, path)) == [(1, 2, None, 15.0, 2), (5, 6, None, None, 0)]
    both = first.unionByName(new)
    expected = [(1, 2, 3, 15.0, 2), (1, 4, 8, 25.0, 2), (1, 9, None, 15.0, 2), (5, 6, None, None, 0)]
    assert shown(keep_versions(new, both, path)) == expected
    assert shown(keep_versions(new, both, path)) == expected
