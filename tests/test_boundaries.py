"""Edge cases of the operators, on small rows built here (all values made up)."""

import datetime as dt

from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions import labels
from gridlake.functions.dates import date_spine
from gridlake.operators import curate, demand, quality, reports

D = dt.date


def weather_rows(spark, rows):
    full = [(c, d, mx, mn, mean, 0.0, 1.0, "2024-01-02T06:00:00.000000") for c, d, mx, mn, mean in rows]
    return spark.createDataFrame(full, schemas.RAW_WEATHER)


def energy_rows(spark, rows):
    full = [(c, "R1", d, avg, avg, avg, hours, "2024-01-02T06:00:00.000000") for c, d, avg, hours in rows]
    return spark.createDataFrame(full, schemas.RAW_ENERGY)


def test_flags_and_bands(spark):
    means = [31.9, 32.0, 32.1, 50.0, 70.0, 79.9, 80.0, None]
    df = spark.createDataFrame([(m,) for m in means], "temp_mean_f double")
    out = df.select(labels.is_hot_day().alias("hot"), labels.is_cold_day().alias("cold"),
                    labels.temperature_band().alias("band"), labels.extreme_label().alias("label")).collect()
    assert [r.cold for r in out] == [True, True, False, False, False, False, False, False]
    assert [r.hot for r in out] == [False] * 6 + [True, False]
    assert [r.band for r in out][:7] == ["Freezing", "Cold", "Cold", "Mild", "Hot", "Hot", "Hot"]
    assert out[6].label == "Hot (≥80°F)" and out[0].label == "Cold (≤32°F)" and out[3].label == "Moderate"


def test_season_and_partition_keys(spark):
    df = spark.createDataFrame([(D(2024, 2, 29),), (D(2023, 12, 1),), (D(2024, 9, 1),)], "date date")
    from gridlake.functions.dates import partition_keys
    out = df.select(labels.season().alias("s"), *partition_keys("date")).collect()
    assert [r.s for r in out] == ["Winter", "Winter", "Fall"]
    assert (out[0].year, out[0].month, out[0].day) == ("2024", "02", "29")


def test_temp_range_rounding_and_nulls(spark):
    w = weather_rows(spark, [("A", "2024-01-01", None, 10.0, 50.0), ("B", "2024-01-01", 2.0, 0.995, 50.0),
                             ("C", "2024-01-01", 10.0, 12.5, 50.0)])
    out = {r.city: r.r for r in w.select("city", curate.temp_range().alias("r")).collect()}
    assert out == {"A": None, "B": 1.01, "C": -2.5}


def test_join_multiplies_repeats_and_drops_unmatched(spark):
    w = weather_rows(spark, [("A", "2024-01-01", 1.0, 0.0, 40.0), ("A", "2024-01-01", 1.0, 0.0, 40.0),
                             ("B", "2024-01-01", 1.0, 0.0, 40.0), ("C ", "2024-01-01", 1.0, 0.0, 40.0),
                             ("D", "2024-01-01", 1.0, 0.0, None)])
    e = energy_rows(spark, [("A", "2024-01-01", 10.0, 24), ("A", "2024-01-01", 10.0, 24),
                            ("C", "2024-01-01", 10.0, 24), ("D", "2024-01-01", 10.0, 24)])
    j = curate.weather_demand_join(w, e)
    assert j.count() == 4
    assert quality.dq_duplicate_keys(j).collect()[0].rows == 4


def test_quality_bounds(spark):
    w = weather_rows(spark, [(c, "2024-01-01", 1.0, 0.0, t) for c, t in
                             [("a", -60.1), ("b", -60.0), ("c", 140.0), ("d", 140.1)]])
    e = energy_rows(spark, [(c, "2024-01-01", v, h) for c, v, h in
                            [("a", 0.0, 23), ("b", 0.01, 24), ("c", 500000.0, None), ("d", 500000.01, 24)]])
    j = curate.weather_demand_join(w, e)
    assert sorted(r.city for r in quality.dq_temperature_range(j).collect()) == ["a", "d"]
    assert sorted(r.city for r in quality.dq_demand_range(j).collect()) == ["a", "d"]
    assert [r.city for r in quality.dq_incomplete_hours(j).collect()] == ["a"]
    rep = {r.check: r for r in quality.dq_report(j).collect()}
    assert rep["temperature_range"].violations == 2 and rep["thin_dates"].violations == 1
    assert all(r.blocks_write for r in rep.values())
    assert quality.first_hard_failure(list(rep.values())) == "temperature_range"


def test_thin_dates(spark):
    rows = [(f"c{i}", "2024-01-01", 1.0, 0.0, 50.0) for i in range(39)] + \
           [(f"c{i}", "2024-01-02", 1.0, 0.0, 50.0) for i in range(40)]
    w = weather_rows(spark, rows)
    e = energy_rows(spark, [(c, d, 10.0, 24) for c, d, *_ in rows])
    out = quality.dq_thin_dates(curate.weather_demand_join(w, e)).collect()
    assert [(r.date, r.rows) for r in out] == [(D(2024, 1, 1), 39)]


def readings(spark, rows):
    return spark.createDataFrame(
        [(r, p, "D", v, "megawatthours", dt.datetime(2024, 1, 2, 6) + dt.timedelta(hours=f))
         for r, p, v, f in rows], schemas.DEMAND_READINGS)


def test_hourly_rollup_rounds_half_even_and_resolves_revisions(spark):
    rows = [("R", f"2024-01-01T{h:02d}", "100", 0) for h in range(23)] + [("R", "2024-01-01T23", "103", 0)]
    rows += [("R", "2024-01-01T05", "100", 0)]            # exact repeat
    rows += [("S", "2024-01-01T00", "5", 0), ("S", "2024-01-01T00", "7", 1)]  # revision
    rows += [("S", "2024-01-01T01", " 9.5 ", 0), ("S", "2024-01-01T02", "n/a", 0),
             ("S", "2024-01-01T03", "", 0), ("S", "2024-01-01T04", None, 0)]
    rows += [("T", "2024-01-01T00", "n/a", 0)]
    out = {r.region_id: r for r in demand.hourly_to_daily(readings(spark, rows)).collect()}
    assert out["R"].avg_demand_mwh == 100.12 and out["R"].hours_collected == 24
    assert out["S"].hours_collected == 2 and out["S"].max_demand_mwh == 9.5 and out["S"].min_demand_mwh == 7.0
    assert out["T"].hours_collected == 0 and out["T"].avg_demand_mwh is None


def test_decode_demand_accepts_only_decimal_text(spark):
    rows = [("R", "2024-01-01T00", v, 0) for v in [" 12 ", "-3.5", "+4", "1e3", "n/a", "", None, "1.", ".5"]]
    vals = sorted(r.value for r in demand.decode_demand(readings(spark, rows)).collect())
    assert vals == [-3.5, 4.0, 12.0]


def test_fanout_keeps_repeated_map_rows(spark):
    daily = demand.hourly_to_daily(readings(spark, [("R", "2024-01-01T00", "10", 0)]))
    cmap = spark.createDataFrame([("a", "R"), ("a", "R"), ("b", "R"), ("c", "Q")], schemas.CITY_REGIONS)
    out = demand.region_fanout(daily, cmap).collect()
    assert sorted(r.city for r in out) == ["a", "a", "b"]
    assert all(r.avg_demand_mwh == 10.0 for r in out)


def bodies(spark, rows):
    return spark.createDataFrame(
        [(rid, "A", 1.0, 2.0, "2024-01-01", "2024-01-02", att, st, dt.datetime(2024, 1, 3, 0, att), body)
         for rid, att, st, body in rows], schemas.WEATHER_BODIES)


def test_date_spine(spark):
    assert date_spine(spark, "2024-01-01", "2024-01-01").count() == 1
    assert date_spine(spark, "2024-01-02", "2024-01-01").count() == 0


def feed_runs(spark, rows):
    return spark.createDataFrame(
        [(rid, d, dt.datetime(2024, 1, 2, 6, 0, rid % 60), "scheduled", src, rec, 10, err)
         for rid, d, src, rec, err in rows], schemas.FEED_RUNS)


def test_city_name_mismatches(spark):
    from gridlake.functions.text import fold_name
    names = spark.createDataFrame([("Mése ",), ("MÉSE",), ("Mése",), ("Other",)], "city string")
    keys = {r.k for r in names.select(fold_name("city").alias("k")).collect()}
    assert keys == {"mése", "other"}


def test_extreme_top_demand_breaks_ties_by_city_then_date(spark):
    w = weather_rows(spark, [(c, d, 1.0, 0.0, 90.0) for c in "BA" for d in ("2024-01-02", "2024-01-01")])
    e = energy_rows(spark, [(c, d, 5.0, 24) for c in "BA" for d in ("2024-01-02", "2024-01-01")])
    out = reports.extreme_top_demand(curate.weather_demand_join(w, e), n=3).collect()
    assert [(r.city, r.date.day) for r in out] == [("A", 1), ("A", 2), ("B", 1)]


def test_number_text_takes_only_json_numbers(spark):
    from gridlake.functions.numeric import number_text
    texts = {"12": 12.0, " -1.5 ": -1.5, "2e3": 2000.0, "12d": None, "0x1p3": None, "nan": None,
             "Infinity": None, "": None, None: None, "1.": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(number_text("t")).collect()] == list(texts.values())


def test_clock_without_zone_is_utc(spark):
    import os
    import time
    from gridlake.operators.curate import audit_stamp
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        stamped = audit_stamp(spark.range(1), dt.datetime(2026, 1, 1, 6))
        assert stamped.selectExpr("string(processed_at)").first()[0] == "2026-01-01 06:00:00"
    finally:
        if before is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = before
        time.tzset()
