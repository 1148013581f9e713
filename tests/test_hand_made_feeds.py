"""Empty feeds, bulk backfills, offender lists and the named table over small feeds. All rows are made up."""

import datetime as dt
import json
import re
import uuid

import pytest

from gridlake import schemas
from gridlake.operators import quality
from gridlake.plans import curate

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 4)
NOW = dt.datetime(2024, 1, 9)
CITIES = [("A", 1.0, 2.0), ("B", 3.0, 4.0)]


def body(days):
    return json.dumps({"daily": {"time": [f"2024-01-0{d}" for d in days]} | {
        name: [50.0] * len(days) for name in schemas.WEATHER_MEASURE_ARRAYS}})


def responses(spark, statuses, days=(1, 2, 3, 4)):
    return spark.createDataFrame([(i, c, 1.0, 2.0, str(START), str(END), 1, status, NOW, body(days)) for i, (c, status) in
                                  enumerate(statuses.items())], schemas.WEATHER_BODIES)


def readings(spark, days):
    return spark.createDataFrame([("R", f"2024-01-0{d}T{h:02d}", "D", "100", "megawatthours", NOW) for d in days for h in range(24)],
                                 schemas.DEMAND_READINGS)


@pytest.fixture()
def maps(spark):
    return spark.createDataFrame(CITIES, schemas.CITIES), spark.createDataFrame([("A", "R"), ("B", "R")], schemas.CITY_REGIONS)


def joined(spark, rows):
    return spark.createDataFrame([(c, dt.date(2024, 1, d), t, m, h, "R") for c, d, t, m, h in rows],
                                 "city string, date date, temp_mean_f double, avg_demand_mwh double, hours_collected int, region_id string")


def test_offenders_are_at_most_ten_and_thinnest_dates_come_first(spark):
    rows = joined(spark, [(f"C{i:02d}", d, 300.0, 0.0, 3) for d in range(1, 15) for i in range(20 - d)] * 2)
    for check, _ in quality.CHECKS:
        assert len(curate.offenders(rows, check)) == 10, check
    assert [(r.date.day, r.rows) for r in curate.offenders(rows, "thin_dates")] == [(d, 2 * (20 - d)) for d in range(14, 4, -1)]
    assert [(r.city, r.date.day) for r in curate.offenders(rows, "temperature_range", n=3)] == [("C00", 1), ("C00", 1), ("C00", 2)]
    assert curate.offenders(joined(spark, [("A", 1, 50.0, 10.0, 24)]), "demand_range") == []
