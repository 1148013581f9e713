"""Writes and reads of the raw and curated layers, in a fresh scratch folder per test."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.dates import parse_date
from gridlake.operators import quality
from gridlake.plans.curate import  stage_by_date


CLOCK = dt.datetime(2026, 1, 1, 6)


def energy(spark, rows):
    return spark.createDataFrame(
        [(c, "R", d, a, a, a, 24, "2024-01-05T06:00:00.000000") for c, d, a in rows], schemas.RAW_ENERGY)


def test_staged_rows_keep_each_date_in_one_file(spark, scratch):
    days = [f"2024-01-{d:02d}" for d in range(1, 29)]
    cities = [f"c{i}" for i in range(40)]
    weather = spark.createDataFrame([(c, d, 60.0, 40.0, 50.0, 0.0, 5.0, "2024-02-01") for c in cities for d in days], schemas.RAW_WEATHER)
    rows = stage_by_date(weather, energy(spark, [(c, d, 1.0) for c in cities for d in days]), CLOCK)
    files = rows.select("date", F.input_file_name().alias("file")).groupBy("date").agg(
        F.count_distinct("file").alias("files"), F.count("*").alias("n")).collect()
    assert len(files) == 28 and {(r["files"], r["n"]) for r in files} == {(1, 40)}


def test_copies_are_counted_while_the_feeds_lie_by_date(spark):
    weather = spark.createDataFrame([(c, d, 60.0, 40.0, 50.0, 0.0, 5.0, "2024-02-01") for c, d in
                                     [("a", "2024-01-01"), ("a", "2024-01-01"), ("a", "2024-01-02"), ("b", "2024-01-01")]], schemas.RAW_WEATHER)
    demand = energy(spark, [("a", "2024-01-01", 1.0), ("a", "2024-01-02", -1.0), ("b", "2024-01-01", 1.0)])
    rows = stage_by_date(weather, demand, CLOCK, copies=True)
    assert sorted((r.city, r.date.day, r.copies) for r in rows.collect()) == [("a", 1, 2), ("a", 1, 2), ("a", 2, 1), ("b", 1, 1)]
    gate = {r.date.day: (r.rows, r.failed) for r in quality.hard_failures_by_date(rows).collect()}
    assert gate == {1: (3, ["duplicate_keys"]), 2: (1, ["demand_range"])}
