"""Building each feed's landing records for a set of dates, with per-date outcomes.

Both the daily ingest and the backfills use these builders, for one date or for a
whole range at once: the work is set-based, never a loop over dates.

Weather for date d: for every city of the city list, the latest status-200 attempt
among requests whose range covers d is decoded for day d. The feed fails for d when a
listed city has no such attempt or d yields no records.

Energy for date d: d's current hourly readings rolled up per region and copied to the
mapped cities. The feed fails for d when that gives no records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.dates import as_date, parse_date
from gridlake.operators import demand, weather
from gridlake.sources.staging import settle

WEATHER, ENERGY = "weather", "energy"


@dataclass
class FeedBuild:
    """Records of one feed for a set of dates, and one outcome row per date.

    ``outcomes`` has ``date, records, failed, error``; ``records`` has the raw layer's
    columns (``date`` as a date).
    """

    records: DataFrame
    outcomes: DataFrame


def bodies_in_range(bodies: DataFrame, start, end) -> DataFrame:
    """Requests whose range overlaps ``[start, end]`` (text predicates, pushed down)."""
    s, e = as_date(start), as_date(end)
    return bodies.where((F.col("start_date") <= F.lit(e.isoformat()))
                        & (F.col("end_date") >= F.lit(s.isoformat())))


def readings_in_range(readings: DataFrame, start, end) -> DataFrame:
    """Readings whose period falls on a day in ``[start, end]``."""
    s, e = as_date(start), as_date(end)
    pushed = readings.where((F.col("period") >= F.lit(s.isoformat()))
                            & (F.col("period") < F.lit(e.isoformat() + "U")))
    d = demand.period_date()
    return pushed.where(d.between(F.lit(s), F.lit(e)))


def build_weather(bodies: DataFrame, cities: DataFrame, dates: DataFrame, start, end) -> FeedBuild:
    """Weather records and outcomes for the dates in ``dates`` (within ``[start, end]``)."""
    b = bodies_in_range(bodies, start, end)
    listed = cities.select("city").distinct()
    n_cities = listed.count()
    cover = (weather.coverage_winners(b).join(dates, "date", "left_semi")
             .join(listed, "city", "left_semi"))
    # Settled, as the records are both counted and landed: their bodies are shuffled and decoded once.
    records = settle(weather.weather_records(b).join(dates, "date", "left_semi")
                     .join(listed, "city", "left_semi")
                     .select("city", "date", *weather.MEASURE_COLUMNS.values(),
                             F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ingested_at")),
                     "weather-records")
    covered = cover.groupBy("date").agg(F.count_distinct("city").alias("covered"))
    counts = records.groupBy("date").agg(F.count(F.lit(1)).alias("records"))
    out = (dates.join(covered, "date", "left").join(counts, "date", "left")
           .select("date", F.coalesce("covered", F.lit(0)).alias("covered"),
                   F.coalesce("records", F.lit(0)).cast("long").alias("records")))
    missing = F.col("covered") < F.lit(n_cities)
    empty = F.col("records") == 0
    day = F.date_format("date", "yyyy-MM-dd")
    error = (F.when(missing, F.format_string("weather feed: %d of %d cities have no successful response for %s",
                                             F.lit(n_cities) - F.col("covered"), F.lit(n_cities), day))
             .when(empty, F.format_string("weather feed: no records returned for %s", day)))
    outcomes = out.select("date", "records", (missing | empty).alias("failed"), error.alias("error"))
    return FeedBuild(records, outcomes)


def build_energy(readings: DataFrame, city_regions: DataFrame, dates: DataFrame, start, end) -> FeedBuild:
    """Energy records and outcomes for the dates in ``dates`` (within ``[start, end]``)."""
    r = readings_in_range(readings, start, end)
    return energy_of(demand.hourly_to_daily(r, with_ingested_at=True), city_regions, dates)


def energy_of(daily: DataFrame, city_regions: DataFrame, dates: DataFrame) -> FeedBuild:
    """Energy records and outcomes from region-day figures, for the dates in ``dates``."""
    daily = daily.join(dates, "date", "left_semi")
    records = demand.region_fanout(daily, city_regions).select(
        "city", "region_id", "date", "avg_demand_mwh", "max_demand_mwh", "min_demand_mwh",
        "hours_collected",
        F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ingested_at"))
    counts = records.groupBy("date").agg(F.count(F.lit(1)).alias("records"))
    out = dates.join(counts, "date", "left").select(
        "date", F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    empty = F.col("records") == 0
    error = F.when(empty, F.format_string("energy feed: no records returned for %s",
                                          F.date_format("date", "yyyy-MM-dd")))
    return FeedBuild(records, out.select("date", "records", empty.alias("failed"), error.alias("error")))


def landed_dates(raw: DataFrame) -> DataFrame:
    """Dates (parsed from the date text) that have at least one landed row."""
    return raw.select(parse_date(F.col("date").cast("string")).alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
