"""Explicit schemas of every stored table and API payload.

Nothing is inferred on read: inference costs an extra pass and lets one odd file change
a column's type.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CITIES = _struct(("city", StringType()), ("lat", DoubleType()), ("lon", DoubleType()))

CITY_REGIONS = _struct(("city", StringType()), ("region_id", StringType()))

RAW_WEATHER = _struct(
    ("city", StringType()), ("date", StringType()),
    ("temp_max_f", DoubleType()), ("temp_min_f", DoubleType()), ("temp_mean_f", DoubleType()),
    ("precipitation_mm", DoubleType()), ("windspeed_max_kmh", DoubleType()),
    ("ingested_at", StringType()))

RAW_ENERGY = _struct(
    ("city", StringType()), ("region_id", StringType()), ("date", StringType()),
    ("avg_demand_mwh", DoubleType()), ("max_demand_mwh", DoubleType()),
    ("min_demand_mwh", DoubleType()), ("hours_collected", IntegerType()),
    ("ingested_at", StringType()))

WEATHER_BODIES = _struct(
    ("request_id", LongType()), ("city", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("start_date", StringType()), ("end_date", StringType()),
    ("attempt", IntegerType()), ("http_status", IntegerType()),
    ("fetched_at", TimestampType()), ("body", StringType()))

DEMAND_READINGS = _struct(
    ("respondent", StringType()), ("period", StringType()), ("type", StringType()),
    ("value", StringType()), ("value_units", StringType()), ("fetched_at", TimestampType()))

FEED_RUNS = _struct(
    ("run_id", LongType()), ("run_date", StringType()), ("run_ts", TimestampType()),
    ("trigger", StringType()), ("source", StringType()), ("records", LongType()),
    ("duration_ms", LongType()), ("error", StringType()))

# What is kept of each attempt at a request, beside the request's own columns.
ATTEMPT = _struct(("attempt", IntegerType()), ("http_status", IntegerType()),
                  ("fetched_at", TimestampType()), ("body", StringType()), ("error", StringType()))

# Hourly demand API body; the service writes the unit's name with a hyphen.
DEMAND_BODY = StructType([StructField("response", StructType([StructField("data", ArrayType(_struct(
    ("respondent", StringType()), ("period", StringType()), ("type", StringType()),
    ("value", StringType()), ("value-units", StringType()))), True)]), True)])

TABLES = {
    "cities": CITIES,
    "city_regions": CITY_REGIONS,
    "raw_weather": RAW_WEATHER,
    "raw_energy": RAW_ENERGY,
    "energy_relandings": RAW_ENERGY,
    "weather_bodies": WEATHER_BODIES,
    "demand_readings": DEMAND_READINGS,
    "feed_runs": FEED_RUNS,
}

# Raw JSON records are read with every measure as text, then cast: a JSON string such
# as "12" read straight into a double field would come back null.
RAW_ENERGY_JSON = _struct(
    ("city", StringType()), ("region_id", StringType()), ("date", StringType()),
    ("avg_demand_mwh", StringType()), ("max_demand_mwh", StringType()),
    ("min_demand_mwh", StringType()), ("hours_collected", StringType()),
    ("ingested_at", StringType()))

RAW_WEATHER_JSON = _struct(
    ("city", StringType()), ("date", StringType()),
    ("temp_max_f", StringType()), ("temp_min_f", StringType()), ("temp_mean_f", StringType()),
    ("precipitation_mm", StringType()), ("windspeed_max_kmh", StringType()),
    ("ingested_at", StringType()))

# Daily weather API body: parallel arrays, read as text so that a stray non-numeric
# element only nulls itself.
WEATHER_MEASURE_ARRAYS = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
                          "precipitation_sum", "windspeed_10m_max")
WEATHER_BODY = StructType([
    StructField("daily", StructType(
        [StructField("time", ArrayType(StringType()), True)]
        + [StructField(name, ArrayType(StringType()), True) for name in WEATHER_MEASURE_ARRAYS]),
        True),
])

CURATED = _struct(
    ("city", StringType()), ("date", DateType()),
    ("temp_max_f", DoubleType()), ("temp_min_f", DoubleType()), ("temp_mean_f", DoubleType()),
    ("precipitation_mm", DoubleType()), ("windspeed_max_kmh", DoubleType()),
    ("region_id", StringType()), ("avg_demand_mwh", DoubleType()),
    ("max_demand_mwh", DoubleType()), ("min_demand_mwh", DoubleType()),
    ("hours_collected", IntegerType()), ("temp_range_f", DoubleType()),
    ("is_hot_day", BooleanType()), ("is_cold_day", BooleanType()),
    ("processed_at", TimestampType()), ("year", StringType()), ("month", StringType()),
    ("day", StringType()))
