"""Queries over the stored weather API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.dates import parse_date
from gridlake.operators import weather
from gridlake.plans.backfill import WEATHER, pending_dates_of
from gridlake.plans.common import date_span
from gridlake.sources.tables import read_table

# Each request's latest 200 body, decoded into days (reference SQL building block).
DECODED_SQL = """
succ AS (
 SELECT city, start_date, end_date, arg_max(request_id, attempt) AS request_id,
  arg_max(fetched_at, attempt) AS fetched_at, arg_max(body, attempt) AS body
 FROM weather_bodies WHERE http_status = 200 GROUP BY city, start_date, end_date),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM succ),
pos AS (SELECT *, unnest(range(json_array_length(j, '$.daily.time')::BIGINT)) AS i FROM parsed
 WHERE json_type(j, '$.daily.time') = 'ARRAY'),
decoded AS (
 SELECT request_id, city, start_date, end_date, fetched_at,
  try_cast(json_extract_string(j, '$.daily.time[' || i || ']') AS DATE) AS date,
  try_cast(json_extract_string(j, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max_f,
  try_cast(json_extract_string(j, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temp_min_f,
  try_cast(json_extract_string(j, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temp_mean_f,
  try_cast(json_extract_string(j, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_mm,
  try_cast(json_extract_string(j, '$.daily.windspeed_10m_max[' || i || ']') AS DOUBLE) AS windspeed_max_kmh
 FROM pos)"""


def api_span(spark: SparkSession, root: str) -> tuple:
    """Earliest request start and latest request end among the stored responses."""
    b = read_table(spark, root, "weather_bodies")
    lo, _ = date_span((b, parse_date("start_date")))
    _, hi = date_span((b, parse_date("end_date")))
    return lo, hi


def weather_requests(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """One weather request per listed city for a whole range (default: the stored
    responses' span)."""
    if start is None or end is None:
        start, end = api_span(spark, root)
    return weather.weather_requests(read_table(spark, root, "cities"), start, end)


WEATHER_REQUESTS_SQL = """SELECT city, lat AS latitude, lon AS longitude,
 (SELECT min(start_date) FROM weather_bodies) AS start_date,
 (SELECT max(end_date) FROM weather_bodies) AS end_date,
 'temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,windspeed_10m_max' AS daily,
 'fahrenheit' AS temperature_unit, 'America/New_York' AS timezone FROM cities"""


def fetch_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each request's outcome under the six-attempt retry rule."""
    return weather.fetch_responses(read_table(spark, root, "weather_bodies"))


FETCH_RESPONSES_SQL = """WITH t AS (SELECT * FROM weather_bodies WHERE attempt <= 6),
g AS (SELECT city, start_date, end_date,
  min(attempt) FILTER (WHERE http_status = 200) AS sa, count(*) AS n,
  arg_min(request_id, attempt) FILTER (WHERE http_status = 200) AS ok_id,
  arg_max(request_id, attempt) AS last_id FROM t GROUP BY ALL)
SELECT city, start_date, end_date, CASE WHEN sa IS NOT NULL THEN ok_id ELSE last_id END AS request_id,
 sa IS NOT NULL AS succeeded, sa::INT AS success_attempt,
 (CASE WHEN sa IS NOT NULL THEN sa ELSE least(n, 6) END)::INT AS attempts,
 (CASE WHEN sa IS NOT NULL THEN 2 ** (sa - 1) - 1 ELSE 2 ** least(n, 6) - 1 END)::BIGINT AS waited_s
FROM g"""


def decode_weather(spark: SparkSession, root: str) -> DataFrame:
    """One record per successful request and day of its body."""
    return weather.decode_weather(read_table(spark, root, "weather_bodies"))


DECODE_WEATHER_SQL = f"""WITH {DECODED_SQL}
SELECT request_id, city, date, temp_max_f, temp_min_f, temp_mean_f, precipitation_mm, windspeed_max_kmh
FROM decoded"""


def weather_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather records decoded from every stored response, one per city and date."""
    return weather.weather_records(read_table(spark, root, "weather_bodies"))


WEATHER_RECORDS_SQL = f"""WITH {DECODED_SQL},
inrange AS (SELECT * FROM decoded WHERE date BETWEEN start_date::DATE AND end_date::DATE),
cover AS (SELECT city, unnest(generate_series(start_date::DATE, end_date::DATE, INTERVAL 1 DAY))::DATE AS date,
  request_id, fetched_at FROM succ WHERE start_date::DATE <= end_date::DATE),
win AS (SELECT city, date, arg_max(request_id, (fetched_at, request_id)) AS request_id FROM cover GROUP BY ALL)
SELECT r.city, r.date, any_value(temp_max_f) AS temp_max_f, any_value(temp_min_f) AS temp_min_f,
 any_value(temp_mean_f) AS temp_mean_f, any_value(precipitation_mm) AS precipitation_mm,
 any_value(windspeed_max_kmh) AS windspeed_max_kmh, any_value(fetched_at) AS ingested_at
FROM inrange r JOIN win w ON r.city = w.city AND r.date = w.date AND r.request_id = w.request_id
GROUP BY r.city, r.date"""


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decoded weather records of dates still pending for the weather feed."""
    dec = weather.decode_weather(read_table(spark, root, "weather_bodies"))
    lo, hi = date_span((dec, F.col("date")))
    pend = pending_dates_of(spark, read_table(spark, root, "raw_weather"),
                            read_table(spark, root, "raw_energy"), lo, hi) \
        .where(F.col("feed") == WEATHER).select("date")
    return dec.join(pend, "date", "left_semi").select(
        "request_id", "city", "date", *weather.MEASURE_COLUMNS.values())


PENDING_ROWS_SQL = f"""WITH {DECODED_SQL}
SELECT request_id, city, date, temp_max_f, temp_min_f, temp_mean_f, precipitation_mm, windspeed_max_kmh
FROM decoded WHERE date IS NOT NULL AND date NOT IN (SELECT try_cast(date AS DATE) FROM raw_weather
 WHERE try_cast(date AS DATE) IS NOT NULL)"""
