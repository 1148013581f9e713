"""Cleaning, derived columns, the joined rows and the quality checks, over the stored
raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import labels
from gridlake.functions.dates import parse_date, partition_keys as key_columns
from gridlake.operators import curate, quality
from gridlake.plans.common import JOINED_SQL, RANGE_SQL, date_span, joined_rows
from gridlake.sources.tables import read_table

_J = f"WITH joined AS ({JOINED_SQL})\n"

# Processing instant used when a caller supplies no clock of its own.
DEFAULT_CLOCK = dt.datetime(2026, 1, 1, 6, 0, 0)


def clean_weather(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather with numeric measures, rows without a mean temperature dropped."""
    return curate.clean_weather(read_table(spark, root, "raw_weather"))


CLEAN_WEATHER_SQL = """SELECT city, try_cast(date AS DATE) AS date, temp_max_f, temp_min_f,
 temp_mean_f, precipitation_mm, windspeed_max_kmh FROM raw_weather WHERE temp_mean_f IS NOT NULL"""


def clean_energy(spark: SparkSession, root: str) -> DataFrame:
    """Raw energy with numeric figures, rows without an average demand dropped."""
    return curate.clean_energy(read_table(spark, root, "raw_energy"))


CLEAN_ENERGY_SQL = """SELECT city, try_cast(date AS DATE) AS date, region_id, avg_demand_mwh,
 max_demand_mwh, min_demand_mwh, hours_collected FROM raw_energy WHERE avg_demand_mwh IS NOT NULL"""


def temp_range(spark: SparkSession, root: str) -> DataFrame:
    """Each weather record's daily temperature range, rounded to 2 places."""
    w = read_table(spark, root, "raw_weather")
    return w.select("city", parse_date("date").alias("date"), curate.temp_range().alias("temp_range_f"))


TEMP_RANGE_SQL = f"SELECT city, try_cast(date AS DATE) AS date, {RANGE_SQL} AS temp_range_f FROM raw_weather"


def hot_cold_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each weather record flagged as a hot day and as a cold day."""
    w = read_table(spark, root, "raw_weather")
    return w.select("city", parse_date("date").alias("date"),
                    labels.is_hot_day().alias("is_hot_day"), labels.is_cold_day().alias("is_cold_day"))


HOT_COLD_FLAGS_SQL = """SELECT city, try_cast(date AS DATE) AS date,
 coalesce(temp_mean_f >= 80, false) AS is_hot_day, coalesce(temp_mean_f <= 32, false) AS is_cold_day
FROM raw_weather"""


def audit_stamp(spark: SparkSession, root: str, clock: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Every raw energy row stamped with one processing instant."""
    e = read_table(spark, root, "raw_energy").select("city", "date")
    return curate.audit_stamp(e, clock)


AUDIT_STAMP_SQL = "SELECT city, date, TIMESTAMP '2026-01-01 06:00:00' AS processed_at FROM raw_energy"


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and day partition keys of each distinct weather date."""
    d = read_table(spark, root, "raw_weather").select(parse_date("date").alias("date")).distinct()
    return d.select("date", *key_columns("date"))


PARTITION_KEYS_SQL = """SELECT DISTINCT try_cast(date AS DATE) AS date, strftime(try_cast(date AS DATE), '%Y') AS year,
 strftime(try_cast(date AS DATE), '%m') AS month, strftime(try_cast(date AS DATE), '%d') AS day FROM raw_weather"""


def single_day_slice(spark: SparkSession, root: str, day=None, clock: dt.datetime | None = None) -> DataFrame:
    """One date's landed weather records: ``day``, or the day before ``clock`` in UTC.

    Without either, the latest landed weather date is used.
    """
    w = read_table(spark, root, "raw_weather")
    if day is None and clock is not None:
        day = (clock.date() - dt.timedelta(days=1))
    if day is None:
        day = w.agg(F.max("date")).first()[0]
    return w.where(F.col("date") == F.lit(str(day)))


SINGLE_DAY_SLICE_SQL = "SELECT * FROM raw_weather WHERE date = (SELECT max(date) FROM raw_weather)"


def weather_demand_join(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned weather and energy paired on exact city and date text."""
    return joined_rows(spark, root)


WEATHER_DEMAND_JOIN_SQL = JOINED_SQL


def dq_duplicate_keys(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return quality.dq_duplicate_keys(curate.in_date_range(joined_rows(spark, root, start, end), start, end))


DQ_DUPLICATE_KEYS_SQL = _J + "SELECT city, date, count(*) AS rows FROM joined GROUP BY ALL HAVING count(*) > 1"


def dq_incomplete_hours(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return quality.dq_incomplete_hours(curate.in_date_range(joined_rows(spark, root, start, end), start, end))


DQ_INCOMPLETE_HOURS_SQL = _J + "SELECT city, date, region_id, hours_collected FROM joined WHERE hours_collected < 24"


def dq_temperature_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return quality.dq_temperature_range(curate.in_date_range(joined_rows(spark, root, start, end), start, end))


DQ_TEMPERATURE_RANGE_SQL = _J + "SELECT city, date, temp_mean_f FROM joined WHERE temp_mean_f < -60 OR temp_mean_f > 140"


def dq_demand_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return quality.dq_demand_range(curate.in_date_range(joined_rows(spark, root, start, end), start, end))


DQ_DEMAND_RANGE_SQL = _J + """SELECT city, date, region_id, avg_demand_mwh FROM joined
WHERE avg_demand_mwh <= 0 OR avg_demand_mwh > 500000"""


def dq_thin_dates(spark: SparkSession, root: str, start=None, end=None,
                  min_rows: int = quality.THIN_DATE_MIN_ROWS) -> DataFrame:
    return quality.dq_thin_dates(curate.in_date_range(joined_rows(spark, root, start, end), start, end), min_rows)


DQ_THIN_DATES_SQL = _J + "SELECT date, count(*) AS rows FROM joined GROUP BY date HAVING count(*) < 40"


def dq_report(spark: SparkSession, root: str, start=None, end=None,
              min_rows: int = quality.THIN_DATE_MIN_ROWS) -> DataFrame:
    """All five checks with severity, violation count, pass flag and the write gate."""
    return quality.dq_report(curate.in_date_range(joined_rows(spark, root, start, end), start, end), min_rows)


DQ_REPORT_SQL = _J + """, c AS (
 SELECT 'duplicate_keys' AS "check", 'hard' AS severity,
  (SELECT count(*) FROM (SELECT city, date FROM joined GROUP BY ALL HAVING count(*) > 1)) AS violations
 UNION ALL SELECT 'incomplete_hours', 'soft', (SELECT count(*) FROM joined WHERE hours_collected < 24)
 UNION ALL SELECT 'temperature_range', 'hard', (SELECT count(*) FROM joined WHERE temp_mean_f < -60 OR temp_mean_f > 140)
 UNION ALL SELECT 'demand_range', 'hard', (SELECT count(*) FROM joined WHERE avg_demand_mwh <= 0 OR avg_demand_mwh > 500000)
 UNION ALL SELECT 'thin_dates', 'soft', (SELECT count(*) FROM (SELECT date FROM joined GROUP BY date HAVING count(*) < 40)))
SELECT "check", severity, violations, violations = 0 AS passed,
 (SELECT count(*) FROM c WHERE severity = 'hard' AND violations > 0) > 0 AS blocks_write FROM c"""


def stage_counts(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Raw weather, raw energy and joined row counts of a curation run, and its warnings."""
    w = curate.text_date_range(read_table(spark, root, "raw_weather"), start, end)
    e = curate.text_date_range(read_table(spark, root, "raw_energy"), start, end)
    return quality.stage_counts_by_key(w, e)


STAGE_COUNTS_SQL = _J + """SELECT 'raw_weather' AS stage, count(*) AS rows FROM raw_weather
UNION ALL SELECT 'raw_energy', count(*) FROM raw_energy
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'warnings',
 ((SELECT count(*) FROM joined WHERE hours_collected < 24) > 0)::INT
 + ((SELECT count(*) FROM (SELECT date FROM joined GROUP BY date HAVING count(*) < 40)) > 0)::INT"""


def unmatched_city_days(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and city, cleaned rows that find no partner in the other feed."""
    return quality.unmatched_city_days(read_table(spark, root, "raw_weather"),
                                       read_table(spark, root, "raw_energy"))


UNMATCHED_CITY_DAYS_SQL = """WITH w AS (SELECT city, date FROM raw_weather WHERE temp_mean_f IS NOT NULL),
 e AS (SELECT city, date FROM raw_energy WHERE avg_demand_mwh IS NOT NULL),
 u AS (SELECT 'weather' AS feed, * FROM w WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.city = w.city AND e.date = w.date)
  UNION ALL SELECT 'energy', * FROM e WHERE NOT EXISTS (SELECT 1 FROM w WHERE e.city = w.city AND e.date = w.date))
SELECT feed, city, count(*) AS unmatched_rows, count(DISTINCT date) AS unmatched_dates FROM u GROUP BY ALL"""


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and date, records landed more than one day after their date."""
    return quality.late_landings(read_table(spark, root, "raw_weather"),
                                 read_table(spark, root, "raw_energy"))


LATE_LANDINGS_SQL = """WITH r AS (
 SELECT 'weather' AS feed, date, ingested_at FROM raw_weather
 UNION ALL SELECT 'energy', date, ingested_at FROM raw_energy),
 l AS (SELECT feed, try_cast(date AS DATE) AS date,
  date_diff('day', try_cast(date AS DATE), try_cast(substr(ingested_at, 1, 10) AS DATE)) AS lag FROM r)
SELECT feed, date, count(*) AS late_rows, max(lag)::INT AS max_lag_days FROM l WHERE lag > 1 GROUP BY ALL"""


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landed date: rows, cities and first and last landing time."""
    return quality.partition_inventory(read_table(spark, root, "raw_weather"),
                                       read_table(spark, root, "raw_energy"))


PARTITION_INVENTORY_SQL = """WITH r AS (
 SELECT 'weather' AS feed, city, date, ingested_at FROM raw_weather
 UNION ALL SELECT 'energy', city, date, ingested_at FROM raw_energy)
SELECT feed, try_cast(date AS DATE) AS date, count(*) AS rows, count(DISTINCT city) AS cities,
 min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM r GROUP BY feed, date"""


def fanout_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Landings whose cities disagree on their region's demand figures."""
    return quality.fanout_consistency(read_table(spark, root, "raw_energy"))


FANOUT_CONSISTENCY_SQL = """SELECT region_id, try_cast(date AS DATE) AS date, ingested_at, count(*) AS rows,
 count(DISTINCT (avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected)) AS variants
FROM raw_energy GROUP BY region_id, date, ingested_at
HAVING count(DISTINCT (avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected)) > 1"""


def incremental_scan(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Weather and energy records whose date text lies in ``[start, end]`` (default: the
    whole landed span), labelled by feed. The range is pushed into both Parquet scans."""
    rw = read_table(spark, root, "raw_weather")
    re_ = read_table(spark, root, "raw_energy")
    if start is None or end is None:
        start, end = date_span((rw, parse_date("date")), (re_, parse_date("date")))
    if start is None or start > end:
        start, end = dt.date(1, 1, 2), dt.date(1, 1, 1)
    cols = ["city", parse_date("date").alias("date"), "ingested_at"]
    w = curate.text_date_range(rw, start, end).select(F.lit("weather").alias("feed"), *cols)
    e = curate.text_date_range(re_, start, end).select(F.lit("energy").alias("feed"), *cols)
    return w.unionByName(e)


INCREMENTAL_SCAN_SQL = """SELECT 'weather' AS feed, city, try_cast(date AS DATE) AS date, ingested_at FROM raw_weather
UNION ALL SELECT 'energy', city, try_cast(date AS DATE), ingested_at FROM raw_energy"""


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and month, how soon dates first landed (share on time, lag percentiles)."""
    return quality.feed_freshness(read_table(spark, root, "raw_weather"),
                                  read_table(spark, root, "raw_energy"))


FEED_FRESHNESS_SQL = """WITH r AS (SELECT 'weather' AS feed, date, ingested_at FROM raw_weather
  UNION ALL SELECT 'energy', date, ingested_at FROM raw_energy),
 f AS (SELECT feed, date, min(ingested_at) AS first_ingested_at FROM r GROUP BY ALL),
 l AS (SELECT feed, strftime(try_cast(date AS DATE), '%Y-%m') AS month,
  date_diff('day', try_cast(date AS DATE), try_cast(substr(first_ingested_at, 1, 10) AS DATE)) AS lag FROM f)
SELECT feed, month, count(*) AS dates, count(*) FILTER (WHERE lag <= 1) / count(*) AS on_time_share,
 quantile_cont(lag, 0.5) AS median_lag_days, quantile_cont(lag, 0.9) AS p90_lag_days, max(lag)::INT AS max_lag_days
FROM l WHERE month IS NOT NULL GROUP BY ALL"""


def weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per listed city, runs of days with no landed weather."""
    return quality.weather_gaps(read_table(spark, root, "raw_weather"), read_table(spark, root, "cities"))


WEATHER_GAPS_SQL = """WITH l AS (SELECT DISTINCT city, try_cast(date AS DATE) AS date FROM raw_weather
  WHERE try_cast(date AS DATE) IS NOT NULL),
 s AS (SELECT min(date) AS lo, max(date) AS hi FROM l),
 c AS (SELECT DISTINCT city FROM cities),
 d AS (SELECT l.city, l.date FROM l JOIN c USING (city)
  UNION ALL SELECT city, lo - 1 FROM c, s UNION ALL SELECT city, hi + 1 FROM c, s),
 p AS (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS prev FROM d)
SELECT city, prev + 1 AS gap_start, date - 1 AS gap_end, (date_diff('day', prev, date) - 1)::INT AS days
FROM p WHERE date_diff('day', prev, date) > 1"""


def city_weather_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Weather records far from the city's usual mean temperature for that week."""
    return quality.city_weather_anomalies(curate.clean_weather(read_table(spark, root, "raw_weather")))


CITY_WEATHER_ANOMALIES_SQL = """WITH w AS (SELECT city, try_cast(date AS DATE) AS date,
  weekofyear(try_cast(date AS DATE)) AS week, temp_mean_f FROM raw_weather WHERE temp_mean_f IS NOT NULL),
 g AS (SELECT city, week, avg(temp_mean_f) AS week_mean, stddev_samp(temp_mean_f) AS sd, count(*) AS n
  FROM w GROUP BY ALL)
SELECT w.city, w.date, w.week, w.temp_mean_f, g.week_mean, (w.temp_mean_f - g.week_mean) / g.sd AS z
FROM w JOIN g USING (city, week)
WHERE g.n >= 3 AND g.sd > 0 AND abs((w.temp_mean_f - g.week_mean) / g.sd) >= 3"""


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Dates and feeds for which the run records and the landed records disagree."""
    return quality.ledger_reconciliation(read_table(spark, root, "feed_runs"), {
        "weather": read_table(spark, root, "raw_weather"), "energy": read_table(spark, root, "raw_energy")})


LEDGER_RECONCILIATION_SQL = """WITH c AS (
 SELECT run_date::DATE AS date, source AS feed, arg_max(records, (run_ts, run_id)) FILTER (WHERE error IS NULL) AS claimed
 FROM feed_runs GROUP BY ALL),
l AS (
 SELECT try_cast(date AS DATE) AS date, 'weather' AS feed, count(DISTINCT city) AS landed FROM raw_weather GROUP BY ALL
 UNION ALL SELECT try_cast(date AS DATE), 'energy', count(DISTINCT city) FROM raw_energy GROUP BY ALL),
b AS (SELECT date, feed, claimed, coalesce(landed, 0) AS landed FROM c FULL JOIN l USING (date, feed))
SELECT date, feed, claimed, landed, CASE WHEN claimed IS NULL THEN 'unreported' WHEN landed = 0 THEN 'lost'
 WHEN landed < claimed THEN 'short' ELSE 'excess' END AS finding
FROM b WHERE coalesce(claimed, 0) <> landed OR claimed IS NULL AND landed > 0"""
