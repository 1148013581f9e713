"""Shared inputs of the plans and helpers for their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.dates import parse_date
from gridlake.operators.curate import text_date_range, weather_demand_join
from gridlake.sources.tables import read_table


def joined_rows(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Joined city-day rows of the stored raw tables, optionally limited to a date range.

    The range is applied to the date text of both raw tables before the join, where it
    is pushed into the Parquet scans.
    """
    w = text_date_range(read_table(spark, root, "raw_weather"), start, end)
    e = text_date_range(read_table(spark, root, "raw_energy"), start, end)
    return weather_demand_join(w, e)


def date_span(*frames_and_cols) -> tuple:
    """Earliest and latest date over several (frame, column expression) pairs.

    One small aggregation per frame; only two dates reach the driver.
    """
    lows, highs = [], []
    for df, col in frames_and_cols:
        row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        if row["lo"] is not None:
            lows.append(row["lo"])
            highs.append(row["hi"])
    if not lows:
        return None, None
    return min(lows), max(highs)


def raw_date_span(spark: SparkSession, root: str) -> tuple:
    """Earliest and latest landed date across both raw tables."""
    return date_span((read_table(spark, root, "raw_weather"), parse_date("date")),
                     (read_table(spark, root, "raw_energy"), parse_date("date")))


# ---------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB dialect, views named like the tables).

JOINED_SQL = """
SELECT w.city, try_cast(w.date AS DATE) AS date, w.temp_max_f, w.temp_min_f, w.temp_mean_f,
       w.precipitation_mm, w.windspeed_max_kmh, e.region_id, e.avg_demand_mwh,
       e.max_demand_mwh, e.min_demand_mwh, e.hours_collected
FROM raw_weather w JOIN raw_energy e ON w.city = e.city AND w.date = e.date
WHERE w.temp_mean_f IS NOT NULL AND e.avg_demand_mwh IS NOT NULL
"""

SEASON_SQL = """CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter'
 WHEN month(date) IN (3, 4, 5) THEN 'Spring'
 WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"""

BAND_SQL = """CASE WHEN temp_mean_f < 32 THEN 'Freezing' WHEN temp_mean_f < 50 THEN 'Cold'
 WHEN temp_mean_f < 70 THEN 'Mild' ELSE 'Hot' END"""

LABEL_SQL = """CASE WHEN temp_mean_f >= 80 THEN 'Hot (≥80°F)'
 WHEN temp_mean_f <= 32 THEN 'Cold (≤32°F)' ELSE 'Moderate' END"""

RANGE_SQL = ("round(temp_max_f::DECIMAL(30,10) - temp_min_f::DECIMAL(30,10), 2)::DOUBLE")


def sql_mean(expr: str) -> str:
    """Exact mean as a double."""
    return f"(sum(({expr})::DECIMAL(30,10)) / count({expr}))::DOUBLE"


def sql_round_mean(expr: str, places: int, half_even: bool = False) -> str:
    """Exact mean rounded at ``places`` using integer arithmetic (no double ties)."""
    units = f"sum((({expr})::DECIMAL(30,10) * 10000000000)::HUGEINT)"
    n = f"count({expr})"
    k = 10 ** (10 - places)
    d = f"({n} * {k})::HUGEINT"
    a = f"abs({units})"
    if half_even:
        q = f"({a} // {d})"
        r = f"({a} % {d})"
        mag = (f"(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} < {d} THEN {q} "
               f"ELSE {q} + ({q} % 2) END)")
    else:
        mag = f"((2 * {a} + {d}) // (2 * {d}))"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE sign({units}) * {mag} END)::DOUBLE"
            f" / {10 ** places}")


def sql_round_value(expr: str, places: int) -> str:
    """A value rounded exactly, halves away from zero."""
    return f"round(({expr})::DECIMAL(30,10), {places})::DOUBLE"
