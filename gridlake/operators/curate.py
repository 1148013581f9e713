"""Cleaning the two landed feeds, joining them, and deriving the curated columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions import labels
from gridlake.functions.dates import parse_date, partition_keys, utc
from gridlake.functions.numeric import exact, number

WEATHER_MEASURES = ("temp_max_f", "temp_min_f", "temp_mean_f", "precipitation_mm",
                    "windspeed_max_kmh")
DEMAND_FIGURES = ("avg_demand_mwh", "max_demand_mwh", "min_demand_mwh")
JOINED_COLUMNS = ("city", "date") + WEATHER_MEASURES + ("region_id",) + DEMAND_FIGURES + (
    "hours_collected",)


def clean_weather(raw_weather: DataFrame, keep_text_date: bool = False) -> DataFrame:
    """Seven weather columns with numeric measures; rows without a mean are dropped.

    City text is kept exactly as landed. With ``keep_text_date`` the original date text
    is kept next to the parsed date as ``date_text``, for exact-text joins.
    """
    cols = [F.col("city"), parse_date("date").alias("date")]
    cols += [number(m).alias(m) for m in WEATHER_MEASURES]
    if keep_text_date:
        cols.append(F.col("date").alias("date_text"))
    return raw_weather.select(*cols).where(F.col("temp_mean_f").isNotNull())


def clean_energy(raw_energy: DataFrame, keep_text_date: bool = False) -> DataFrame:
    """Seven energy columns with numeric figures; rows without an average are dropped."""
    cols = [F.col("city"), parse_date("date").alias("date"), F.col("region_id")]
    cols += [number(m).alias(m) for m in DEMAND_FIGURES]
    cols.append(F.col("hours_collected").try_cast("int").alias("hours_collected"))
    if keep_text_date:
        cols.append(F.col("date").alias("date_text"))
    return raw_energy.select(*cols).where(F.col("avg_demand_mwh").isNotNull())


def weather_demand_join(raw_weather: DataFrame, raw_energy: DataFrame, keep_text_date: bool = False) -> DataFrame:
    """Joined city-day rows: cleaned weather and energy paired on exact city and date text.

    Every matching pair is a row, so a key landed twice in each feed gives four rows.
    The join shuffles both sides on ``(city, date)``; that key spreads evenly even when
    one region or city is hot, because every city-day is its own key.
    """
    w = clean_weather(raw_weather, keep_text_date=True).drop("date")
    e = clean_energy(raw_energy, keep_text_date=True).drop("date")
    # Both sides are fact tables that grow with the data: never broadcast one of them.
    joined = w.join(e.hint("merge"), ["city", "date_text"], "inner")
    return joined.select(F.col("city"), parse_date("date_text").alias("date"),
                         *[F.col(c) for c in JOINED_COLUMNS[2:]], *["date_text"] * keep_text_date)


def temp_range(max_col: str = "temp_max_f", min_col: str = "temp_min_f"):
    """Max minus min, exact, rounded to 2 places with halves away from zero."""
    return F.round(exact(max_col) - exact(min_col), 2).cast("double")


def with_curated_columns(joined: DataFrame, processed_at: dt.datetime, *keep: str) -> DataFrame:
    """Add range, flags, the run's processing time and partition keys to joined rows; further columns to ``keep`` come last."""
    return joined.select(
        *[F.col(c) for c in JOINED_COLUMNS],
        temp_range().alias("temp_range_f"),
        labels.is_hot_day().alias("is_hot_day"),
        labels.is_cold_day().alias("is_cold_day"),
        F.lit(utc(processed_at)).cast("timestamp").alias("processed_at"),
        *partition_keys("date"), *keep)


def audit_stamp(df: DataFrame, processed_at: dt.datetime, name: str = "processed_at") -> DataFrame:
    """Stamp every row with one instant taken from the caller's clock.

    The value is a literal, so every task writes the same instant however the work is
    split or retried.
    """
    return df.withColumn(name, F.lit(utc(processed_at)).cast("timestamp"))


def in_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows whose date lies in ``[start, end]``; ``None`` leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return df.where(cond)


def text_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Range filter on a ``YYYY-MM-DD`` text column; pushed down to the Parquet scan.

    ISO date text sorts like the dates it names, so the filter needs no parse.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(str(start)))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(str(end)))
    return df.where(cond)
