"""Dates: parsing, partition keys and inclusive day spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str = "date") -> Column:
    """A ``YYYY-MM-DD`` text as a date; null when it is not one."""
    return F.try_to_date(_c(col), "yyyy-MM-dd")


def partition_keys(date: Column | str = "date") -> list[Column]:
    """``year``, zero-padded ``month`` and ``day`` as text."""
    d = _c(date)
    return [F.date_format(d, "yyyy").alias("year"),
            F.date_format(d, "MM").alias("month"),
            F.date_format(d, "dd").alias("day")]


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def date_spine(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; empty when start is after end.

    The spine is generated on executors by ``sequence``; its size is the length of the
    range, never the size of any table.
    """
    start, end = as_date(start), as_date(end)
    one = spark.range(1)
    if start is None or end is None or start > end:
        return one.select(F.lit(None).cast("date").alias(name)).where(F.lit(False))
    return one.select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def explode_days(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` inclusive as an array; empty when reversed or null."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def utc(clock: dt.datetime) -> dt.datetime:
    """The instant that a clock shows; one without a zone shows UTC, wherever the process runs."""
    return clock if clock.tzinfo else clock.replace(tzinfo=dt.timezone.utc)
