"""Data-quality checks on joined city-day rows, and landing-health reports.

Hard checks (duplicate keys, implausible temperature, implausible demand) block the
curated write; soft checks (incomplete hours, thin dates) are kept as warnings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.dates import parse_date

# Plausibility bounds; both temperature bounds pass, demand must be positive.
MIN_TEMP_F, MAX_TEMP_F = -60.0, 140.0
MAX_DEMAND_MWH = 500_000.0
FULL_DAY_HOURS = 24
THIN_DATE_MIN_ROWS = 40

# Checks in evaluation order, with their severity.
CHECKS = (("duplicate_keys", "hard"), ("incomplete_hours", "soft"),
          ("temperature_range", "hard"), ("demand_range", "hard"), ("thin_dates", "soft"))


def implausible_temperature():
    t = F.col("temp_mean_f")
    return (t < MIN_TEMP_F) | (t > MAX_TEMP_F)


def implausible_demand():
    d = F.col("avg_demand_mwh")
    return (d <= 0) | (d > MAX_DEMAND_MWH)


def _short_day():
    return F.col("hours_collected") < FULL_DAY_HOURS


def dq_duplicate_keys(joined: DataFrame) -> DataFrame:
    """City-days with more than one joined row; the violation count is in keys."""
    return (joined.groupBy("city", "date").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def dq_incomplete_hours(joined: DataFrame) -> DataFrame:
    """Joined rows resting on fewer than 24 hourly readings (null hours pass)."""
    return joined.where(_short_day()).select("city", "date", "region_id", "hours_collected")


def dq_temperature_range(joined: DataFrame) -> DataFrame:
    return joined.where(implausible_temperature()).select("city", "date", "temp_mean_f")


def dq_demand_range(joined: DataFrame) -> DataFrame:
    return joined.where(implausible_demand()).select("city", "date", "region_id", "avg_demand_mwh")


def dq_thin_dates(joined: DataFrame, min_rows: int = THIN_DATE_MIN_ROWS) -> DataFrame:
    """Dates with at least one and fewer than ``min_rows`` joined rows."""
    return (joined.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") < min_rows))


def dq_report(joined: DataFrame, min_rows: int = THIN_DATE_MIN_ROWS) -> DataFrame:
    """All five checks in one pass: ``check, severity, violations, passed, blocks_write``.

    Row-level conditions are counted while grouping by city-day; that aggregate is
    rolled up by date and then to one row, so every check is evaluated even when an
    earlier one fails, and the joined rows are read once.
    """
    keyed = joined.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_short_day()).alias("inc"),
        F.count_if(implausible_temperature()).alias("tmp"),
        F.count_if(implausible_demand()).alias("dem"))
    dated = keyed.groupBy("date").agg(
        F.sum("rows").alias("rows"), F.count_if(F.col("rows") > 1).alias("dup"),
        F.sum("inc").alias("inc"), F.sum("tmp").alias("tmp"), F.sum("dem").alias("dem"))
    totals = dated.agg(
        F.coalesce(F.sum("dup"), F.lit(0)).alias("duplicate_keys"),
        F.coalesce(F.sum("inc"), F.lit(0)).alias("incomplete_hours"),
        F.coalesce(F.sum("tmp"), F.lit(0)).alias("temperature_range"),
        F.coalesce(F.sum("dem"), F.lit(0)).alias("demand_range"),
        F.count_if(F.col("rows") < min_rows).alias("thin_dates"))
    stack = ", ".join(f"'{name}', '{sev}', cast({name} as bigint)" for name, sev in CHECKS)
    long = totals.selectExpr(f"stack({len(CHECKS)}, {stack}) as (check, severity, violations)")
    hard_failed = F.max(F.when(F.col("severity") == "hard", F.col("violations") > 0)) \
        .over(_whole())
    return long.select("check", "severity", "violations",
                       (F.col("violations") == 0).alias("passed"),
                       F.coalesce(hard_failed, F.lit(False)).alias("blocks_write"))


def _whole():
    # Five rows only: a window over all of them is a single tiny partition.
    return Window.partitionBy(F.lit(0))


def first_hard_failure(report_rows) -> str | None:
    """The first failing hard check in evaluation order, from collected report rows."""
    by_name = {r["check"]: r for r in report_rows}
    for name, severity in CHECKS:
        row = by_name.get(name)
        if severity == "hard" and row is not None and row["violations"] > 0:
            return name
    return None


def stage_counts(raw_weather: DataFrame, raw_energy: DataFrame, joined: DataFrame,
                 report: DataFrame) -> DataFrame:
    """Raw weather, raw energy and joined row counts of a curation run, and its warnings."""
    w = raw_weather.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_weather").alias("stage"), "rows")
    e = raw_energy.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("raw_energy").alias("stage"), "rows")
    j = joined.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("joined").alias("stage"), "rows")
    warn = report.agg(F.count_if((F.col("severity") == "soft") & (F.col("violations") > 0))
                      .alias("rows")).select(F.lit("warnings").alias("stage"), "rows")
    return w.unionByName(e).unionByName(j).unionByName(warn)


def stage_counts_by_key(raw_weather: DataFrame, raw_energy: DataFrame, min_rows: int = THIN_DATE_MIN_ROWS) -> DataFrame:
    """``stage_counts`` straight from the raw feeds, without building the joined rows.

    A city-day joins as many rows as its usable weather records times its usable energy records,
    so one grouped count of both feeds gives all four figures. Rows are dealt by city-day before
    they are counted: a task that reads a large file would otherwise hold a counter for each of its city-days.
    """
    usable_w, usable_e = F.col("temp_mean_f").isNotNull(), F.col("avg_demand_mwh").isNotNull()
    none = F.lit(0)
    seen = raw_weather.select("city", "date", F.lit(1).alias("w"), none.alias("e"), usable_w.cast("int").alias("uw"),
                              none.alias("ue"), none.alias("short")) \
        .unionByName(raw_energy.select("city", "date", none.alias("w"), F.lit(1).alias("e"), none.alias("uw"), usable_e.cast("int").alias("ue"),
                                       F.coalesce((usable_e & _short_day()).cast("int"), none).alias("short")))
    keyed = seen.repartition("city", "date").groupBy("city", "date").agg(*[F.sum(c).alias(c) for c in ("w", "e", "uw", "ue", "short")])
    known = F.when(F.col("city").isNotNull() & F.col("date").isNotNull(), F.col("uw")).otherwise(0)
    dated = keyed.groupBy(parse_date("date").alias("date")).agg(
        F.sum("w").alias("w"), F.sum("e").alias("e"), F.sum(known * F.col("ue")).alias("joined"), F.sum(known * F.col("short")).alias("short"))
    total = lambda c: F.coalesce(F.sum(c), none).cast("long")
    warnings = (total("short") > 0).cast("long") + (F.count_if((F.col("joined") > 0) & (F.col("joined") < min_rows)) > 0).cast("long")
    totals = dated.agg(total("w").alias("raw_weather"), total("e").alias("raw_energy"), total("joined").alias("joined"), warnings.alias("warnings"))
    return totals.unpivot([], totals.columns, "stage", "rows")


def fanout_consistency(raw_energy: DataFrame) -> DataFrame:
    """Landings (region, date, ingested_at) whose cities disagree on the region's figures."""
    figures = F.struct("avg_demand_mwh", "max_demand_mwh", "min_demand_mwh", "hours_collected")
    agg = raw_energy.groupBy("region_id", "date", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(figures).alias("variants"))
    return agg.where(F.col("variants") > 1).select(
        "region_id", parse_date("date").alias("date"), "ingested_at", "rows", "variants")


def _feeds(raw_weather: DataFrame, raw_energy: DataFrame, *cols: str) -> DataFrame:
    w = raw_weather.select(F.lit("weather").alias("feed"), *cols)
    e = raw_energy.select(F.lit("energy").alias("feed"), *cols)
    return w.unionByName(e)


def late_landings(raw_weather: DataFrame, raw_energy: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Per feed and date, records landed more than ``max_lag_days`` after their date."""
    rows = _feeds(raw_weather, raw_energy, "date", "ingested_at")
    lag = F.datediff(parse_date(F.substring("ingested_at", 1, 10)), parse_date("date"))
    late = rows.withColumn("lag_days", lag).where(F.col("lag_days") > max_lag_days)
    return late.groupBy("feed", parse_date("date").alias("date")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag_days").cast("int").alias("max_lag_days"))


def partition_inventory(raw_weather: DataFrame, raw_energy: DataFrame) -> DataFrame:
    """Per feed and landed date: rows, distinct cities and first/last landing time."""
    rows = _feeds(raw_weather, raw_energy, "city", "date", "ingested_at")
    return rows.groupBy("feed", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at")) \
        .select("feed", parse_date("date").alias("date"), "rows", "cities",
                "first_ingested_at", "last_ingested_at")


def landed_dates(raw: DataFrame) -> DataFrame:
    """Distinct landed date texts of one raw feed, parsed."""
    return raw.select(parse_date("date").alias("date")).distinct()


def unmatched_city_days(raw_weather: DataFrame, raw_energy: DataFrame) -> DataFrame:
    """Per feed and city, cleaned rows whose exact city-date has no partner in the other feed.

    Both feeds are tagged and grouped once by ``(city, date)``: a key seen in only one
    feed is unmatched, with that feed's row count. One shuffle, no anti-joins.
    """
    w = raw_weather.where(F.col("temp_mean_f").isNotNull()).select("city", "date", F.lit(1).alias("w"), F.lit(0).alias("e"))
    e = raw_energy.where(F.col("avg_demand_mwh").isNotNull()).select("city", "date", F.lit(0).alias("w"), F.lit(1).alias("e"))
    keys = w.unionByName(e).groupBy("city", "date").agg(F.sum("w").alias("w"), F.sum("e").alias("e"))
    lonely = keys.where((F.col("w") == 0) | (F.col("e") == 0)).select(
        "city", "date", F.when(F.col("e") == 0, "weather").otherwise("energy").alias("feed"),
        F.greatest("w", "e").alias("n"))
    return lonely.groupBy("feed", "city").agg(
        F.sum("n").alias("unmatched_rows"), F.count_distinct("date").alias("unmatched_dates"))


def feed_freshness(raw_weather: DataFrame, raw_energy: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Per feed and month of the data date: how soon dates first landed.

    A date's lag is the calendar day of its first landing minus the date. Per feed and
    month: the number of landed dates, the share landed within ``on_time_days``, and
    the median, 90th percentile and largest lag. The percentiles are exact; Spark keeps
    one counter per distinct lag, and lags take few distinct values.
    """
    rows = _feeds(raw_weather, raw_energy, "date", "ingested_at")
    first = rows.groupBy("feed", "date").agg(F.min("ingested_at").alias("first_ingested_at"))
    lag = F.datediff(parse_date(F.substring("first_ingested_at", 1, 10)), parse_date("date"))
    dated = first.select("feed", F.date_format(parse_date("date"), "yyyy-MM").alias("month"),
                         lag.alias("lag")).where(F.col("month").isNotNull())
    return dated.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("dates"),
        (F.count_if(F.col("lag") <= on_time_days) / F.count(F.lit(1))).alias("on_time_share"),
        F.percentile("lag", 0.5).alias("median_lag_days"),
        F.percentile("lag", 0.9).alias("p90_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"))


def weather_gaps(raw_weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Per listed city, runs of consecutive days with no landed weather inside the span
    of landed weather dates: ``gap_start``, ``gap_end`` and ``days``.

    Landed days are reduced to one row per city and date before the window, so a city
    holds at most one row per calendar day in its partition.
    """
    landed = raw_weather.select("city", parse_date("date").alias("date")) \
        .where(F.col("date").isNotNull()).distinct()
    span = landed.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo, hi = span.first()
    if lo is None:
        return landed.select("city", F.col("date").alias("gap_start"),
                             F.col("date").alias("gap_end"), F.lit(0).alias("days")).where(F.lit(False))
    listed = cities.select("city").distinct()
    # Sentinels one day outside the span close the leading and trailing gaps.
    edges = listed.select("city", F.explode(F.array(F.lit(lo) - 1, F.lit(hi) + 1)).alias("date"))
    days = landed.join(listed, "city", "left_semi").unionByName(edges)
    prev = F.lag("date").over(Window.partitionBy("city").orderBy("date"))
    gaps = days.withColumn("prev", prev).where(F.datediff("date", "prev") > 1)
    return gaps.select("city", F.date_add("prev", 1).alias("gap_start"),
                       F.date_sub("date", 1).alias("gap_end"),
                       (F.datediff("date", "prev") - 1).alias("days"))


def city_weather_anomalies(clean_weather: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Weather records whose mean temperature lies at least ``threshold`` sample
    deviations from the city's mean for the same ISO week of the year (all years).

    Flags unit errors such as kelvin readings before they reach the quality gate.
    Per-group statistics are a partial aggregation joined back on ``(city, week)``;
    groups with fewer than 3 records or no spread give no rows.
    """
    rows = clean_weather.select("city", "date", F.weekofyear("date").alias("week"), "temp_mean_f")
    stats = rows.groupBy("city", "week").agg(
        F.avg("temp_mean_f").alias("week_mean"), F.stddev_samp("temp_mean_f").alias("week_sd"),
        F.count(F.lit(1)).alias("n"))
    stats = stats.where((F.col("n") >= 3) & (F.col("week_sd") > 0))
    z = (F.col("temp_mean_f") - F.col("week_mean")) / F.col("week_sd")
    return (rows.join(stats, ["city", "week"], "inner")
            .select("city", "date", "week", "temp_mean_f", "week_mean", z.alias("z"))
            .where(F.abs(F.col("z")) >= threshold))


def ledger_reconciliation(feed_runs: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Dates and feeds whose latest successful run claims other than what has landed.

    ``landed`` maps each feed to its raw table; a date's landed records are its distinct cities.
    ``lost``: claimed but nothing landed; ``short``: fewer landed; ``excess``: more landed;
    ``unreported``: landed without any successful run.
    """
    ok = F.when(F.col("error").isNull(), F.struct("run_ts", "run_id"))
    claims = feed_runs.groupBy(parse_date("run_date").alias("date"), F.col("source").alias("feed")) \
        .agg(F.max_by("records", ok).alias("claimed"))
    found = reduce(DataFrame.unionByName, [
        rows.select(parse_date("date").alias("date"), F.lit(feed).alias("feed"), "city") for feed, rows in landed.items()])
    counts = found.distinct().groupBy("date", "feed").agg(F.count("city").alias("landed"))
    claimed, landed_n = F.col("claimed"), F.col("landed")
    finding = (F.when(claimed.isNull() & (landed_n > 0), "unreported")
               .when((claimed > 0) & (landed_n == 0), "lost")
               .when(landed_n < claimed, "short").when(landed_n > claimed, "excess"))
    return claims.join(counts, ["date", "feed"], "full") \
        .select("date", "feed", "claimed", F.coalesce("landed", F.lit(0)).cast("long").alias("landed")) \
        .withColumn("finding", finding).where("finding is not null and date is not null")


def hard_failures_by_date(joined: DataFrame) -> DataFrame:
    """Per date, its joined rows and the names of the hard checks that it fails.

    Each row tells in ``copies`` how many rows its city-day has.
    """
    names = F.array_compact(F.array(
        F.when(F.max(F.col("copies") > 1), "duplicate_keys"), F.when(F.max(implausible_temperature()), "temperature_range"),
        F.when(F.max(implausible_demand()), "demand_range")))
    return joined.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), names.alias("failed"))
