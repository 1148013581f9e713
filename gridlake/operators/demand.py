"""Hourly grid demand: decoding readings, resolving revisions, daily rollup, fan-out.

Readings arrive once per region and hour, may be fetched again later with a changed
value (a revision), and may repeat exactly. The current value of an hour is the one
with the latest ``fetched_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.dates import as_date, parse_date
from gridlake.functions.labels import season
from gridlake.functions.joins import dimension_join
from gridlake.functions.numeric import decimal_text, round_half_even
from gridlake.functions.text import fold_name

# The hourly period text is a UTC hour, ``YYYY-MM-DDTHH``.
PERIOD_FORMAT = "yyyy-MM-dd'T'HH"

FIGURES = ("avg_demand_mwh", "max_demand_mwh", "min_demand_mwh", "hours_collected")

# Retry rule of the demand API: at most five attempts.
MAX_ATTEMPTS = 5


def period_start(col: str = "period"):
    return F.try_to_timestamp(F.col(col), F.lit(PERIOD_FORMAT))


def period_date(col: str = "period"):
    return F.to_date(period_start(col))


def decode_demand(readings: DataFrame) -> DataFrame:
    """Readings whose value text is a decimal number, parsed; others are dropped.

    Repeats and revisions are kept; they are resolved by ``current_readings``.
    """
    value = decimal_text("value")
    return (readings.select("respondent", period_start().alias("period_start"),
                            value.cast("double").alias("value"), "fetched_at")
            .where(F.col("value").isNotNull())
            .select("respondent", "period_start", F.to_date("period_start").alias("date"),
                    "value", "fetched_at"))


def current_readings(readings: DataFrame, *within: str) -> DataFrame:
    """For each respondent and period, the row(s) of the latest fetch, repeats once.

    One aggregation per respondent, period and type keeps the latest fetch's value.
    Its map-side partial aggregation collapses exact copies and superseded fetches
    before anything is shuffled, so an hour fetched or copied very many times never
    piles up in one task. A window over the (tiny) per-type rows then keeps the types
    present at the hour's latest fetch. With ``within`` columns, the latest fetch is the
    latest of each of their values.
    """
    keyed = readings.withColumn("date", period_date())
    per_type = keyed.groupBy("respondent", "date", "period", "type", *within).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("value", "fetched_at").alias("value"))
    latest = F.max("fetched_at").over(Window.partitionBy("respondent", "date", "period", *within))
    return (per_type.withColumn("_latest", latest)
            .where(F.col("fetched_at") == F.col("_latest")).drop("_latest"))


def counted_values(readings: DataFrame) -> DataFrame:
    """Current readings with a usable number: ``respondent, period, date, hour, value``."""
    cur = current_readings(readings)
    return (cur.select("respondent", "period", "date",
                       F.hour(period_start()).alias("hour"),
                       decimal_text("value").alias("value"), "fetched_at")
            .where(F.col("value").isNotNull()))


def hourly_to_daily(readings: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """One row per region and day: exact mean (2 places, halves to even), max, min and
    the number of usable hours. A region-day whose readings are all unusable keeps a
    row with null figures and 0 hours."""
    return daily_figures(current_readings(readings), with_ingested_at)


def daily_figures(current: DataFrame, with_ingested_at: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """The figures of ``hourly_to_daily`` from readings that are all current, for each value of ``within``."""
    cur = current.withColumn("v", decimal_text("value"))
    aggs = [round_half_even(F.avg("v"), 2).alias("avg_demand_mwh"),
            F.max("v").cast("double").alias("max_demand_mwh"),
            F.min("v").cast("double").alias("min_demand_mwh"),
            F.count("v").cast("int").alias("hours_collected")]
    if with_ingested_at:
        aggs.append(F.max("fetched_at").alias("ingested_at"))
    out = cur.groupBy(F.col("respondent").alias("region_id"), "date", *within).agg(*aggs)
    return out.where(F.col("date").isNotNull())


def demand_versions(readings: DataFrame) -> DataFrame:
    """Every version of the daily figures, with the first and last UTC day on which it was the known one.

    An hour's reading counts from the day it was fetched to the day before a later fetch. It is
    copied to those days of that span on which anything of its region-day was fetched, since the
    figures can change on no other. ``known_until`` is null for the versions that still hold.
    """
    c = F.col
    fetched = readings.where(period_date().isNotNull()).withColumn("known_from", F.to_date("fetched_at"))
    later = (Window.partitionBy("respondent", "date", "period").orderBy(F.unix_date("known_from"))
             .rangeBetween(1, Window.unboundedFollowing))
    fetches = F.collect_set("known_from").over(Window.partitionBy("respondent", "date"))
    spans = current_readings(fetched, "known_from").withColumn("replaced", F.min("known_from").over(later)) \
        .withColumn("fetches", fetches)
    holds = F.filter("fetches", lambda d: (d >= c("known_from")) & (c("replaced").isNull() | (d < c("replaced"))))
    known = daily_figures(spans.withColumn("known_from", F.explode(holds)), within=("known_from",))
    history = Window.partitionBy("region_id", "date").orderBy("known_from")
    figures = F.struct(*FIGURES)
    changed = known.withColumn("same", figures.eqNullSafe(F.lag(figures).over(history))).where(~c("same"))
    return changed.select("region_id", "date", "known_from",
                          F.date_sub(F.lead("known_from").over(history), 1).alias("known_until"), *FIGURES)


def region_fanout(daily: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Copy each region-day's figures, undivided, to every city mapped to the region.

    One region may hold a large share of the cities; its days are dealt to several tasks.
    """
    extra = [c for c in ("ingested_at",) if c in daily.columns]
    joined = dimension_join(daily, city_regions.select("city", "region_id"), "region_id", "date")
    return joined.select("city", "region_id", "date", "avg_demand_mwh", "max_demand_mwh",
                         "min_demand_mwh", "hours_collected", *extra)


def name_mismatches(city_regions: DataFrame, cities: DataFrame) -> DataFrame:
    """Map rows whose city is a listed one but for case, white space or Unicode form.

    ``map_city``, ``weather_city`` and ``region_id``; where several listed cities fit, the first
    by code point is meant, so a map row never gives two.
    """
    unlisted = city_regions.join(cities.select("city"), "city", "left_anti")
    listed = cities.groupBy(fold_name("city").alias("name")).agg(F.min("city").alias("weather_city"))
    return unlisted.withColumn("name", fold_name("city")).join(listed, "name").select(
        F.col("city").alias("map_city"), "weather_city", "region_id")


def respelt_map(city_regions: DataFrame, cities: DataFrame) -> DataFrame:
    """The city map in the weather feed's spelling, rows that are then equal once."""
    names = name_mismatches(city_regions, cities).select(F.col("map_city").alias("city"), "weather_city").distinct()
    return city_regions.join(names, "city", "left").select(
        F.coalesce("weather_city", "city").alias("city"), "region_id").distinct()


def restated_history(landed: DataFrame, city_regions: DataFrame) -> DataFrame:
    """All landed demand as if every landing had used the given city map.

    A region-day's figures are those of its latest landing (within it, of the city that comes
    first by code point), copied to every city the map gives the region now. Landings are dealt by
    region, date and city first, so no task sorts more than its share, however large the files are;
    two aggregations then pick the figures.
    """
    record = F.struct(*FIGURES, "ingested_at").alias("record")
    latest = (landed.where(F.col("avg_demand_mwh").isNotNull())
              .select("region_id", parse_date("date").alias("date"), "ingested_at", "city", record)
              .where(F.col("date").isNotNull()).repartition("region_id", "date", "city")
              .groupBy("region_id", "date", "ingested_at").agg(F.min_by("record", "city").alias("record"))
              .groupBy("region_id", "date").agg(F.max_by("record", "ingested_at").alias("record")))
    return region_fanout(latest.select("region_id", "date", "record.*"), city_regions)


def distinct_regions(city_regions: DataFrame) -> DataFrame:
    """Distinct region ids with the number of map rows for each."""
    return city_regions.groupBy("region_id").agg(F.count(F.lit(1)).alias("cities"))


def cities_by_region(city_regions: DataFrame) -> DataFrame:
    """The cities of each region, exactly as written, repeats kept, sorted by code point."""
    return city_regions.groupBy("region_id").agg(
        F.sort_array(F.collect_list("city")).alias("cities"))


def demand_requests(city_regions: DataFrame, start, end) -> DataFrame:
    """One hourly demand request per distinct region and date of the range."""
    regions = city_regions.select("region_id").distinct()
    req = _regions_by_day(regions, start, end)
    return req.select(
        "region_id", "date",
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit("T00")).alias("start_period"),
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit("T23")).alias("end_period"),
        F.lit("hourly").alias("frequency"), F.lit("D").alias("type"),
        F.lit("period ascending").alias("sort"), F.lit(24).alias("max_rows"))


def decode_responses(attempts: DataFrame) -> DataFrame:
    """The hourly readings in the successful responses, every text as the service sent it, with
    the number of attempts it took. An empty response gives no reading."""
    data = F.from_json("body", schemas.DEMAND_BODY)["response"]["data"]
    readings = attempts.where("http_status = 200").select(F.explode(data).alias("r"), "attempt", "fetched_at")
    return readings.select("r.respondent", "r.period", "r.type", "r.value",
                           F.col("r.value-units").alias("value_units"), F.col("attempt").alias("attempts"), "fetched_at")


def answered_days(attempts: DataFrame) -> DataFrame:
    """``hourly_to_daily`` over fetched responses, with a row for every answered request: a region
    that returned no reading has null figures and 0 hours. ``ingested_at`` is the answer's time."""
    daily = hourly_to_daily(decode_responses(attempts))
    return attempts.where("http_status = 200").select("region_id", "date", F.col("fetched_at").alias("ingested_at")) \
        .join(daily, ["region_id", "date"], "left").fillna(0, ["hours_collected"])


def _regions_by_day(regions: DataFrame, start, end) -> DataFrame:
    """Each region with every day of the range, generated per row by ``sequence``."""
    s, e = as_date(start), as_date(end)
    if s is None or e is None or s > e:
        return regions.withColumn("date", F.lit(None).cast("date")).where(F.lit(False))
    return regions.withColumn("date", F.explode(F.sequence(F.lit(s), F.lit(e))))


def skipped_cities(readings: DataFrame, city_regions: DataFrame, start, end) -> DataFrame:
    """Per date, mapped cities whose region returned no reading at all that day."""
    present = readings.select(F.col("respondent").alias("region_id"),
                              period_date().alias("date")).distinct()
    expected = _regions_by_day(city_regions.select("region_id").distinct(), start, end)
    missing = expected.join(present, ["region_id", "date"], "left_anti")
    return dimension_join(missing, city_regions.select("city", "region_id"), "region_id", "date") \
        .select("date", "city", "region_id")


def reading_revisions(readings: DataFrame) -> DataFrame:
    """Hours fetched more than once, with the first and the current value text."""
    per_fetch = readings.groupBy("respondent", "period", "fetched_at").agg(
        F.first("value", ignorenulls=False).alias("value"))
    agg = per_fetch.groupBy("respondent", "period").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by(F.struct("value"), "fetched_at").alias("first"),
        F.max_by(F.struct("value"), "fetched_at").alias("current"))
    return agg.where(F.col("fetches") >= 2).select(
        "respondent", "period", "fetches",
        F.col("first.value").alias("first_value"), F.col("current.value").alias("current_value"),
        (~F.col("first.value").eqNullSafe(F.col("current.value"))).alias("changed"))


def hourly_load_profile(readings: DataFrame) -> DataFrame:
    """Mean demand per region and hour of day, and its share of the region's peak hour."""
    vals = counted_values(readings)
    prof = vals.groupBy("respondent", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").cast("double").alias("avg_mwh"))
    # At most 24 rows per region: a window over the aggregate is cheap.
    peak = F.max("avg_mwh").over(Window.partitionBy("respondent"))
    return prof.select("respondent", F.col("hour").cast("int").alias("hour"), "readings",
                       "avg_mwh", (F.col("avg_mwh") / peak).alias("peak_share"))


def demand_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of current hourly demand per region.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot region costs no
    more memory than any other; with ``accuracy`` 10000 the rank error is at most
    0.01 % of the readings.
    """
    vals = counted_values(readings).withColumn("v", F.col("value").cast("double"))
    return vals.groupBy("respondent").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("v", 0.5, accuracy).alias("p50"),
        F.percentile_approx("v", 0.9, accuracy).alias("p90"),
        F.percentile_approx("v", 0.99, accuracy).alias("p99"))


def peak_hour_shift(readings: DataFrame) -> DataFrame:
    """Per region, season and hour: on how many days the day's demand peaked at that hour.

    Each region-day's peak is its hour with the largest current value (the earliest
    such hour on a tie); days are pooled by meteorological season. ``share`` is the
    fraction of the region's days in that season.
    """
    vals = counted_values(readings)
    peaks = vals.groupBy("respondent", "date").agg(
        F.max_by("hour", F.struct(F.col("value"), -F.col("hour"))).alias("hour"))
    counts = peaks.groupBy("respondent", season("date").alias("season"), "hour") \
        .agg(F.count(F.lit(1)).alias("days"))
    # At most 24 rows per region and season: a window over the aggregate is cheap.
    total = F.sum("days").over(Window.partitionBy("respondent", "season"))
    return counts.select(F.col("respondent").alias("region_id"), "season",
                         F.col("hour").cast("int").alias("hour"), "days",
                         (F.col("days") / total).alias("share"))


def region_map_changes(raw_energy: DataFrame) -> DataFrame:
    """Landings in which a city's regions differ from those of its landing before.

    A landing is all rows with one ``ingested_at``. Rows are reduced to one per city and landing
    before landings are compared, so repeats and long landings cost nothing more.
    """
    landings = raw_energy.groupBy("city", "ingested_at").agg(F.sort_array(F.collect_set("region_id")).alias("regions"))
    before = F.lag("regions").over(Window.partitionBy("city").orderBy("ingested_at"))
    return landings.withColumn("previous_regions", before).where("previous_regions != regions") \
        .select("city", F.col("ingested_at").alias("changed_at"), "previous_regions", "regions")
