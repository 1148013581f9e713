"""Reports over joined city-day rows.

Each function takes the joined rows of ``curate.weather_demand_join`` (repeats kept)
and returns the report. A city's demand is its whole region's demand, so figures of
cities in one region move together; nothing here sums demand across cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions import labels
from gridlake.functions.numeric import exact_mean, mean_double, round_half_away
from gridlake.operators.curate import temp_range


def demand_ranking(joined: DataFrame) -> DataFrame:
    """Every joined city-day, highest demand first."""
    return (joined.select("city", "date", "temp_mean_f", "avg_demand_mwh",
                          temp_range().alias("temp_range_f"))
            .orderBy(F.col("avg_demand_mwh").desc()))


def temperature_band(joined: DataFrame) -> DataFrame:
    return joined.select("city", "date", "temp_mean_f",
                         labels.temperature_band().alias("temp_category"))


def temperature_categories(joined: DataFrame) -> DataFrame:
    """Every joined city-day with its temperature band, coldest first."""
    return (joined.select("city", "date", "temp_mean_f", "avg_demand_mwh",
                          labels.temperature_band().alias("temp_category"))
            .orderBy(F.col("temp_mean_f").asc()))


def extreme_label(joined: DataFrame) -> DataFrame:
    return joined.select("city", "date", "temp_mean_f",
                         labels.extreme_label().alias("temp_category"))


def season_label(joined: DataFrame) -> DataFrame:
    return joined.select("city", "date", labels.season().alias("season"))


def extreme_filter(joined: DataFrame) -> DataFrame:
    return joined.where(labels.is_extreme_day()).select(
        "city", "date", "temp_mean_f", "avg_demand_mwh")


def _profile(joined: DataFrame) -> DataFrame:
    return joined.groupBy("city").agg(
        exact_mean("temp_mean_f").alias("avg_temp"),
        exact_mean("avg_demand_mwh").alias("avg_demand"),
        F.max("avg_demand_mwh").alias("peak_demand"),
        F.min("temp_mean_f").alias("coldest_day"))


def city_profile(joined: DataFrame) -> DataFrame:
    """Per city: mean temperature, mean demand, peak daily mean demand, coldest mean."""
    p = _profile(joined)
    return (p.select("city", F.col("avg_temp").cast("double").alias("avg_temp"),
                     F.col("avg_demand").cast("double").alias("avg_demand"),
                     "peak_demand", "coldest_day")
            .orderBy(F.col("avg_demand").desc()))


def city_profile_rounded(joined: DataFrame) -> DataFrame:
    """The city profile rounded: temperatures to 1 place, demand to whole MWh."""
    p = _profile(joined)
    return (p.select("city",
                     round_half_away(F.col("avg_temp"), 1).alias("avg_temp_f"),
                     round_half_away(F.col("avg_demand"), 0).alias("avg_demand_mwh"),
                     round_half_away(F.col("peak_demand").try_cast("decimal(30,10)"), 0)
                     .alias("peak_demand_mwh"),
                     round_half_away(F.col("coldest_day").try_cast("decimal(30,10)"), 1)
                     .alias("coldest_day_f"))
            .orderBy(F.col("avg_demand_mwh").desc()))


def extreme_days(joined: DataFrame) -> DataFrame:
    """Hot and cold city-days with weather detail, latest first."""
    return (joined.where(labels.is_extreme_day())
            .select("city", "date", "temp_mean_f", temp_range().alias("temp_range_f"),
                    "precipitation_mm", "windspeed_max_kmh", "avg_demand_mwh")
            .orderBy(F.col("date").desc()))


def seasonal_demand(joined: DataFrame) -> DataFrame:
    """Mean demand and temperature per city and season, all years pooled."""
    return (joined.groupBy("city", labels.season().alias("season"))
            .agg(round_half_away(exact_mean("avg_demand_mwh"), 0).alias("avg_demand_mwh"),
                 round_half_away(exact_mean("temp_mean_f"), 1).alias("avg_temp_f"))
            .orderBy(F.col("city").asc(), F.col("avg_demand_mwh").desc()))


def extreme_top_demand(joined: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` hot or cold city-days with the highest demand.

    Ties are broken by city then date, so the cut is deterministic. Spark plans the
    ordered limit as a per-partition top-n followed by a merge of ``n`` rows per task.
    """
    return (joined.where(labels.is_extreme_day())
            .select("city", "date", "temp_mean_f", temp_range().alias("temp_range_f"),
                    "avg_demand_mwh", labels.extreme_label().alias("temp_category"))
            .orderBy(F.col("avg_demand_mwh").desc(), F.col("city").asc(), F.col("date").asc())
            .limit(n))


def _yearly(joined: DataFrame) -> DataFrame:
    return joined.groupBy("city", F.date_format("date", "yyyy").alias("year")).agg(
        exact_mean("avg_demand_mwh").alias("avg_demand"),
        F.count(F.lit(1)).alias("days_with_data"))


def yearly_demand(joined: DataFrame) -> DataFrame:
    """Mean daily demand (whole MWh) and joined-row count per city and year."""
    return (_yearly(joined)
            .select("city", "year",
                    round_half_away(F.col("avg_demand"), 0).alias("avg_annual_demand_mwh"),
                    "days_with_data")
            .orderBy("city", "year"))


def yearly_demand_change(joined: DataFrame) -> DataFrame:
    """Year-on-year change of each city's mean daily demand.

    The previous year is found by an equi-join on ``(city, year - 1)`` over the small
    per-city-year table, not by a window over a whole city.
    """
    cur = _yearly(joined).select("city", "year", F.col("avg_demand").cast("double").alias("avg_demand"))
    prev = cur.select(F.col("city").alias("p_city"),
                      (F.col("year").cast("int") + 1).alias("p_next"),
                      F.col("avg_demand").alias("prev_avg_demand"))
    cond = (F.col("city") == F.col("p_city")) & (F.col("year").cast("int") == F.col("p_next"))
    out = cur.join(prev, cond, "left")
    return out.select(
        "city", "year", "avg_demand", "prev_avg_demand",
        F.when(F.col("prev_avg_demand") != 0,
               F.lit(100.0) * (F.col("avg_demand") - F.col("prev_avg_demand"))
               / F.col("prev_avg_demand")).alias("change_pct"))


def demand_by_temperature_band(joined: DataFrame) -> DataFrame:
    """Mean demand and temperature per region and temperature band."""
    return joined.groupBy("region_id", labels.temperature_band().alias("temp_category")).agg(
        F.count(F.lit(1)).alias("city_days"),
        mean_double("avg_demand_mwh").alias("avg_demand_mwh"),
        mean_double("temp_mean_f").alias("avg_temp_f"))


def extreme_day_uplift(joined: DataFrame) -> DataFrame:
    """Per city, mean demand on hot, cold and moderate days and the extreme/moderate ratios."""
    label = labels.extreme_label()

    def mean_where(value):
        return F.avg(F.when(label == value, F.col("avg_demand_mwh").try_cast("decimal(30,10)"))) \
            .cast("double")

    agg = joined.groupBy("city").agg(
        mean_where(labels.LABEL_HOT).alias("hot_avg"),
        mean_where(labels.LABEL_COLD).alias("cold_avg"),
        mean_where(labels.LABEL_MODERATE).alias("moderate_avg"))
    ratio = lambda num: F.when(F.col("moderate_avg") != 0, F.col(num) / F.col("moderate_avg"))
    return agg.select("city", "hot_avg", "cold_avg", "moderate_avg",
                      ratio("hot_avg").alias("hot_uplift"), ratio("cold_avg").alias("cold_uplift"))


def demand_spike_days(joined: DataFrame, threshold: float = 2.0) -> DataFrame:
    """City-days whose demand is at least ``threshold`` sample deviations above the
    city's mean for the season.

    Per-group statistics are a partial aggregation; they are joined back on
    ``(city, season)`` so no single task has to hold a whole city.
    """
    rows = joined.select("city", "date", labels.season().alias("season"), "avg_demand_mwh")
    stats = rows.groupBy("city", "season").agg(
        mean_double("avg_demand_mwh").alias("season_mean"),
        F.stddev_samp("avg_demand_mwh").alias("season_sd"),
        F.count(F.lit(1)).alias("n"))
    stats = stats.where((F.col("n") >= 2) & (F.col("season_sd") > 0))
    z = (F.col("avg_demand_mwh") - F.col("season_mean")) / F.col("season_sd")
    return (rows.join(stats, ["city", "season"], "inner")
            .select("city", "date", "season", "avg_demand_mwh", "season_mean", z.alias("z"))
            .where(F.col("z") >= threshold))


def degree_days_monthly(clean_weather: DataFrame, base_f: float = 65.0) -> DataFrame:
    """Heating and cooling degree days per city and month, from cleaned weather records.

    A day's heating degree days are ``max(0, base - mean)`` and its cooling degree days
    ``max(0, mean - base)``; the month's figures are their sums over its records
    (repeats counted), the usual input to weather-normalised demand.
    """
    m = F.col("temp_mean_f").try_cast("decimal(30,10)")
    base = F.lit(base_f).cast("decimal(30,10)")
    return clean_weather.groupBy("city", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.greatest(F.lit(0).cast("decimal(30,10)"), base - m)).cast("double").alias("hdd"),
        F.sum(F.greatest(F.lit(0).cast("decimal(30,10)"), m - base)).cast("double").alias("cdd"),
        F.avg(m).cast("double").alias("avg_temp_f"))


def extreme_spells(joined: DataFrame) -> DataFrame:
    """Each city's unbroken runs of hot or cold days, and demand against the seasonal norm.

    A city has one row per calendar day here, so the window that finds the runs never holds more
    than the days of one city. ``uplift`` is the spell's mean demand over the mean, across its
    days, of the city's demand in that day's season.
    """
    days = joined.where("date is not null").groupBy("city", "date").agg(
        mean_double("temp_mean_f").alias("temp_mean_f"), mean_double("avg_demand_mwh").alias("demand"))
    days = days.withColumn("season", labels.season())
    norms = days.groupBy("city", "season").agg(mean_double("demand").alias("norm"))
    kind = F.when(labels.is_hot_day(), "hot").when(labels.is_cold_day(), "cold")
    extreme = days.withColumn("kind", kind).where("kind is not null")
    # Neighbouring days of a run share the day that lies as far before each as its rank.
    rank = F.row_number().over(Window.partitionBy("city", "kind").orderBy("date"))
    runs = extreme.withColumn("run", F.date_sub("date", rank)).join(norms, ["city", "season"])
    spells = runs.groupBy("city", "kind", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.max("temp_mean_f").alias("highest"), F.min("temp_mean_f").alias("lowest"),
        mean_double("demand").alias("demand_mwh"), mean_double("norm").alias("norm_mwh"))
    return spells.select(
        "city", "kind", "start_date", "end_date", "days",
        F.when(F.col("kind") == "hot", F.col("highest")).otherwise(F.col("lowest")).alias("extreme_f"),
        "demand_mwh", "norm_mwh", F.try_divide("demand_mwh", "norm_mwh").alias("uplift"))
