"""Report queries over the joined city-day rows of the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import models, reports
from gridlake.operators.curate import clean_weather
from gridlake.plans.common import (BAND_SQL, JOINED_SQL, LABEL_SQL, RANGE_SQL, SEASON_SQL,
                                   joined_rows, raw_date_span, sql_mean, sql_round_mean,
                                   sql_round_value)
from gridlake.sources.tables import read_table

_J = f"WITH joined AS ({JOINED_SQL})\n"


def demand_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every joined city-day, highest demand first."""
    return reports.demand_ranking(joined_rows(spark, root))


DEMAND_RANKING_SQL = _J + f"""SELECT city, date, temp_mean_f, avg_demand_mwh, {RANGE_SQL} AS temp_range_f
FROM joined ORDER BY avg_demand_mwh DESC"""


def temperature_band(spark: SparkSession, root: str) -> DataFrame:
    """Each joined city-day with its temperature band."""
    return reports.temperature_band(joined_rows(spark, root))


TEMPERATURE_BAND_SQL = _J + f"SELECT city, date, temp_mean_f, {BAND_SQL} AS temp_category FROM joined"


def temperature_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each joined city-day with demand and temperature band, coldest first."""
    return reports.temperature_categories(joined_rows(spark, root))


TEMPERATURE_CATEGORIES_SQL = _J + f"""SELECT city, date, temp_mean_f, avg_demand_mwh,
 {BAND_SQL} AS temp_category FROM joined ORDER BY temp_mean_f"""


def extreme_label(spark: SparkSession, root: str) -> DataFrame:
    """Each joined city-day labelled hot, cold or moderate."""
    return reports.extreme_label(joined_rows(spark, root))


EXTREME_LABEL_SQL = _J + f"SELECT city, date, temp_mean_f, {LABEL_SQL} AS temp_category FROM joined"


def season_label(spark: SparkSession, root: str) -> DataFrame:
    """Each joined city-day with its meteorological season."""
    return reports.season_label(joined_rows(spark, root))


SEASON_LABEL_SQL = _J + f"SELECT city, date, {SEASON_SQL} AS season FROM joined"


def extreme_filter(spark: SparkSession, root: str) -> DataFrame:
    """Hot or cold joined city-days only."""
    return reports.extreme_filter(joined_rows(spark, root))


EXTREME_FILTER_SQL = _J + """SELECT city, date, temp_mean_f, avg_demand_mwh FROM joined
WHERE temp_mean_f >= 80 OR temp_mean_f <= 32"""


def city_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per city: mean temperature, mean demand, peak demand and coldest mean temperature."""
    return reports.city_profile(joined_rows(spark, root))


CITY_PROFILE_SQL = _J + f"""SELECT city, {sql_mean('temp_mean_f')} AS avg_temp,
 {sql_mean('avg_demand_mwh')} AS avg_demand, max(avg_demand_mwh) AS peak_demand,
 min(temp_mean_f) AS coldest_day
FROM joined GROUP BY city ORDER BY avg_demand DESC"""


def city_profile_rounded(spark: SparkSession, root: str) -> DataFrame:
    """The city profile rounded for display."""
    return reports.city_profile_rounded(joined_rows(spark, root))


CITY_PROFILE_ROUNDED_SQL = _J + f"""SELECT city, {sql_round_mean('temp_mean_f', 1)} AS avg_temp_f,
 {sql_round_mean('avg_demand_mwh', 0)} AS avg_demand_mwh,
 {sql_round_value('max(avg_demand_mwh)', 0)} AS peak_demand_mwh,
 {sql_round_value('min(temp_mean_f)', 1)} AS coldest_day_f
FROM joined GROUP BY city ORDER BY avg_demand_mwh DESC"""


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    """Hot and cold city-days with weather detail, latest first."""
    return reports.extreme_days(joined_rows(spark, root))


EXTREME_DAYS_SQL = _J + f"""SELECT city, date, temp_mean_f, {RANGE_SQL} AS temp_range_f,
 precipitation_mm, windspeed_max_kmh, avg_demand_mwh FROM joined
WHERE temp_mean_f >= 80 OR temp_mean_f <= 32 ORDER BY date DESC"""


def seasonal_demand(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand and temperature per city and season, all years pooled."""
    return reports.seasonal_demand(joined_rows(spark, root))


SEASONAL_DEMAND_SQL = _J + f"""SELECT city, {SEASON_SQL} AS season,
 {sql_round_mean('avg_demand_mwh', 0)} AS avg_demand_mwh,
 {sql_round_mean('temp_mean_f', 1)} AS avg_temp_f
FROM joined GROUP BY ALL ORDER BY city, avg_demand_mwh DESC"""


def extreme_top_demand(spark: SparkSession, root: str) -> DataFrame:
    """The 100 hot or cold city-days with the highest demand."""
    return reports.extreme_top_demand(joined_rows(spark, root))


EXTREME_TOP_DEMAND_SQL = _J + f"""SELECT city, date, temp_mean_f, {RANGE_SQL} AS temp_range_f,
 avg_demand_mwh, {LABEL_SQL} AS temp_category FROM joined
WHERE temp_mean_f >= 80 OR temp_mean_f <= 32
ORDER BY avg_demand_mwh DESC, city COLLATE "C" ASC, date ASC LIMIT 100"""


def yearly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily demand and joined-row count per city and year."""
    return reports.yearly_demand(joined_rows(spark, root))


YEARLY_DEMAND_SQL = _J + f"""SELECT city, strftime(date, '%Y') AS year,
 {sql_round_mean('avg_demand_mwh', 0)} AS avg_annual_demand_mwh, count(*) AS days_with_data
FROM joined GROUP BY ALL ORDER BY city, year"""


def yearly_demand_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of each city's mean daily demand."""
    return reports.yearly_demand_change(joined_rows(spark, root))


YEARLY_DEMAND_CHANGE_SQL = _J + f""", y AS (
 SELECT city, strftime(date, '%Y') AS year, {sql_mean('avg_demand_mwh')} AS avg_demand
 FROM joined GROUP BY ALL)
SELECT c.city, c.year, c.avg_demand, p.avg_demand AS prev_avg_demand,
 CASE WHEN p.avg_demand <> 0 THEN 100.0 * (c.avg_demand - p.avg_demand) / p.avg_demand END AS change_pct
FROM y c LEFT JOIN y p ON c.city = p.city AND c.year::INT = p.year::INT + 1"""


def demand_by_temperature_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand and temperature per region and temperature band."""
    return reports.demand_by_temperature_band(joined_rows(spark, root))


DEMAND_BY_TEMPERATURE_BAND_SQL = _J + f"""SELECT region_id, {BAND_SQL} AS temp_category,
 count(*) AS city_days, {sql_mean('avg_demand_mwh')} AS avg_demand_mwh,
 {sql_mean('temp_mean_f')} AS avg_temp_f FROM joined GROUP BY ALL"""


def extreme_day_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per city, mean demand on hot, cold and moderate days and the uplift ratios."""
    return reports.extreme_day_uplift(joined_rows(spark, root))


EXTREME_DAY_UPLIFT_SQL = _J + f""", m AS (
 SELECT city,
  {sql_mean("CASE WHEN temp_mean_f >= 80 THEN avg_demand_mwh END")} AS hot_avg,
  {sql_mean("CASE WHEN temp_mean_f < 80 AND temp_mean_f <= 32 THEN avg_demand_mwh END")} AS cold_avg,
  {sql_mean("CASE WHEN temp_mean_f < 80 AND temp_mean_f > 32 THEN avg_demand_mwh END")} AS moderate_avg
 FROM joined GROUP BY city)
SELECT city, hot_avg, cold_avg, moderate_avg,
 CASE WHEN moderate_avg <> 0 THEN hot_avg / moderate_avg END AS hot_uplift,
 CASE WHEN moderate_avg <> 0 THEN cold_avg / moderate_avg END AS cold_uplift FROM m"""


def demand_spike_days(spark: SparkSession, root: str) -> DataFrame:
    """City-days at least two standard deviations above the city's seasonal norm."""
    return reports.demand_spike_days(joined_rows(spark, root))


DEMAND_SPIKE_DAYS_SQL = _J + f""", s AS (
 SELECT *, {SEASON_SQL} AS season FROM joined),
 g AS (SELECT city, season, {sql_mean('avg_demand_mwh')} AS season_mean,
  stddev_samp(avg_demand_mwh) AS sd, count(*) AS n FROM s GROUP BY ALL)
SELECT s.city, s.date, s.season, s.avg_demand_mwh, g.season_mean,
 (s.avg_demand_mwh - g.season_mean) / g.sd AS z
FROM s JOIN g USING (city, season)
WHERE g.n >= 2 AND g.sd > 0 AND (s.avg_demand_mwh - g.season_mean) / g.sd >= 2"""


def regional_temp_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Per region: demand change per 10 °F by least squares over region-days."""
    return models.regional_temp_sensitivity(joined_rows(spark, root))


REGIONAL_TEMP_SENSITIVITY_SQL = _J + f""", rd AS (
 SELECT region_id, date, {sql_mean('temp_mean_f')} AS temp, {sql_mean('avg_demand_mwh')} AS demand
 FROM joined GROUP BY ALL)
SELECT region_id, count(*) AS days,
 CASE WHEN count(*) >= 2 AND var_pop(temp) > 0 THEN 10 * regr_slope(demand, temp) END AS slope_per_10f,
 CASE WHEN count(*) >= 2 AND var_pop(temp) > 0 THEN regr_intercept(demand, temp) END AS intercept,
 CASE WHEN count(*) >= 2 AND var_pop(temp) > 0 THEN corr(demand, temp) ^ 2 END AS r2
FROM rd GROUP BY region_id"""


def demand_temperature_model(spark: SparkSession, root: str) -> DataFrame:
    """Per region: base load plus heating and cooling degree-day terms."""
    return models.demand_temperature_model(joined_rows(spark, root))


def demand_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each region's daily demand over the whole landed span, holes filled from temperature."""
    return models.demand_gap_fill(*[read_table(spark, root, n) for n in ("raw_weather", "raw_energy", "city_regions")],
                                  *raw_date_span(spark, root))


def balance_point_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per region: the temperature at which demand is lowest (two-sided linear fit)."""
    return models.balance_point_temperature(joined_rows(spark, root))


def degree_days_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly heating and cooling degree days (base 65 °F) per city."""
    return reports.degree_days_monthly(clean_weather(read_table(spark, root, "raw_weather")))


DEGREE_DAYS_MONTHLY_SQL = f"""SELECT city, strftime(try_cast(date AS DATE), '%Y-%m') AS month, count(*) AS days,
 sum(greatest(0, 65 - temp_mean_f::DECIMAL(30,10)))::DOUBLE AS hdd,
 sum(greatest(0, temp_mean_f::DECIMAL(30,10) - 65))::DOUBLE AS cdd,
 {sql_mean('temp_mean_f')} AS avg_temp_f
FROM raw_weather WHERE temp_mean_f IS NOT NULL GROUP BY ALL"""


def demand_forecast_backtest(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Degree-day model fitted on the first 80 % of the joined span, scored on the rest."""
    return models.demand_forecast_backtest(joined_rows(spark, root), cutoff)


def extreme_spells(spark: SparkSession, root: str) -> DataFrame:
    """Heat waves and cold snaps per city, with demand against the seasonal norm."""
    return reports.extreme_spells(joined_rows(spark, root))


EXTREME_SPELLS_SQL = _J + f""", d AS (
 SELECT city, date, {SEASON_SQL} AS season, {sql_mean('temp_mean_f')} AS temp, {sql_mean('avg_demand_mwh')} AS demand
 FROM joined WHERE date IS NOT NULL GROUP BY ALL),
n AS (SELECT city, season, avg(demand) AS norm FROM d GROUP BY ALL),
x AS (SELECT *, CASE WHEN temp >= 80 THEN 'hot' ELSE 'cold' END AS kind FROM d WHERE temp >= 80 OR temp <= 32),
s AS (SELECT *, lag(date) OVER w IS DISTINCT FROM date - 1 AS opens FROM x WINDOW w AS (PARTITION BY city, kind ORDER BY date)),
r AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY city, kind ORDER BY date) AS run FROM s)
SELECT city, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
 CASE kind WHEN 'hot' THEN max(temp) ELSE min(temp) END AS extreme_f, avg(demand) AS demand_mwh, avg(norm) AS norm_mwh,
 CASE WHEN avg(norm) <> 0 THEN avg(demand) / avg(norm) END AS uplift
FROM r JOIN n USING (city, season) GROUP BY city, kind, run"""


def weather_adjusted_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: demand under normal weather, and its change on the year before."""
    return models.weather_adjusted_trend(joined_rows(spark, root))
