"""Queries over the stored hourly demand readings and the city-to-region map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import demand
from gridlake.plans.common import date_span, sql_round_mean
from gridlake.plans.lake import upsert_by_month
from gridlake.session import fresh_folder
from gridlake.sources.tables import read_table

# Current readings (latest fetch per respondent and period, copies once) with the
# parsed usable value; shared by the reference SQL below.
CURRENT_SQL = r"""
cur AS (
 SELECT DISTINCT respondent, period, type, fetched_at, value,
  try_strptime(period, '%Y-%m-%dT%H') AS ps
 FROM (SELECT *, max(fetched_at) OVER (PARTITION BY respondent, period) AS latest FROM demand_readings)
 WHERE fetched_at = latest),
vals AS (
 SELECT *, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
  THEN regexp_replace(value, '^\s+|\s+$', '', 'g')::DECIMAL(30,10) END AS v FROM cur)"""

DAILY_SQL = "daily AS (SELECT respondent AS region_id, ps::DATE AS date, " + \
    "(CASE WHEN count(v) = 0 THEN NULL ELSE sign(sum((v * 10000000000)::HUGEINT)) * (CASE " \
    "WHEN 2 * (abs(sum((v * 10000000000)::HUGEINT)) % (count(v) * 100000000)::HUGEINT) > (count(v) * 100000000)::HUGEINT " \
    "THEN abs(sum((v * 10000000000)::HUGEINT)) // (count(v) * 100000000)::HUGEINT + 1 " \
    "WHEN 2 * (abs(sum((v * 10000000000)::HUGEINT)) % (count(v) * 100000000)::HUGEINT) < (count(v) * 100000000)::HUGEINT " \
    "THEN abs(sum((v * 10000000000)::HUGEINT)) // (count(v) * 100000000)::HUGEINT " \
    "ELSE abs(sum((v * 10000000000)::HUGEINT)) // (count(v) * 100000000)::HUGEINT " \
    "+ (abs(sum((v * 10000000000)::HUGEINT)) // (count(v) * 100000000)::HUGEINT) % 2 END) END)::DOUBLE / 100 " \
    "AS avg_demand_mwh, max(v)::DOUBLE AS max_demand_mwh, min(v)::DOUBLE AS min_demand_mwh, " \
    "count(v)::INT AS hours_collected FROM vals WHERE ps IS NOT NULL GROUP BY ALL)"


def decode_demand(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with a numeric value, parsed (repeats and revisions kept)."""
    return demand.decode_demand(read_table(spark, root, "demand_readings"))


DECODE_DEMAND_SQL = r"""SELECT respondent, try_strptime(period, '%Y-%m-%dT%H') AS period_start,
 try_strptime(period, '%Y-%m-%dT%H')::DATE AS date,
 regexp_replace(value, '^\s+|\s+$', '', 'g')::DOUBLE AS value, fetched_at
FROM demand_readings
WHERE regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')"""


def hourly_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly readings rolled up to one record per region and day."""
    return demand.hourly_to_daily(read_table(spark, root, "demand_readings"))


HOURLY_TO_DAILY_SQL = f"WITH {CURRENT_SQL},\n{DAILY_SQL}\nSELECT * FROM daily"


def demand_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version that the daily demand figures have had, kept in a table of its own."""
    readings, path = read_table(spark, root, "demand_readings"), fresh_folder(spark, "demand-versions")
    return keep_versions(readings, readings, path)


def keep_versions(new: DataFrame, readings: DataFrame, path: str) -> DataFrame:
    """Bring the table of versions at ``path`` up to date with ``new`` readings, and return it.

    ``readings`` holds all readings, the new ones included. Only region-days with new readings are
    worked out again, and only their months are written; their earlier versions come out as they were.
    """
    touched = new.select("respondent", demand.period_date().alias("date")).where("date is not null").distinct()
    history = readings.withColumn("date", demand.period_date()).join(touched, ["respondent", "date"], "left_semi")
    rows = demand.demand_versions(history.select(readings.columns))
    upsert_by_month(rows, path, touched.withColumnRenamed("respondent", "region_id"), ["region_id", "date"],
                    day="date", partition="month")
    return new.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


DEMAND_VERSIONS_SQL = r"""WITH r AS (
 SELECT DISTINCT respondent, period, type, fetched_at, value, try_strptime(period, '%Y-%m-%dT%H')::DATE AS date FROM demand_readings),
days AS (SELECT DISTINCT respondent, date, fetched_at::DATE AS known_from FROM r WHERE date IS NOT NULL),
known AS (SELECT d.*, r.period, r.value FROM days d JOIN r ON r.respondent = d.respondent AND r.date = d.date AND r.fetched_at::DATE <= d.known_from
 QUALIFY r.fetched_at = max(r.fetched_at) OVER (PARTITION BY d.respondent, d.date, d.known_from, r.period)),
vals AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
  THEN regexp_replace(value, '^\s+|\s+$', '', 'g')::DECIMAL(30,10) END AS v FROM known),
figures AS (SELECT respondent AS region_id, date, known_from, """ + f"""{sql_round_mean("v", 2, half_even=True)} AS avg_demand_mwh,
  max(v)::DOUBLE AS max_demand_mwh, min(v)::DOUBLE AS min_demand_mwh, count(v)::INT AS hours_collected FROM vals GROUP BY ALL),
changed AS (SELECT * FROM figures QUALIFY row(avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected)
 IS DISTINCT FROM lag(row(avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected)) OVER (PARTITION BY region_id, date ORDER BY known_from))
SELECT region_id, date, known_from, lead(known_from) OVER (PARTITION BY region_id, date ORDER BY known_from) - 1 AS known_until,
 avg_demand_mwh, max_demand_mwh, min_demand_mwh, hours_collected FROM changed"""


def region_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Each region-day's figures copied, undivided, to every mapped city."""
    daily = demand.hourly_to_daily(read_table(spark, root, "demand_readings"))
    return demand.region_fanout(daily, read_table(spark, root, "city_regions"))


REGION_FANOUT_SQL = f"""WITH {CURRENT_SQL},
{DAILY_SQL}
SELECT m.city, m.region_id, d.date, d.avg_demand_mwh, d.max_demand_mwh, d.min_demand_mwh, d.hours_collected
FROM daily d JOIN city_regions m ON m.region_id = d.region_id"""


def distinct_regions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct regions of the city map with their number of map rows."""
    return demand.distinct_regions(read_table(spark, root, "city_regions"))


DISTINCT_REGIONS_SQL = "SELECT region_id, count(*) AS cities FROM city_regions GROUP BY region_id"


def cities_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The cities of each region, as written, sorted by code point."""
    return demand.cities_by_region(read_table(spark, root, "city_regions"))


CITIES_BY_REGION_SQL = """SELECT region_id, list_sort(list(city COLLATE "C")) AS cities
FROM city_regions GROUP BY region_id"""


def city_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Map names that differ from the weather city list only by case, white space or
    Unicode form, with the city they mean."""
    return demand.name_mismatches(read_table(spark, root, "city_regions"), read_table(spark, root, "cities"))


CITY_NAME_MISMATCHES_SQL = """SELECT m.city AS map_city, c.city AS weather_city, m.region_id
FROM city_regions m JOIN (SELECT lower(nfc_normalize(trim(city))) AS name, min(city) AS city FROM cities GROUP BY ALL) c
 ON lower(nfc_normalize(trim(m.city))) = c.name
WHERE m.city NOT IN (SELECT city FROM cities)"""


def energy_remap(spark: SparkSession, root: str) -> DataFrame:
    """The landed demand history under today's city map, in the weather feed's spelling.

    A city that moved to another region, or was misspelt in the map, so gets one history that joins
    with its weather. The restated layer is written by date to a folder of its own.
    """
    landed = read_table(spark, root, "raw_energy").unionByName(read_table(spark, root, "energy_relandings"))
    current = demand.respelt_map(read_table(spark, root, "city_regions"), read_table(spark, root, "cities"))
    return restate(landed, current, fresh_folder(spark, "restated-energy"))


def restate(landed: DataFrame, city_regions: DataFrame, path: str) -> DataFrame:
    """Write the restated history to ``path``, partitioned by date, and read it back.

    The folder must be new: readers keep the former restatement until they turn to this one, and a
    date that no longer has rows leaves nothing behind.
    """
    rows = demand.restated_history(landed, city_regions)
    rows.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return landed.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


ENERGY_REMAP_SQL = f"""WITH renamed AS ({CITY_NAME_MISMATCHES_SQL}),
map AS (SELECT DISTINCT coalesce(r.weather_city, m.city) AS city, m.region_id
 FROM city_regions m LEFT JOIN renamed r ON r.map_city = m.city),
landed AS (SELECT * FROM raw_energy UNION ALL SELECT * FROM energy_relandings),
latest AS (SELECT * FROM landed WHERE avg_demand_mwh IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY region_id, date ORDER BY ingested_at DESC, city) = 1)
SELECT m.city, m.region_id, l.date::DATE AS date, l.avg_demand_mwh, l.max_demand_mwh, l.min_demand_mwh,
 l.hours_collected::INT AS hours_collected, l.ingested_at
FROM map m JOIN latest l ON l.region_id = m.region_id"""


def readings_span(spark: SparkSession, root: str) -> tuple:
    r = read_table(spark, root, "demand_readings")
    return date_span((r, demand.period_date()))


def skipped_cities(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per date, mapped cities whose region returned no reading at all that day.

    Dates default to the span of the readings.
    """
    r = read_table(spark, root, "demand_readings")
    if start is None or end is None:
        start, end = readings_span(spark, root)
    return demand.skipped_cities(r, read_table(spark, root, "city_regions"), start, end)


SKIPPED_CITIES_SQL = """WITH p AS (SELECT DISTINCT respondent, try_strptime(period, '%Y-%m-%dT%H')::DATE AS date FROM demand_readings),
 span AS (SELECT min(date) AS lo, max(date) AS hi FROM p),
 days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
 regs AS (SELECT DISTINCT region_id FROM city_regions)
SELECT d.date, m.city, m.region_id FROM days d, regs r JOIN city_regions m ON m.region_id = r.region_id
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.respondent = r.region_id AND p.date = d.date)"""


def reading_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Hours fetched more than once, with first and current value."""
    return demand.reading_revisions(read_table(spark, root, "demand_readings"))


READING_REVISIONS_SQL = """WITH f AS (SELECT respondent, period, fetched_at, any_value(value) AS value
 FROM demand_readings GROUP BY ALL)
SELECT respondent, period, count(*) AS fetches, arg_min_null(value, fetched_at) AS first_value,
 arg_max_null(value, fetched_at) AS current_value,
 arg_min_null(value, fetched_at) IS DISTINCT FROM arg_max_null(value, fetched_at) AS changed
FROM f GROUP BY ALL HAVING count(*) >= 2"""


def hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean demand per region and hour of day, and its share of the peak hour."""
    return demand.hourly_load_profile(read_table(spark, root, "demand_readings"))


HOURLY_LOAD_PROFILE_SQL = f"""WITH {CURRENT_SQL},
prof AS (SELECT respondent, hour(ps)::INT AS hour, count(*) AS readings, avg(v)::DOUBLE AS avg_mwh
 FROM vals WHERE v IS NOT NULL GROUP BY ALL)
SELECT *, avg_mwh / max(avg_mwh) OVER (PARTITION BY respondent) AS peak_share FROM prof"""


def demand_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of current hourly demand per region."""
    return demand.demand_quantiles_approx(read_table(spark, root, "demand_readings"))


def demand_requests(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Hourly demand requests per distinct region and date (default: the readings' span)."""
    if start is None or end is None:
        start, end = readings_span(spark, root)
    return demand.demand_requests(read_table(spark, root, "city_regions"), start, end)


DEMAND_REQUESTS_SQL = """WITH span AS (SELECT min(try_strptime(period, '%Y-%m-%dT%H'))::DATE AS lo,
  max(try_strptime(period, '%Y-%m-%dT%H'))::DATE AS hi FROM demand_readings),
 days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT r.region_id, d.date, strftime(d.date, '%Y-%m-%d') || 'T00' AS start_period,
 strftime(d.date, '%Y-%m-%d') || 'T23' AS end_period, 'hourly' AS frequency, 'D' AS type,
 'period ascending' AS sort, 24 AS max_rows
FROM (SELECT DISTINCT region_id FROM city_regions) r, days d"""


def peak_hour_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per region and season, how often each hour held the day's demand peak."""
    return demand.peak_hour_shift(read_table(spark, root, "demand_readings"))


PEAK_HOUR_SHIFT_SQL = f"""WITH {CURRENT_SQL},
peaks AS (SELECT respondent, ps::DATE AS date, arg_max(hour(ps), (v, -hour(ps))) AS hour
 FROM vals WHERE v IS NOT NULL GROUP BY ALL),
c AS (SELECT respondent AS region_id, CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter'
  WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
  hour::INT AS hour, count(*) AS days FROM peaks GROUP BY ALL)
SELECT *, days / sum(days) OVER (PARTITION BY region_id, season) AS share FROM c"""


def region_map_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose region differs between landings of raw energy, later landings included."""
    return demand.region_map_changes(
        read_table(spark, root, "raw_energy").unionByName(read_table(spark, root, "energy_relandings")))


REGION_MAP_CHANGES_SQL = """WITH l AS (
 SELECT city, ingested_at, list_sort(list(DISTINCT region_id)) AS regions
 FROM (SELECT city, ingested_at, region_id FROM raw_energy UNION ALL SELECT city, ingested_at, region_id FROM energy_relandings)
 GROUP BY ALL),
p AS (SELECT *, lag(regions) OVER (PARTITION BY city ORDER BY ingested_at) AS previous_regions FROM l)
SELECT city, ingested_at AS changed_at, previous_regions, regions FROM p WHERE previous_regions <> regions"""
