"""The curation job: landed raw feeds of a date range to the curated city-day table."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.dates import parse_date
from gridlake.operators import curate, quality
from gridlake.plans.common import raw_date_span
from gridlake.plans.lake import Lake, path_exists
from gridlake.session import fresh_folder
from gridlake.sources import curated as curated_io
from gridlake.sources.staging import settle
from gridlake.sources.tables import read_table

log = logging.getLogger(__name__)


class HardCheckFailed(Exception):
    """A hard quality check found rows, so nothing was written."""


@dataclass
class CurateResult:
    rows: DataFrame          # the rows this run wrote (none when the gate blocked the write)
    report: list             # the five quality-check rows
    counts: dict             # stage -> rows
    failed_check: str | None  # first failing hard check, in evaluation order
    table: str | None        # name of the SQL view over the curated folder

    @property
    def written(self) -> bool:
        return self.failed_check is None


def stage_by_date(raw_weather: DataFrame, raw_energy: DataFrame, clock: dt.datetime, start=None, end=None,
                  copies: bool = False) -> DataFrame:
    """The curated rows of both feeds on shared storage, in files that each hold whole dates.

    Both feeds are dealt by date, and joined as they then lie: the join needs no shuffle of its
    own, and neither does a later write of these rows by date. Nor does it take one to add ``copies``,
    the number of rows of each row's city-day.
    """
    spark, setting = raw_weather.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition"
    joined = curate.in_date_range(curate.weather_demand_join(
        raw_weather.repartition("date"), raw_energy.repartition("date"), keep_text_date=copies), start, end)
    if copies:
        joined = joined.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("city", "date_text")))
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return settle(curate.with_curated_columns(joined, clock, *["copies"] * copies), "curated-rows")
    finally:
        spark.conf.set(setting, before)


def curate_range_job(spark: SparkSession, raw_weather: DataFrame, raw_energy: DataFrame,
                     start, end, curated_path: str, clock: dt.datetime,
                     min_rows: int = quality.THIN_DATE_MIN_ROWS,
                     raise_on_failure: bool = True) -> CurateResult:
    """Curate ``[start, end]``: clean, join, derive, check, then write.

    Only landed dates inside the range are read (the range predicate reaches the scans).
    All five checks are evaluated; if a hard check finds anything the job writes
    nothing and names the first failing hard check. Otherwise every row is written
    (soft findings are logged as warnings), replacing only the date partitions present.
    The curated rows are staged on shared storage first, so the checks and the write share one
    join; they are also what is returned. Raises ``HardCheckFailed`` after a hard finding
    unless ``raise_on_failure`` is off.
    """
    w = curate.text_date_range(raw_weather, start, end)
    e = curate.text_date_range(raw_energy, start, end)
    rows = stage_by_date(w, e, clock, start, end)
    report = quality.dq_report(rows, min_rows).collect()
    # The five report rows are already on the driver: count warnings from them.
    report_df = spark.createDataFrame(report)
    counts = {r["stage"]: r["rows"] for r in quality.stage_counts(w, e, rows, report_df).collect()}
    failed = quality.first_hard_failure(report)
    for r in report:
        if r["severity"] == "soft" and r["violations"] > 0:
            log.warning("quality warning: %s found %d", r["check"], r["violations"])
            for row in offenders(rows, r["check"], min_rows):
                log.warning("  found: %s", row.asDict())
    if failed is not None:
        log.error("hard quality check failed: %s; nothing written", failed)
        for row in offenders(rows, failed, min_rows):
            log.error("  offender: %s", row.asDict())
        if raise_on_failure:
            raise HardCheckFailed(failed)
        return CurateResult(rows.limit(0), report, counts, failed, None)
    curated_io.write_curated(rows, curated_path, by_date=True)
    return CurateResult(rows, report, counts, None, curated_io.register_curated(spark, curated_path))


def offenders(rows: DataFrame, check: str, min_rows: int = quality.THIN_DATE_MIN_ROWS,
              n: int = 10) -> list:
    """Up to ``n`` offending rows of one check, for the job log (thin dates: the thinnest)."""
    found = {
        "duplicate_keys": lambda: quality.dq_duplicate_keys(rows).orderBy("city", "date"),
        "incomplete_hours": lambda: quality.dq_incomplete_hours(rows).orderBy("city", "date"),
        "temperature_range": lambda: quality.dq_temperature_range(rows).orderBy("city", "date"),
        "demand_range": lambda: quality.dq_demand_range(rows).orderBy("city", "date"),
        "thin_dates": lambda: quality.dq_thin_dates(rows, min_rows).orderBy("rows", "date"),
    }[check]()
    return found.limit(n).collect()


def curate_range(spark: SparkSession, root: str, start=None, end=None,
                 lake: Lake | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Curate the whole landed span (or ``[start, end]``) of the stored raw tables into a
    fresh lake; returns the curated rows, or no rows when a hard check blocked the write."""
    if start is None or end is None:
        start, end = raw_date_span(spark, root)
    lake = lake or Lake(fresh_folder(spark, "curate"))
    res = curate_range_job(spark, read_table(spark, root, "raw_weather"),
                           read_table(spark, root, "raw_energy"), start, end, lake.curated,
                           clock or dt.datetime.now(dt.timezone.utc), raise_on_failure=False)
    return res.rows.select([f.name for f in schemas.CURATED.fields])


def passing_dates(raw_weather: DataFrame, raw_energy: DataFrame, clock: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The curated rows of every date that passes the hard checks on its own, and what was found per date.

    The latter has ``date``, its joined ``rows`` and ``failed``, the names of the hard checks it fails.
    """
    rows = stage_by_date(raw_weather, raw_energy, clock, copies=True).where("date is not null")
    gate = settle(quality.hard_failures_by_date(rows), "curated-dates")
    return rows.join(gate.where("size(failed) = 0").select("date"), "date", "left_semi").select(schemas.CURATED.fieldNames()), gate


def curate_dates_job(raw_weather: DataFrame, raw_energy: DataFrame, curated_path: str,
                     clock: dt.datetime) -> DataFrame:
    """Curate every landed date on its own, all in one pass: a date that fails a hard check keeps
    what it had and stops no other. Returns what ``passing_dates`` found per date.
    """
    passed, gate = passing_dates(raw_weather, raw_energy, clock)
    curated_io.write_curated(passed, curated_path, by_date=True)
    return gate


def add_dates_job(raw_weather: DataFrame, raw_energy: DataFrame, table: str, clock: dt.datetime) -> DataFrame:
    """Like ``curate_dates_job``, into a named table of the catalog instead of a folder."""
    passed, gate = passing_dates(raw_weather, raw_energy, clock)
    curated_io.add_to_table(passed, table, by_date=True)
    return gate


def catch_up_job(spark: SparkSession, raw_weather: DataFrame, raw_energy: DataFrame,
                 landings: DataFrame, lake: Lake, clock: dt.datetime) -> DataFrame:
    """Curate again every date that has landed anew since its last curation.

    ``landings`` (date, ingested_at) names all that ever landed. The lake remembers up to which
    landing each date is curated, whatever became of it, so a second call finds nothing to do.
    Returns per stale date its ``outcome`` (``written``, ``blocked`` by a hard check or ``empty``)
    and its rows in the curated table before and after; the failed checks stand in the lake's table
    of curations.
    """
    latest = landings.groupBy("date").agg(F.max("ingested_at").alias("through"))
    if path_exists(spark, lake.curations):
        known = spark.read.parquet(lake.curations).groupBy("date").agg(F.max("through").alias("known"))
        latest = latest.join(known, "date", "left").where("known is null or through > known").drop("known")
    stale = settle(latest.where(parse_date("date").isNotNull()), "stale-dates")
    before = spark.createDataFrame([], "date date, rows_before long")
    if path_exists(spark, lake.curated):
        before = settle(curated_io.read_curated(spark, lake.curated).groupBy("date")
                        .agg(F.count(F.lit(1)).alias("rows_before")), "rows-before")
    gate = curate_dates_job(raw_weather.join(stale, "date", "left_semi").select(raw_weather.columns),
                            raw_energy.join(stale, "date", "left_semi").select(raw_energy.columns), lake.curated, clock)
    outcome = F.when(F.col("rows").isNull(), "empty").when(F.size("failed") > 0, "blocked").otherwise("written")
    done = settle(stale.withColumn("day", parse_date("date"))
                  .join(gate.withColumnRenamed("date", "day"), "day", "left").withColumn("outcome", outcome), "outcomes")
    done.select("date", "through", "outcome", "failed").write.mode("append").parquet(lake.curations)
    kept = F.coalesce("rows_before", F.lit(0)).cast("long")
    return done.withColumnRenamed("date", "text").withColumnRenamed("day", "date").join(before, "date", "left").select(
        "date", "outcome", kept.alias("rows_before"),
        F.when(F.col("outcome") == "written", F.col("rows")).otherwise(kept).alias("rows_after"))
