"""Reports published from the curated table, without the raw layers."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import reports
from gridlake.plans.curate import curate_dates_job
from gridlake.plans.lake import Lake
from gridlake.session import fresh_folder
from gridlake.sources.curated import register_curated
from gridlake.sources.tables import read_table

# Each report with the columns that hold its period, temperature, demand and category.
PUBLISHED = (
    (reports.demand_ranking, "date", "temp_mean_f", "avg_demand_mwh", None),
    (reports.temperature_categories, "date", "temp_mean_f", "avg_demand_mwh", "temp_category"),
    (reports.city_profile, None, "avg_temp", "avg_demand", None),
    (reports.extreme_days, "date", "temp_mean_f", "avg_demand_mwh", None),
    (reports.city_profile_rounded, None, "avg_temp_f", "avg_demand_mwh", None),
    (reports.seasonal_demand, "season", "avg_temp_f", "avg_demand_mwh", None),
    (reports.extreme_top_demand, "date", "temp_mean_f", "avg_demand_mwh", "temp_category"),
    (reports.yearly_demand, "year", None, "avg_annual_demand_mwh", None),
)


def publish_reports(curated: DataFrame, folder: str) -> DataFrame:
    """Write each report as a table of its own below the new ``folder``; return all of them in one long table.

    ``period`` is the row's date, season or year, and ``all`` where a report covers the whole span.
    """
    spark, parts = curated.sparkSession, []
    column = lambda name, kind: (F.col(name) if name else F.lit(None)).cast(kind)
    for report, period, temp, demand, category in PUBLISHED:
        rows = report(curated)
        path = f"{folder}/{report.__name__}"
        rows.write.option("compression", "zstd").parquet(path)
        parts.append(spark.read.schema(rows.schema).parquet(path).select(
            F.lit(report.__name__).alias("report"), "city",
            (F.col(period).cast("string") if period else F.lit("all")).alias("period"),
            column(temp, "double").alias("temp_f"), column(demand, "double").alias("demand_mwh"),
            column(category, "string").alias("category")))
    return reduce(DataFrame.unionByName, parts)


def curated_reports(spark: SparkSession, root: str, lake: Lake | None = None,
                    clock: dt.datetime | None = None) -> DataFrame:
    """Curate every landed date that passes the hard checks, then publish all reports from the named curated table."""
    lake = lake or Lake(fresh_folder(spark, "published"))
    curate_dates_job(read_table(spark, root, "raw_weather"), read_table(spark, root, "raw_energy"), lake.curated,
                     clock or dt.datetime.now(dt.timezone.utc))
    return publish_reports(spark.table(register_curated(spark, lake.curated)), fresh_folder(spark, "reports"))
