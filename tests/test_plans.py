"""Physical plans: what reaches the scans, which joins are chosen, where Python runs."""

import os

from gridlake.operators import demand as operators
from gridlake.plans import common, curation, demand, reports
from gridlake.sources.tables import read_table


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_join_is_never_broadcast(spark, data_dir):
    p = plan_of(common.joined_rows(spark, os.path.join(data_dir, "sf0.01")))
    assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p


def test_date_range_reaches_the_scan(spark, data_dir):
    df = curation.dq_report(spark, os.path.join(data_dir, "sf0.01"), "2024-01-01", "2024-01-31")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2024-01-01)" in p and "LessThanOrEqual(date,2024-01-31)" in p


def test_only_needed_columns_are_read(spark, data_dir):
    df = reports.seasonal_demand(spark, os.path.join(data_dir, "sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "precipitation_mm" not in p and "ingested_at" not in p


def test_top_demand_is_a_bounded_top_n(spark, data_dir):
    p = plan_of(reports.extreme_top_demand(spark, os.path.join(data_dir, "sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_no_python_in_reports(spark, data_dir):
    for fn in (reports.seasonal_demand, reports.city_profile, demand.hourly_to_daily):
        p = plan_of(fn(spark, os.path.join(data_dir, "sf0.001")))
        assert "Python" not in p and "ArrowEval" not in p


def test_models_join_the_feeds_once(spark, data_dir):
    for fn in (reports.demand_temperature_model, reports.balance_point_temperature,
               reports.demand_forecast_backtest, reports.weather_adjusted_trend):
        files = fn(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
        assert files and all("region-days" in f for f in files)


def test_large_files_are_dealt_before_they_are_aggregated(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    energy = read_table(spark, root, "raw_energy")
    for df in (curation.stage_counts(spark, root), operators.restated_history(energy, read_table(spark, root, "city_regions"))):
        p = df._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in p.split("REPARTITION_BY_COL")[1].split("Exchange")[0]
