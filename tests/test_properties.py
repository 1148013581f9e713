"""Laws that must hold on the stored tables."""

import os

from pyspark.sql import functions as F

from gridlake.plans import demand
from gridlake.sources.tables import read_table


def test_min_mean_max_order(spark, data_dir):
    d = demand.hourly_to_daily(spark, os.path.join(data_dir, "sf0.01"))
    bad = d.where((F.col("min_demand_mwh") > F.col("avg_demand_mwh") + 0.005)
                  | (F.col("avg_demand_mwh") > F.col("max_demand_mwh") + 0.005))
    assert bad.count() == 0
    assert d.where((F.col("hours_collected") == 0) != F.col("avg_demand_mwh").isNull()).count() == 0


def test_fanout_row_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    daily = demand.hourly_to_daily(spark, root)
    per_region = read_table(spark, root, "city_regions").groupBy("region_id").count()
    expected = daily.join(per_region, "region_id").agg(F.sum("count")).first()[0]
    assert demand.region_fanout(spark, root).count() == expected
