"""Streaming jobs: same result as the batch operators, and restarts neither lose nor
repeat work."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import demand
from gridlake.sources.tables import read_table
from gridlake.streaming import demand_rollup, run_alerts


def _arrive(df, ts, folder, parts):
    rows = df.orderBy(ts).collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_demand_rollup_stream_survives_restart(spark, data_dir, scratch):
    r = read_table(spark, os.path.join(data_dir, "sf0.001"), "demand_readings")
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _arrive(r.where(F.col("fetched_at") < "2025-11-20"), "fetched_at", src, 2)
    demand_rollup.run_demand_rollup(spark, src, out, ck)           # first run, then a stop
    _arrive(r.where(F.col("fetched_at") >= "2025-11-20"), "fetched_at", src, 3)
    got = demand_rollup.run_demand_rollup(spark, src, out, ck)     # restart on the same checkpoint
    want = demand.hourly_to_daily(r)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_single_feed_runs_are_judged_when_the_input_ends(spark, scratch):
    # Made up: run 1 never reports energy, run 2 is split over two files and copied in a third.
    at = dt.datetime(2024, 1, 2)
    row = lambda run, source, error: (run, "2024-01-01", at, "scheduled", source, 0, 5, error)
    files = [[row(1, "weather", "down"), row(2, "weather", "down")], [row(2, "energy", "down"), row(3, "energy", None)],
             [row(2, "energy", "down")], [row(2, "weather", "down"), row(2, "energy", "down")]]
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    seen = lambda df: sorted((r["run_id"], r["severity"]) for r in df.collect())
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.FEED_RUNS).coalesce(1).write.mode("append").parquet(src)
        got = run_alerts.run_run_alerts(spark, src, out, ck, input_ended=i == len(files) - 1)
        assert seen(got) == [[], [(2, "failure")], [(2, "failure")], [(1, "warning"), (2, "failure")]][i]
    run_alerts.close_run_alerts(spark, out)
    assert seen(run_alerts.read_alerts(spark, out)) == [(1, "warning"), (2, "failure")]


def test_small_files_share_a_micro_batch(spark, data_dir, scratch):
    r = read_table(spark, os.path.join(data_dir, "sf0.001"), "demand_readings")
    _arrive(r, "fetched_at", f"{scratch}/src", 3)
    demand_rollup.run_demand_rollup(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/out/table").select("batch_id").distinct().count() == 1
