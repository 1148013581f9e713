"""Region-day demand figures maintained as hourly readings stream in.

The stream's state holds, per region and day, the latest reading of each of the 24 hours. Late
readings and revisions therefore update their region-day, exact repeats never count twice, and
what a day costs does not grow with the number of its fetches. No region-day ever expires, since a
revision may come at any time: the state has one row for each.

Every micro-batch adds the region-days that it changed to the output table under its batch id; a
batch replayed after a restart replaces its own rows. The latest row of a region-day counts, and
after the whole input has arrived the table equals the batch rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake import schemas
from gridlake.operators import demand
from gridlake.plans.lake import write_partitioned
from gridlake.streaming import batch_size

FIGURES = ["avg_demand_mwh", "max_demand_mwh", "min_demand_mwh", "hours_collected"]
OUTPUT = """region_id string, date date, avg_demand_mwh double, max_demand_mwh double,
 min_demand_mwh double, hours_collected int, batch_id long"""
HOURS = [f"hour_{h}" for h in range(24)]


def _latest_by_hour(readings: DataFrame) -> DataFrame:
    """One row per region and day with the latest reading of each hour."""
    hour, reading = F.hour(demand.period_start()), F.struct("fetched_at", "value")
    return readings.withColumn("date", demand.period_date()).where("date is not null").groupBy("respondent", "date") \
        .agg(*[F.max(F.when(hour == h, reading)).alias(name) for h, name in enumerate(HOURS)])


def _batch_writer(out_path: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        current = changed.select("respondent", "date", F.explode(F.array(*HOURS)).alias("reading")) \
            .where("reading is not null").select("respondent", "date", "reading.*")
        write_partitioned(demand.daily_figures(current).withColumn("batch_id", F.lit(batch_id).cast("long")),
                          f"{out_path}/table", "batch_id")
    return apply


def start_demand_rollup(spark: SparkSession, source_path: str, out_path: str,
                        checkpoint_path: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the rollup stream over the Parquet files arriving in ``source_path``."""
    stream = (spark.readStream.schema(schemas.DEMAND_READINGS)
              .options(**batch_size(files_per_batch)).parquet(source_path))
    writer = (_latest_by_hour(stream).writeStream.outputMode("update").foreachBatch(_batch_writer(out_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, out_path: str) -> DataFrame:
    """The maintained region-day table."""
    rows = spark.read.schema(OUTPUT).parquet(f"{out_path}/table")
    latest = rows.groupBy("region_id", "date").agg(F.max_by(F.struct(*FIGURES), "batch_id").alias("f"))
    return latest.select("region_id", "date", "f.*")


def run_demand_rollup(spark: SparkSession, source_path: str, out_path: str,
                      checkpoint_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available now, then return the region-day table."""
    q = start_demand_rollup(spark, source_path, out_path, checkpoint_path, files_per_batch)
    q.awaitTermination()
    return read_rollup(spark, out_path)
