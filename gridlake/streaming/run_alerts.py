"""Run alerts raised as feed outcomes stream in.

A run is judged as soon as the rows of both its feeds have arrived. Rows of runs that still lack
one wait in a small table, a new version per micro-batch, so nothing is kept for runs already
judged. When the input has ended, ``close_run_alerts`` judges the runs that wait on the row they
have. Each micro-batch writes its alerts under its own batch id: a batch replayed after a restart
rewrites its alerts, and no run is alerted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from gridlake import schemas
from gridlake.operators import runs
from gridlake.plans.lake import path_exists, write_partitioned
from gridlake.sources.staging import settle
from gridlake.streaming import batch_size

FEEDS = 2
# The batch id that alerts raised at the end of the input stand under.
ENDED = -1
_WAITING = StructType([*schemas.FEED_RUNS.fields]).add("batch_id", LongType())


def _waiting(spark: SparkSession, out_path: str) -> DataFrame:
    path = f"{out_path}/waiting"
    return spark.read.schema(_WAITING).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _WAITING)


def _new_alerts(rows: DataFrame, out_path: str, batch_id: int) -> DataFrame:
    """Alerts for the runs in ``rows`` that no other batch has alerted."""
    alerts = runs.run_alerts(runs.run_status(rows))
    if path_exists(rows.sparkSession, f"{out_path}/alerts"):
        told = rows.sparkSession.read.schema("run_id long, batch_id long").parquet(f"{out_path}/alerts")
        alerts = alerts.join(told.where(F.col("batch_id") != batch_id), "run_id", "left_anti")
    return alerts.withColumn("batch_id", F.lit(batch_id).cast("long"))


def _batch_writer(out_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        before = _waiting(batch.sparkSession, out_path).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        rows = settle(batch.unionByName(before), "run-rows")
        complete = rows.groupBy("run_id").agg(F.count_distinct("source").alias("feeds")).where(F.col("feeds") >= FEEDS)
        write_partitioned(_new_alerts(rows.join(complete, "run_id", "left_semi"), out_path, batch_id),
                          f"{out_path}/alerts", "batch_id")
        write_partitioned(rows.join(complete, "run_id", "left_anti").withColumn("batch_id", F.lit(batch_id).cast("long")),
                          f"{out_path}/waiting", "batch_id")
    return apply


def start_run_alerts(spark: SparkSession, source_path: str, out_path: str,
                     checkpoint_path: str, files_per_batch: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(schemas.FEED_RUNS)
              .options(**batch_size(files_per_batch)).parquet(source_path)
              .where(F.col("trigger") == "scheduled"))
    writer = stream.writeStream.foreachBatch(_batch_writer(out_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def close_run_alerts(spark: SparkSession, out_path: str) -> None:
    """Judge the runs still waiting for a feed on the row they have; call it once the input has ended.

    An older version of the waiting rows does no harm: its runs that were completed since are
    alerted already, or succeeded.
    """
    waiting = _waiting(spark, out_path)
    last = waiting.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    alerts = _new_alerts(waiting.where(F.col("batch_id") == last).drop("batch_id"), out_path, ENDED)
    earlier = read_alerts(spark, out_path, keep_batch=True).where(F.col("batch_id") == ENDED)
    alerts = alerts.unionByName(earlier.join(alerts, "run_id", "left_anti").select(alerts.columns))
    write_partitioned(settle(alerts, "last-alerts"), f"{out_path}/alerts", "batch_id")


def read_alerts(spark: SparkSession, out_path: str, keep_batch: bool = False) -> DataFrame:
    alerts = spark.read.schema("run_id long, run_date date, severity string, subject string, message string, batch_id long") \
        .parquet(f"{out_path}/alerts")
    return alerts if keep_batch else alerts.drop("batch_id")


def run_run_alerts(spark: SparkSession, source_path: str, out_path: str,
                   checkpoint_path: str, files_per_batch: int | None = None, input_ended: bool = False) -> DataFrame:
    """Process everything available now, then return every alert emitted.

    With ``input_ended`` no more rows will come, so runs with a single feed row are judged too.
    """
    q = start_run_alerts(spark, source_path, out_path, checkpoint_path, files_per_batch)
    q.awaitTermination()
    if input_ended:
        close_run_alerts(spark, out_path)
    return read_alerts(spark, out_path)
