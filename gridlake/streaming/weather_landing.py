"""Weather responses decoded and landed as attempts stream in.

Every micro-batch decodes its status-200 attempts into one candidate per city and
covered day (with or without a decoded record), appends the candidates to a change
log partitioned by date, and re-lands the touched dates from the log: per city and
date the latest-fetched candidate wins. A later successful attempt for a city and
date therefore replaces what an earlier one landed. A date left without any record is
landed as one empty record, so that its earlier ones are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake import schemas
from gridlake.functions.dates import explode_days, parse_date
from gridlake.operators import weather
from gridlake.sources import raw_json
from gridlake.streaming import batch_size

_MEASURES = list(weather.MEASURE_COLUMNS.values())


def _candidates(batch: DataFrame) -> DataFrame:
    ok = batch.where(F.col("http_status") == 200)
    decoded = weather.decode_bodies(ok.select("request_id", "city", "start_date", "end_date",
                                              "fetched_at", "body"))
    decoded = decoded.where((F.col("date") >= parse_date("start_date"))
                            & (F.col("date") <= parse_date("end_date")))
    decoded = decoded.dropDuplicates(["request_id", "date"]).select(
        "request_id", "date", *_MEASURES, F.lit(True).alias("has_row"))
    covered = ok.select("request_id", "city", "fetched_at", F.explode(
        explode_days(parse_date("start_date"), parse_date("end_date"))).alias("date"))
    return covered.join(decoded, ["request_id", "date"], "left").select(
        "city", "date", "request_id", "fetched_at", *_MEASURES,
        F.coalesce("has_row", F.lit(False)).alias("has_row"))


def _batch_writer(out_path: str):
    log_path, landed_path = f"{out_path}/changelog", f"{out_path}/raw_weather"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cand = _candidates(batch).withColumn("batch_id", F.lit(batch_id))
        (cand.hint("rebalance", "date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "batch_id").parquet(log_path))
        touched = [r["date"] for r in cand.select("date").distinct().collect()]
        if not touched:
            return
        log = spark.read.parquet(log_path).where(F.col("date").isin(touched))
        win = log.groupBy("city", "date").agg(
            F.max_by(F.struct(*_MEASURES, "has_row", "fetched_at"),
                     F.struct("fetched_at", "request_id")).alias("w"))
        rows = win.where(F.col("w.has_row")).select(
            "city", F.date_format("date", "yyyy-MM-dd").alias("date"),
            *[F.col(f"w.{m}").alias(m) for m in _MEASURES],
            F.date_format("w.fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ingested_at"))
        emptied = win.groupBy("date").agg(F.bool_or("w.has_row").alias("landed")).where("not landed").select("date")
        emptied = raw_json.with_partition_keys(emptied).drop("date")
        raw_json.write_raw_json(raw_json.with_partition_keys(rows).unionByName(emptied, allowMissingColumns=True),
                                landed_path)

    return apply


def start_weather_landing(spark: SparkSession, source_path: str, out_path: str,
                          checkpoint_path: str, files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(schemas.WEATHER_BODIES)
              .options(**batch_size(files_per_batch)).parquet(source_path))
    writer = (stream.writeStream.foreachBatch(_batch_writer(out_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landed_weather(spark: SparkSession, out_path: str) -> DataFrame:
    back = raw_json.read_landed(spark, f"{out_path}/raw_weather", "weather")
    return back.select("city", parse_date("date").alias("date"), *_MEASURES,
                       F.to_timestamp("ingested_at").alias("ingested_at"))


def run_weather_landing(spark: SparkSession, source_path: str, out_path: str,
                        checkpoint_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available now, then return the landed records."""
    q = start_weather_landing(spark, source_path, out_path, checkpoint_path, files_per_batch)
    q.awaitTermination()
    return read_landed_weather(spark, out_path)
