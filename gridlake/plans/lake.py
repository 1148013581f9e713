"""Folder layout of one data lake root and the landing writes into it.

::

    {root}/raw/weather/year=YYYY/month=MM/day=DD/   JSON Lines, one record per line
    {root}/raw/energy/year=YYYY/month=MM/day=DD/
    {root}/fetched/weather/date=YYYY-MM-DD/          Parquet, one row per attempt at a request
    {root}/fetched/energy/date=YYYY-MM-DD/
    {root}/quarantine/weather/                       Parquet, landed records taken out by a repair
    {root}/quarantine/energy/
    {root}/curated/year=YYYY/month=MM/day=DD/       Parquet
    {root}/runs/curations/                           Parquet, one row per curation of a date
    {root}/runs/ledger/run_month=YYYY-MM/            Parquet, one row per run date
    {root}/runs/metrics/run_month=YYYY-MM/           Parquet, five rows per run
    {root}/runs/alerts/run_month=YYYY-MM/            Parquet, one row per alerted run

Every write replaces only the partitions present in the written batch, so reruns
are idempotent and untouched history stays as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.sources import raw_json
from gridlake.sources.staging import settle


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def raw_weather(self) -> str:
        return f"{self.root}/raw/weather"

    @property
    def raw_energy(self) -> str:
        return f"{self.root}/raw/energy"

    def raw(self, feed: str) -> str:
        return self.raw_weather if feed == "weather" else self.raw_energy

    def fetched(self, feed: str) -> str:
        return f"{self.root}/fetched/{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine/{feed}"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated"

    @property
    def curations(self) -> str:
        return f"{self.root}/runs/curations"

    @property
    def ledger(self) -> str:
        return f"{self.root}/runs/ledger"

    @property
    def metrics(self) -> str:
        return f"{self.root}/runs/metrics"

    @property
    def alerts(self) -> str:
        return f"{self.root}/runs/alerts"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def land(records: DataFrame, path: str, by_date: bool = False) -> None:
    """Land records into a raw feed folder, replacing only their dates' folders."""
    raw_json.write_raw_json(records.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
                            if dict(records.dtypes)["date"] == "date" else records, path, by_date)


def read_landed(spark: SparkSession, path: str, feed: str) -> DataFrame | None:
    """A feed's landed records typed as the raw table, or None when nothing landed yet."""
    if not path_exists(spark, path):
        return None
    cols = [f.name for f in (schemas.RAW_WEATHER if feed == "weather" else schemas.RAW_ENERGY).fields]
    return raw_json.read_landed(spark, path, feed).select(*cols)


def landed_with(spark: SparkSession, stored: DataFrame, lake: Lake, feed: str) -> DataFrame:
    """Stored raw rows together with whatever this lake has landed for the feed."""
    extra = read_landed(spark, lake.raw(feed), feed)
    return stored if extra is None else stored.unionByName(extra)


def landed_days(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """The dates a lake holds for a feed, as text, from its folders' names; no record is read.

    A file of at most 30 bytes, gzipped or not, holds the empty record of a date that lost all others.
    """
    if not path_exists(spark, lake.raw(feed)):
        return spark.createDataFrame([], "date string")
    files = spark.read.format("binaryFile").load(lake.raw(feed)).where("length > 30")
    return files.select(F.make_date("year", "month", "day").cast("string").alias("date")).distinct()


def upsert_by_month(rows: DataFrame, path: str, runs: DataFrame, key: str | list[str], day: str = "run_date",
                    partition: str = "run_month") -> None:
    """Add ``rows`` of runs, or of other units with a ``day``, to a table in monthly partitions.

    They take the place of all stored rows that share a ``key`` with ``runs``. Only the months of
    ``runs`` are read and written; the merged rows are staged, because a job may not overwrite a
    partition that it is reading.
    """
    spark, month = rows.sparkSession, F.date_format(day, "yyyy-MM")
    rows = rows.withColumn(partition, month)
    if path_exists(spark, path):
        months = [r[0] for r in runs.select(month).distinct().collect()]
        stored = spark.read.schema(rows.schema).parquet(path).where(F.col(partition).isin(months))
        rows = rows.unionByName(stored.join(runs.select(key).distinct(), key, "left_anti").select(rows.columns))
    write_partitioned(settle(rows, "run-rows"), path, partition)


def write_partitioned(df: DataFrame, path: str, key: str, lies_by_key: bool = False) -> None:
    """Parquet write replacing only the ``key`` partitions present in ``df``.

    ``lies_by_key`` saves the shuffle for rows whose files each hold few keys.
    """
    ((df if lies_by_key else df.hint("rebalance", key)).write.mode("overwrite").option("compression", "zstd")
       .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))
