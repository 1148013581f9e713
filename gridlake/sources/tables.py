"""Read the stored tables of one data root (``{root}/{name}.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from gridlake import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and conform it to its declared schema.

    Parquet carries its own schema, so no inference pass runs; timestamps stored without
    a zone are read as UTC instants (the session zone is UTC).
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType) if isinstance(field.dataType, TimestampType) \
                else col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy access to the tables of one root: ``Tables(spark, root).raw_weather``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
