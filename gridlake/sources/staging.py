"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.session import fresh_folder


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the written files, so a lost executor costs no recomputation of
    what came before, and every executor can read them.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
