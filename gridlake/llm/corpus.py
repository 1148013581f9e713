"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.sources.staging import settle


__all__ = ["fold", "read", "settle", "texts"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One corpus table of a data root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, a null text as the empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number from 0: the CRC-32 of the identifier's digits, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
