"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares that the rows of one key are dealt to.
SALTS = 32


def dimension_join(rows: DataFrame, dimension: DataFrame, key: str, spread: str) -> DataFrame:
    """Inner join to a small table in which one key may hold a large share of the rows.

    The rows of a key are dealt to several tasks by their ``spread`` column, and the dimension
    is copied to each, so a hot key's output is not built in one task. Spark still broadcasts
    the dimension when its size at run time allows.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    copies = dimension.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, "_salt"]).drop("_salt")
