"""Text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None
                     else unicodedata.normalize("NFC", s.strip()).casefold())


def fold_name(col: Column | str) -> Column:
    """A name trimmed of surrounding white space, NFC-normalised and case-folded.

    Spark has no Unicode normalisation function, so this runs as an Arrow-batched
    pandas UDF; it is applied only to the name dimensions, never to fact rows.
    """
    return _fold(F.col(col) if isinstance(col, str) else col)
