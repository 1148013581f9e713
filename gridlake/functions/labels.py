"""Day labels used by the curated table and the reports.

Two temperature scales coexist on purpose: the hot and cold day flags (80 and 32 °F)
and the four temperature bands (32, 50, 70 °F). At exactly 32 °F a day is a cold day
but lies in the ``Cold`` band, not ``Freezing``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOT_DAY_F = 80.0
COLD_DAY_F = 32.0

# Temperature bands, upper bounds exclusive: below 32, below 50, below 70, the rest.
BAND_FREEZING, BAND_COLD, BAND_MILD, BAND_HOT = "Freezing", "Cold", "Mild", "Hot"

# Extreme-day labels, exact text.
LABEL_HOT = "Hot (≥80°F)"
LABEL_COLD = "Cold (≤32°F)"
LABEL_MODERATE = "Moderate"

# Meteorological seasons by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def is_hot_day(mean: Column | str = "temp_mean_f", threshold: float = HOT_DAY_F) -> Column:
    """Mean at least the threshold; false (never null) for a null mean."""
    return F.coalesce(_c(mean) >= F.lit(threshold), F.lit(False))


def is_cold_day(mean: Column | str = "temp_mean_f", threshold: float = COLD_DAY_F) -> Column:
    """Mean at most the threshold; false (never null) for a null mean."""
    return F.coalesce(_c(mean) <= F.lit(threshold), F.lit(False))


def is_extreme_day(mean: Column | str = "temp_mean_f") -> Column:
    return is_hot_day(mean) | is_cold_day(mean)


def temperature_band(mean: Column | str = "temp_mean_f") -> Column:
    m = _c(mean)
    return (F.when(m < 32, BAND_FREEZING)
            .when(m < 50, BAND_COLD)
            .when(m < 70, BAND_MILD)
            .otherwise(BAND_HOT))


def extreme_label(mean: Column | str = "temp_mean_f") -> Column:
    return (F.when(is_hot_day(mean), LABEL_HOT)
            .when(is_cold_day(mean), LABEL_COLD)
            .otherwise(LABEL_MODERATE))


def season(date: Column | str = "date") -> Column:
    """Season of a date; December belongs to the winter of its own year."""
    month = F.month(_c(date))
    return (F.when(month.isin(*WINTER_MONTHS), "Winter")
            .when(month.isin(*SPRING_MONTHS), "Spring")
            .when(month.isin(*SUMMER_MONTHS), "Summer")
            .otherwise("Fall"))
