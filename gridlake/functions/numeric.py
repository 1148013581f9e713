"""Exact means and rounding.

Means are taken over decimals, so they do not depend on how rows are split across
tasks, and rounding acts on the exact value. ``round`` on a decimal sends halves away
from zero; ``bround`` sends them to the even neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any reading or sum of readings, with ten places kept exactly.
EXACT = "decimal(30,10)"

# A usable reading: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A number as JSON writes it, white space around it allowed.
NUMBER_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def exact(col: Column | str) -> Column:
    """The value as an exact decimal (a double's shortest decimal form)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(EXACT)


def exact_mean(col: Column | str) -> Column:
    """Mean over exact decimals; null when no value is present."""
    return F.avg(exact(col))


def mean_double(col: Column | str) -> Column:
    """Exact mean returned as a double."""
    return exact_mean(col).cast("double")


def round_half_away(value: Column, places: int) -> Column:
    """Round an exact decimal, halves away from zero, and return a double."""
    return F.round(value, places).cast("double")


def round_half_even(value: Column, places: int) -> Column:
    """Round an exact decimal, halves to even, and return a double."""
    return F.bround(value, places).cast("double")


def strip_text(col: Column | str) -> Column:
    """Remove surrounding white space (not only blanks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decimal_text(col: Column | str) -> Column:
    """The exact decimal written in a text column, or null when it is not a number."""
    trimmed = strip_text(col)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(EXACT))


def number(col: Column | str) -> Column:
    """A stored value as a double; anything unparseable becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def number_text(col: Column | str) -> Column:
    """The double written in a text column in decimal or exponent form, or null.

    A plain cast would also take ``12d``, ``0x1p3``, ``nan`` and ``Infinity``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))
