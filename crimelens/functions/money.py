"""Currency text such as ``$52,143`` read as a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.functions._cols import ColumnOrName, as_col


def parse_currency(col: ColumnOrName) -> Column:
    """Delete every ``$`` and ``,`` and read the rest as a double.

    Outer spaces are allowed. NULL, ``---``, empty text and all else that is not
    a plain decimal number give NULL rather than an error, also ``NaN`` and
    other texts that a cast would accept.
    """
    text = F.trim(F.translate(as_col(col), "$,", ""))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as a double; NULL for a zero or NULL divisor."""
    return F.try_divide(as_col(part).cast("double"), as_col(whole).cast("double"))


def per_capita(income: ColumnOrName, population: ColumnOrName, households: ColumnOrName) -> Column:
    """``income / (population / households)``: income over mean household size."""
    return F.try_divide(as_col(income).cast("double"), ratio(population, households))
