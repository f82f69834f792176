"""Date parsing for the report and occurrence date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.functions._cols import ColumnOrName, as_col

# Layout of the date texts in the incident extracts.
DATE_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"


def strict_date(col: ColumnOrName, pattern: str = DATE_TIME_PATTERN) -> Column:
    """Calendar date of a text in ``pattern``; any other form gives NULL, never an error."""
    return F.try_to_date(as_col(col), pattern)


def strict_year(col: ColumnOrName, pattern: str = DATE_TIME_PATTERN) -> Column:
    """Year of ``strict_date``; NULL when the text does not parse."""
    return F.year(strict_date(col, pattern))


def lenient_year(col: ColumnOrName) -> Column:
    """Year from the first four characters of the third ``/`` field.

    Month and day are not checked, so ``00/00/0000 ...`` gives 0 and a date
    without time still works. NULL when there is no third field or the
    characters are not an integer.
    """
    field = F.split_part(as_col(col), F.lit("/"), F.lit(3))
    return F.substring(field, 1, 4).try_cast("int")
