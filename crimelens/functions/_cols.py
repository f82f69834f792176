"""Small helpers shared by the column functions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_col(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col
