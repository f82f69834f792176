"""Labels derived from single columns: victim age bands and case status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.functions._cols import ColumnOrName, as_col

# Victim age bands as (label, lowest age, highest age); None means no upper cap.
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("children", 1, 17),
    ("young_adults", 18, 24),
    ("adults", 25, 64),
    ("elderly", 65, None),
)
UNKNOWN_AGE = "unknown"

# Status texts that mean a case is still open; anything else counts as closed.
OPEN_STATUSES: tuple[str, ...] = ("UNK", "Invest Cont")


def age_band(
    col: ColumnOrName,
    bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS,
    unknown: str = UNKNOWN_AGE,
) -> Column:
    """Band label of an age; NULL, zero, negative and out-of-band ages get ``unknown``."""
    age = as_col(col)
    out = None
    for label, low, high in bands:
        test = age >= low if high is None else age.between(low, high)
        out = F.when(test, label) if out is None else out.when(test, label)
    return out.otherwise(unknown)


def known_age(col: ColumnOrName, bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS) -> Column:
    """True when the age falls in some band.

    With the default bands this is ``age >= 1``, a predicate Parquet can apply
    while scanning, so unknown ages are dropped before any other work.
    """
    lowest = min(low for _, low, _ in bands)
    return as_col(col) >= lowest


def closed_flag(col: ColumnOrName, open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """0 when the status is exactly one of ``open_statuses``, else 1 (NULL included)."""
    return F.when(as_col(col).isin(list(open_statuses)), 0).otherwise(1)
