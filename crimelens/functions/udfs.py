"""User-written function forms of the native expressions.

Each is an Arrow-batched pandas UDF whose body needs only numpy and pandas, so
Python workers do not need this package on their path. The native expressions
stay the default; these exist for workloads that supply their own logic and
must agree with the native form row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crimelens.functions.bands import AGE_BANDS, UNKNOWN_AGE
from crimelens.functions.geo import EARTH_RADIUS_KM
from crimelens.functions.text import UNICODE_SPACE_CHARS


def age_band_udf(
    bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS, unknown: str = UNKNOWN_AGE
):
    """Pandas UDF labelling ages with ``bands``; unparsable ages get ``unknown``."""
    spec = [(label, low, high) for label, low, high in bands]

    @F.pandas_udf(T.StringType())
    def band(age: pd.Series) -> pd.Series:
        a = pd.to_numeric(age, errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
        whole = np.floor(a)
        conds = [(whole >= low) & (whole <= (np.inf if high is None else high)) for _, low, high in spec]
        return pd.Series(np.select(conds, [label for label, _, _ in spec], default=unknown), index=age.index)

    return band


def haversine_udf(radius_km: float = EARTH_RADIUS_KM):
    """Pandas UDF for great-circle km from (lat1, lon1) to (lat2, lon2) in degrees."""

    @F.pandas_udf(T.DoubleType())
    def distance(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        p1, p2 = np.radians(lat1.astype("float64")), np.radians(lat2.astype("float64"))
        dlat = p2 - p1
        dlon = np.radians(lon2.astype("float64")) - np.radians(lon1.astype("float64"))
        h = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
        h = np.minimum(h, 1.0)
        out = radius_km * 2 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))
        return pd.Series(out, index=lat1.index).where(~np.isnan(out), None)

    return distance


def has_code_udf(shared_codes):
    """Pandas UDF: does a packed code list share a whole token with the shared code set?

    ``shared_codes`` is a broadcast variable holding a set of codes; each worker
    reads it once, so the set travels once per executor rather than per row.
    Lists are split at the same white space as in the native form. NULL or empty
    code lists give False.
    """
    spaces = dict.fromkeys(map(ord, UNICODE_SPACE_CHARS), " ")

    @F.pandas_udf(T.BooleanType())
    def has_code(codes: pd.Series) -> pd.Series:
        wanted = shared_codes.value
        out = [isinstance(c, str) and not wanted.isdisjoint(c.translate(spaces).split(" ")) for c in codes]
        return pd.Series(out, index=codes.index, dtype=bool)

    return has_code
