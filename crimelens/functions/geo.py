"""Great-circle distance between points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimelens.functions._cols import ColumnOrName, as_col

# Mean Earth radius used for distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Haversine distance in km on a sphere of radius 6371.

    NULL or NaN input gives NULL. Rounding can push the inner term just above 1,
    which would make ``sqrt(1 - h)`` NaN, so it is clamped to 1 first.
    """
    p1, p2 = F.radians(as_col(lat1)), F.radians(as_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(as_col(lon2)) - F.radians(as_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.nanvl(h, F.lit(None).cast("double"))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(h), F.sqrt(1 - h))
