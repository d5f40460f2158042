"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres, and the same in statute miles.
EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3956.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees, longitude first.

    ``h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)`` and the distance is
    ``2 r asin(sqrt(h))``. Rounding can push ``h`` a hair above 1 for antipodal points, so
    it is capped at 1; the cap is a ``when`` rather than ``least`` so a NULL input stays
    NULL instead of being replaced by the cap.
    """
    rlat1 = F.radians(_col(lat1).cast("double"))
    rlat2 = F.radians(_col(lat2).cast("double"))
    dlat = rlat2 - rlat1
    dlon = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))
