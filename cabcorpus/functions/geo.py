"""Great-circle distance and grid cells as Catalyst expressions (no UDF, stays in codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcorpus.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: str | Column, lat1: str | Column, lon2: str | Column, lat2: str | Column,
                 radius: float = EARTH_RADIUS_KM, angle_unit: str = "degrees") -> Column:
    """Haversine distance between two points.

    ``angle_unit="degrees"`` converts the inputs to radians first, which is the
    correct reading of longitude/latitude.  ``angle_unit="radians"`` feeds the
    values straight into the trigonometry, reproducing the historical answer
    that treated degrees as radians.  Inputs are widened to double; ``a`` is
    clamped to [0, 1] so rounding can never make the square roots NaN.
    """
    if angle_unit not in ("degrees", "radians"):
        raise ValueError(f"angle_unit must be 'degrees' or 'radians', not {angle_unit!r}")
    cols = [as_column(c).cast("double") for c in (lon1, lat1, lon2, lat2)]
    if angle_unit == "degrees":
        cols = [F.radians(c) for c in cols]
    x1, y1, x2, y2 = cols
    sin_dlat = F.sin((y2 - y1) / 2.0)
    sin_dlon = F.sin((x2 - x1) / 2.0)
    a = sin_dlat * sin_dlat + F.cos(y1) * F.cos(y2) * sin_dlon * sin_dlon
    a = F.when(a < 0.0, F.lit(0.0)).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def grid_cell(degrees: str | Column, cell_degrees: float = 0.01) -> Column:
    """Number of the grid cell that a longitude or latitude lies in."""
    return F.floor(as_column(degrees).cast("double") * (1.0 / cell_degrees)).cast("bigint")
