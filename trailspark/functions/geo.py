"""Geographic column expressions: great-circle distance, boxes, grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees.

    2R * asin(sqrt(sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2))).
    The asin argument is clamped to 1 so rounding never yields NaN; a NULL
    input gives NULL.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = phi2 - phi1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)


def in_box(lat: Column, lon: Column, centre_lat, centre_lon, tol) -> Column:
    """abs(lat - centre_lat) <= tol and abs(lon - centre_lon) <= tol, in doubles.

    The padded range test in front is implied by the exact test; it lets the
    Parquet reader skip row groups, while the abs form decides edge cases
    exactly as double arithmetic does.
    """
    c_lat = centre_lat if isinstance(centre_lat, Column) else F.lit(float(centre_lat))
    c_lon = centre_lon if isinstance(centre_lon, Column) else F.lit(float(centre_lon))
    t = tol if isinstance(tol, Column) else F.lit(float(tol))
    exact = (F.abs(lat - c_lat) <= t) & (F.abs(lon - c_lon) <= t)
    if isinstance(centre_lat, Column) or isinstance(tol, Column):
        return exact
    pad = float(tol) * 1.001 + 1e-9
    coarse = (lat.between(float(centre_lat) - pad, float(centre_lat) + pad)
              & lon.between(float(centre_lon) - pad, float(centre_lon) + pad))
    return coarse & exact


def grid_cell(coord: Column, cells_per_degree: int = 100) -> Column:
    """Integer index of the grid cell holding a coordinate: floor(coord * k)."""
    return F.floor(coord * F.lit(float(cells_per_degree))).cast("int")
