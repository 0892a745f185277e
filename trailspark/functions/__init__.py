"""Column expressions shared by the operators. All are Spark built-ins."""

from trailspark.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km, in_box
from trailspark.functions.text import drop_one_trailing_cr, newline_count, strip_ws
from trailspark.functions.timecalc import (
    seconds_between, whole_hours_between, whole_minutes_between)

__all__ = [
    "EARTH_RADIUS_KM", "grid_cell", "haversine_km", "in_box",
    "drop_one_trailing_cr", "newline_count", "strip_ws",
    "seconds_between", "whole_hours_between", "whole_minutes_between",
]
