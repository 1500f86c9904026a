"""Compute speeds from segment lengths and travel times."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, try_divide

SPEED_LIMIT_KMH = 130.0

# Upper bound on a road vehicle's average speed over a segment. Higher values come from cloned
# or placeholder plates, or from gate clock skew.
MAX_PLAUSIBLE_KMH = 250.0


def speed_kmh(length_km: Column, travel_s: Column) -> Column:
    """Return the speed in km/h, or null if the travel time is zero."""
    return try_divide(length_km * 1000, travel_s) * 3.6


def whole_speed_kmh(length_km: Column, travel_s: Column) -> Column:
    """Return the speed in whole km/h, rounding half to even."""
    # Adding zero normalizes the -0.0 from rounding a small negative speed to 0.0.
    return rint(speed_kmh(length_km, travel_s)) + 0.0


def space_mean_speed_kmh(length_km: Column, mean_travel_s: Column) -> Column:
    """Return the space-mean speed in km/h: length divided by mean travel time."""
    return try_divide(length_km * 3600, mean_travel_s)
