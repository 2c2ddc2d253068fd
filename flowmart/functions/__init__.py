"""Column expressions: time parsing, calendar flags, labels and geometry.

Every function returns a ``pyspark.sql.Column`` built from built-in
expressions, so it runs inside whole-stage code generation (or, for the
array geometry, as JVM higher-order functions) and never calls Python per row.
"""

from flowmart.functions.calendar import day_type, holiday_flag, weekend_flag
from flowmart.functions.geometry import (
    boundary_area,
    boundary_wkt,
    parse_boundary,
    point_distance,
    point_matches_boundary,
)
from flowmart.functions.labels import (
    hour_band,
    is_rain,
    precipitation_group,
    temperature_band,
    weather_description,
)
from flowmart.functions.position import parse_lat_lon
from flowmart.functions.time import (
    clock_time,
    epoch_hours,
    from_epoch_hours,
    in_window,
    is_autumn_repeat_hour,
    is_spring_gap_hour,
    last_sunday,
    ntz_to_instant,
    instant_to_ntz,
)

__all__ = [
    "boundary_area",
    "boundary_wkt",
    "clock_time",
    "day_type",
    "epoch_hours",
    "from_epoch_hours",
    "holiday_flag",
    "hour_band",
    "in_window",
    "instant_to_ntz",
    "is_autumn_repeat_hour",
    "is_rain",
    "is_spring_gap_hour",
    "last_sunday",
    "ntz_to_instant",
    "parse_boundary",
    "parse_lat_lon",
    "point_distance",
    "point_matches_boundary",
    "precipitation_group",
    "temperature_band",
    "weather_description",
    "weekend_flag",
]
