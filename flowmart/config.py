"""Default parameters of the warehouse.

Every value here is a default; the functions that use one take it as a
keyword argument so that another city or feed can override it.
"""

import datetime as _dt

# Reporting window: readings with WINDOW_START <= ts < WINDOW_END are kept.
WINDOW_START = _dt.datetime(2021, 1, 1, 0, 0, 0)
WINDOW_END = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Fixed-date public holidays as (month, day): New Year, Epiphany, Liberation
# Day, Labour Day, Republic Day, Assumption, All Saints, Immaculate
# Conception, Christmas and St Stephen.  Movable feasts are not holidays.
HOLIDAYS = [(1, 1), (1, 6), (4, 25), (5, 1), (6, 2), (8, 15), (11, 1), (12, 8), (12, 25), (12, 26)]

# Time-of-day bands: (label, first hour, last hour); any other hour is the
# last band.  The order is the display order of the hourly profile.
HOUR_BANDS = [("Notte", 0, 5), ("Mattina", 6, 11), ("Pomeriggio", 12, 17), ("Sera", 18, 23)]
HOUR_BAND_ORDER = ["Notte", "Mattina", "Pomeriggio", "Sera"]

# WMO weather-code ranges and their sky descriptions: (label, low, high),
# both ends inclusive; a None high means "and above".  Codes in no range,
# and null codes, are OTHER_WEATHER.
WEATHER_CODES = [
    ("Cielo Sereno", 0, 0),
    ("Nuvoloso", 1, 3),
    ("Nebbia", 45, 48),
    ("Pioggia", 51, 67),
    ("Neve", 71, 77),
    ("Rovesci", 80, 82),
    ("Temporale", 95, None),
]
OTHER_WEATHER = "Altro"

# Sky descriptions that count as rain in the questions about rainy hours.
RAIN_DESCRIPTIONS = ["Pioggia", "Rovesci", "Temporale"]

# Temperature bands on the two-decimal temperature: below COLD_BELOW is
# cold, up to and including WARM_UP_TO is mild, anything else (null too)
# is warm.
COLD_BELOW = 10
WARM_UP_TO = 25
COLD, MILD, WARM = "Freddo", "Mite", "Caldo"

# Precipitation groups of the dashboard: clear or cloudy sky is "NO",
# snow or rain is "SI"; other descriptions keep their own label.
DRY_DESCRIPTIONS = ["Cielo Sereno", "Nuvoloso"]
WET_DESCRIPTIONS = ["Neve", "Pioggia"]
DRY_LABEL, WET_LABEL = "NO", "SI"

# Day types of the dashboard.
WORKDAY_LABEL = "Feriale"
DAY_OFF_LABEL = "Weekend/Festivo"

# Dashboard filters: the report year and the rush hours.
REPORT_YEAR = 2025
RUSH_HOURS = [7, 8, 9, 16, 17, 18]

# Spatial join tolerance in degrees: a counter within this planar distance
# of a district outline belongs to it.
DISTRICT_TOLERANCE = 0.0002

# Grid cell edge, in degrees, used to pair points with nearby outlines.
SPATIAL_CELL = 0.01

# First grid cell edge, in degrees, in which a counter looks for the nearest weather location.
SITE_CELL = 0.1

# Days after which an earlier day counts half in the demand forecast.
FORECAST_HALF_LIFE = 28

# Expected station-hours of the coverage audit: 5 x 365 x 24 x 23.
EXPECTED_STATION_HOURS = 1007400

# Run time before any recorded run, for the change filters.
NO_RUN_BEFORE = _dt.datetime(1900, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
