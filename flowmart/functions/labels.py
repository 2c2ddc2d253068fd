"""Classification labels: time-of-day band, sky description, temperature band."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart import config


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def hour_band(hour="hour", bands=config.HOUR_BANDS) -> Column:
    """Time-of-day band of an hour; a null or unlisted hour gets the last band."""
    h = _col(hour)
    expr = None
    for label, lo, hi in bands[:-1]:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(bands[-1][0]))


def weather_description(code="weather_code", codes=config.WEATHER_CODES, other=config.OTHER_WEATHER) -> Column:
    """Sky description of a WMO weather code; null or unlisted codes are ``other``."""
    c = _col(code)
    expr = None
    for label, lo, hi in codes:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def temperature_band(temperature="temperature") -> Column:
    """Cold, mild or warm; a null temperature falls into the last branch (warm)."""
    t = _col(temperature)
    return (
        F.when(t < config.COLD_BELOW, F.lit(config.COLD))
        .when((t >= config.COLD_BELOW) & (t <= config.WARM_UP_TO), F.lit(config.MILD))
        .otherwise(F.lit(config.WARM))
    )


def precipitation_group(description="description") -> Column:
    """Dashboard precipitation group; other descriptions keep their own label."""
    d = _col(description)
    return (
        F.when(d.isin(config.DRY_DESCRIPTIONS), F.lit(config.DRY_LABEL))
        .when(d.isin(config.WET_DESCRIPTIONS), F.lit(config.WET_LABEL))
        .otherwise(d)
    )


def is_rain(description="description") -> Column:
    """True when the sky description is rain, showers or a storm (null stays false)."""
    return F.coalesce(_col(description).isin(config.RAIN_DESCRIPTIONS), F.lit(False))
