"""Calendar flags of a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart import config


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def weekend_flag(date="date") -> Column:
    """1 on Saturday and Sunday, else 0 (``dayofweek`` counts Sunday as 1)."""
    return F.when(F.dayofweek(_col(date)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def holiday_flag(date="date", holidays=config.HOLIDAYS) -> Column:
    """1 on a fixed-date public holiday, else 0."""
    d = _col(date)
    codes = [m * 100 + dd for m, dd in holidays]
    return F.when((F.month(d) * 100 + F.dayofmonth(d)).isin(codes), F.lit(1)).otherwise(F.lit(0))


def day_type(is_weekend="is_weekend", is_holiday="is_holiday") -> Column:
    """Working day or day off, as the dashboard splits them."""
    off = (_col(is_weekend) == 1) | (_col(is_holiday) == 1)
    return F.when(off, F.lit(config.DAY_OFF_LABEL)).otherwise(F.lit(config.WORKDAY_LABEL))
