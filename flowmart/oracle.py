"""Registry of reference SQL (DuckDB dialect) for the queries SQL can state.

The statements live beside the code they check; each reads the raw tables
as views named ``counter_readings``, ``weather_hourly``,
``district_boundaries`` and ``weather_payloads``.
"""

from flowmart.operators.series import ROLLING_7DAY_STATION_TOTALS, STATION_MONTHLY_COMPLETENESS
from flowmart.plans.clean import FLATTEN_WEATHER_PAYLOADS
from flowmart.plans.quality import (
    AMBIGUOUS_CLOCK_READINGS,
    EXACT_DUPLICATE_READINGS,
    WEATHER_DUPLICATE_HOURS,
    WEATHER_MISSING_HOURS,
)
from flowmart.plans.reports import (
    DIRECTION_BALANCE,
    MONTHLY_SEASONALITY,
    MONTHLY_TREND,
    PEAK_HOURS,
    WEEKEND_AVERAGE,
    YEARLY_TREND,
)

ORACLE_SQL = {
    "ambiguous_clock_readings": AMBIGUOUS_CLOCK_READINGS,
    "exact_duplicate_readings": EXACT_DUPLICATE_READINGS,
    "flatten_weather_payloads": FLATTEN_WEATHER_PAYLOADS,
    "weather_duplicate_hours": WEATHER_DUPLICATE_HOURS,
    "weather_missing_hours": WEATHER_MISSING_HOURS,
    "report_monthly_seasonality": MONTHLY_SEASONALITY,
    "report_monthly_trend": MONTHLY_TREND,
    "direction_balance": DIRECTION_BALANCE,
    "peak_hours": PEAK_HOURS,
    "weekend_average": WEEKEND_AVERAGE,
    "yearly_trend": YEARLY_TREND,
    "rolling_7day_station_totals": ROLLING_7DAY_STATION_TOTALS,
    "station_monthly_completeness": STATION_MONTHLY_COMPLETENESS,
}
