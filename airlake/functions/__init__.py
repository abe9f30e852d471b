"""Column expressions shared by every job. All of them stay inside Spark's
code-generated expression engine; none is a Python UDF."""

from airlake.functions.aqi import PM25_BANDS, aqi_pm25, aqi_pm25_decimal
from airlake.functions.keys import date_key, fact_key, location_key
from airlake.functions.measures import (
    nan_to_null,
    round2_half_even,
    snap_to_grid,
    to_decimal2,
)
from airlake.functions.timefns import (
    day_of_week,
    epoch_of_ts,
    latest_cutoff_epoch,
    utc_date_of_epoch,
    utc_date_of_ts,
    utc_hour_of_epoch,
)

__all__ = [
    "PM25_BANDS",
    "aqi_pm25",
    "aqi_pm25_decimal",
    "date_key",
    "fact_key",
    "location_key",
    "nan_to_null",
    "round2_half_even",
    "snap_to_grid",
    "to_decimal2",
    "day_of_week",
    "epoch_of_ts",
    "latest_cutoff_epoch",
    "utc_date_of_epoch",
    "utc_date_of_ts",
    "utc_hour_of_epoch",
]
