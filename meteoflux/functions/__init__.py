"""Column expressions: built-in Spark functions only, so they stay inside codegen."""

from meteoflux.functions.bands import gauge_band
from meteoflux.functions.calendar import season, temp_bin, with_calendar
from meteoflux.functions.measures import measure_value, strip_space
from meteoflux.functions.solar import day_night, sun_events
from meteoflux.functions.timeparse import iso_instant, local_minute_to_utc

__all__ = [
    "day_night",
    "gauge_band",
    "iso_instant",
    "local_minute_to_utc",
    "measure_value",
    "season",
    "strip_space",
    "sun_events",
    "temp_bin",
    "with_calendar",
]
