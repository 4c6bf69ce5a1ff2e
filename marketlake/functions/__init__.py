"""Scalar column expressions: parsing, calendar, keys and attribute rules."""

from .calendar import (date_dimension_columns, date_key, is_weekday, previous_week,
                       previous_week_dates, week_start)
from .keys import instrument_columns, instrument_key
from .parsing import (asset_class, bar_date, bar_timestamp, blank, dir_date, is_number, price,
                      strict_date, wall_clock_text, whole_number)

__all__ = [
    "asset_class", "bar_date", "bar_timestamp", "blank", "date_dimension_columns", "date_key",
    "dir_date", "instrument_columns", "instrument_key", "is_number", "is_weekday", "previous_week",
    "previous_week_dates", "price", "strict_date", "wall_clock_text", "week_start", "whole_number",
]
