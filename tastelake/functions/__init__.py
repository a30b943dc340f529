"""Column helpers shared by the operators. Every helper returns a built-in Spark
expression, so callers stay inside whole-stage code generation."""

from tastelake.functions.lists import (
    category_slots, normalize_categories, split_list, strip_ws, trimmed_pieces,
)
from tastelake.functions.times import (
    TIMESTAMP_PATTERN, iso_weekday, leading_date, parse_timestamp, weekday_abbrev,
)
from tastelake.functions.numbers import parse_number
from tastelake.functions.hours import hours_entries, minute_of

__all__ = [
    "category_slots", "normalize_categories", "split_list", "strip_ws", "trimmed_pieces",
    "TIMESTAMP_PATTERN", "iso_weekday", "leading_date", "parse_timestamp", "weekday_abbrev",
    "parse_number", "hours_entries", "minute_of",
]
