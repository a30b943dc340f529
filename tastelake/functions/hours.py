"""Opening hours: map text from weekday name to ``H:M-H:M``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGE_PATTERN = r"^\s*(\d{1,2}):(\d{1,2})\s*-\s*(\d{1,2}):(\d{1,2})\s*$"
DAY_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def hours_entries(col: Column) -> Column:
    """The hours text as a ``map<string,string>``. Double and single quotes both
    parse; text that is not a JSON object gives null."""
    return F.from_json(col, "map<string,string>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def minute_of(range_col: Column, part: int) -> Column:
    """Minute of day (0..1439) of the start (``part=0``) or end (``part=1``) of an
    ``H:M-H:M`` range; null when the range does not match the pattern or a field is
    out of range."""
    h = F.regexp_extract(range_col, RANGE_PATTERN, 1 + 2 * part)
    m = F.regexp_extract(range_col, RANGE_PATTERN, 2 + 2 * part)
    hi = h.try_cast("int")
    mi = m.try_cast("int")
    return F.when((hi < 24) & (mi < 60), hi * 60 + mi).cast("int")
