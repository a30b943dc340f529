"""Zone-free timestamps and dates written as text.

Raw dates are ``yyyy-MM-dd HH:mm:ss`` with no zone. Parsing goes through a
pattern guard plus ``try_cast`` so invalid calendar values ("2016-02-30") give
null instead of failing the job, and the session time zone never shifts a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a last line feed.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_timestamp(col: Column) -> Column:
    """``timestamp_ntz`` for a valid ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def leading_date(col: Column) -> Column:
    """Date written in the first ten characters as ``yyyy-MM-dd``, else null."""
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(DATE_PATTERN), head.try_cast("date"))


def iso_weekday(col: Column) -> Column:
    """ISO weekday as an int: 1 for Monday to 7 for Sunday."""
    return F.weekday(col) + F.lit(1)


def weekday_abbrev(col: Column) -> Column:
    """English three-letter weekday name, 'Mon' to 'Sun'."""
    return F.date_format(col, "E")
