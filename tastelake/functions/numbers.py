"""Numbers written as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def parse_number(col: Column) -> Column:
    """The finite number that a text writes in decimal, else null. A cast alone would also
    read Java's forms, such as ``4.5d`` or ``NaN``."""
    number = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
