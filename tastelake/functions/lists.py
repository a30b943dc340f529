"""Packed lists stored as text: category lists, check-in lists, friend lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(col: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` exactly as written: pieces keep their spaces, empty
    pieces stay, and null text gives null."""
    return F.split(col, F.lit(sep))


def strip_ws(col: Column) -> Column:
    """Remove outer white space (Unicode aware), keeping inner spacing."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def normalize_categories(col: Column) -> Column:
    """Categories may arrive as a JSON array text such as ``["Pizza", "Bars"]``;
    rewrite it as the comma-and-space list the other rows use. Text that is not
    an array, or an array that does not parse, is kept as written."""
    as_array = F.from_json(col, "array<string>")
    return F.when(
        F.startswith(col, F.lit("[")) & as_array.isNotNull(),
        F.array_join(as_array, ", "),
    ).otherwise(col)


def category_slots(col: Column, n: int = 3) -> list[Column]:
    """The first ``n`` pieces of a packed list; a missing piece is null."""
    pieces = split_list(col)
    return [F.get(pieces, i) for i in range(n)]


def trimmed_pieces(col: Column, sep: str = ",") -> Column:
    """Pieces of a packed list with outer white space removed and empty pieces
    dropped. Null text gives null."""
    stripped = F.transform(split_list(col, sep), lambda x: strip_ws(x))
    return F.filter(stripped, lambda x: x != F.lit(""))
