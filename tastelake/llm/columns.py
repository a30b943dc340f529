"""Column helpers of the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_batch(function: Callable, result: str) -> Callable[..., Column]:
    """A column function that runs ``function`` on Arrow arrays, once for each batch.

    It counts as non-deterministic, or Spark would run it again for each field that is
    read of its result and for each filter on it."""
    return F.arrow_udf(function, result).asNondeterministic()


def hashed_sample(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """At most ``size`` rows, those with the least hashes of their ids; null ids are left out.

    Rows that are too far from the least hash are dropped before sorting, so that tasks send
    a number of rows in proportion to ``size`` and not to the input."""
    span = 1 << 40
    place = F.pmod(F.xxhash64(id_col), F.lit(span))
    rows = rows.where(F.col(id_col).isNotNull())
    total = rows.count()
    near = rows.where(place < int(span * min(1.0, (2 * size + 100) / max(total, 1))))
    return near.orderBy(place, id_col).limit(size)
