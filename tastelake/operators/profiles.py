"""One clean row per business, and ratings by business attribute."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelake.functions import strip_ws
from tastelake.operators.business import _as_number, _as_whole
from tastelake.schemas import BUSINESS_COLUMNS


def _cleaned(col: str) -> Column:
    """The text without outer white space; null if it is then empty or reads NaN."""
    text = strip_ws(F.col(col))
    return F.when(~text.isin("", "NaN"), text)


def clean_businesses(raw_business: DataFrame) -> DataFrame:
    """One typed row per business id, from its delivery with the greatest review count.

    Spellings of a city that differ only in case become the most frequent one of their
    state. Numbers that don't parse, or are not finite, are null."""
    rows = raw_business.select("business_id", *[_cleaned(c).alias(c) for c in BUSINESS_COLUMNS if c != "business_id"])
    latest = (rows.groupBy("business_id")
              .agg(F.max(F.struct(_as_whole("review_count").alias("_reviews"), *BUSINESS_COLUMNS)).alias("_row"))
              .select("_row.*"))
    spellings = (rows.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy(F.col("state").alias("_state"), F.lower("city").alias("_lower"))
                 .agg(F.min(F.struct(-F.col("n"), F.col("city").alias("city"))).alias("_best"))
                 .select("_state", "_lower", F.col("_best.city").alias("_city")))
    same_city = F.col("state").eqNullSafe(F.col("_state")) & (F.lower("city") == F.col("_lower"))
    return (latest.join(spellings, same_city, "left")
            .select("business_id", "name", "address", F.col("_city").alias("city"), "state", "postal_code",
                    _as_number("latitude").alias("latitude"), _as_number("longitude").alias("longitude"),
                    _as_number("stars").alias("stars"), F.col("_reviews").alias("review_count"),
                    F.when(F.col("is_open") == "1", True).when(F.col("is_open") == "0", False).alias("is_open")))


# A quoted text (a u in front is ignored), a plain value, or a sign of the map.
_TOKEN = re.compile(r"""\s*(?:u?'((?:[^'\\]|\\.)*)'|u?"((?:[^"\\]|\\.)*)"
                        |(True|False|None|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)(?![\w.])|([{}:,]))\s*""", re.X | re.S)


def unpack_attributes(text: str | None) -> list[tuple[str, str]]:
    """The (attribute, value) pairs of a nested map text; keys of inner maps follow those
    of outer ones after a dot. A quoted value that holds a map or another value is read
    again. No pairs if the text is null or not a map."""
    try:
        value = _read_value(text or "")
    except (ValueError, RecursionError):
        return []
    return list(_flat("", value)) if isinstance(value, list) else []


def _flat(prefix: str, value):
    if isinstance(value, list):
        for key, inner in value:
            yield from _flat(f"{prefix}.{key}" if prefix else key, inner)
    elif value is not None:
        yield prefix, value


def _read_value(text: str):
    """A map as a list of pairs, None, or a plain value as text. Raises ValueError if the
    text is anything else."""
    tokens, end = [], 0
    while end < len(text):
        found = _TOKEN.match(text, end)
        if not found:
            raise ValueError("not a map or value")
        end = found.end()
        kind = found.lastindex
        tokens.append(("text" if kind < 3 else "plain" if kind == 3 else "sign", found[kind]))
    value, stop = _parse(tokens, 0)
    if stop != len(tokens):
        raise ValueError("text after the value")
    return value


def _parse(tokens: list[tuple[str, str]], at: int):
    kind, word = tokens[at] if at < len(tokens) else ("end", "")
    if kind == "plain":
        return (None if word == "None" else word), at + 1
    if kind == "text":
        word = re.sub(r"\\(.)", r"\1", word, flags=re.S)
        try:
            return _read_value(word), at + 1
        except ValueError:
            return word, at + 1
    if word != "{":
        raise ValueError("not a value")
    pairs, at = [], at + 1
    while tokens[at:at + 1] != [("sign", "}")]:
        if pairs:
            if tokens[at:at + 1] != [("sign", ",")]:
                raise ValueError("no comma between entries")
            at += 1
        if [t[0] for t in tokens[at:at + 1]] != ["text"] or tokens[at + 1:at + 2] != [("sign", ":")]:
            raise ValueError("no key")
        value, after = _parse(tokens, at + 2)
        pairs.append((re.sub(r"\\(.)", r"\1", tokens[at][1], flags=re.S), value))
        at = after
    return pairs, at + 1


def attribute_ratings(raw_business: DataFrame) -> DataFrame:
    """Per attribute and value, the businesses that have it and the mean of their greatest
    declared stars. Repeated attribute texts are unpacked once."""
    @F.pandas_udf("array<struct<attribute:string,value:string>>")
    def unpacked(texts: pd.Series) -> pd.Series:
        return texts.map(unpack_attributes)

    texts = raw_business.where(F.col("attributes").isNotNull())
    pairs = texts.select("attributes").distinct().select("attributes", F.explode(unpacked("attributes")).alias("_p"))
    held = (texts.select("business_id", "attributes").join(pairs, "attributes")
            .select("business_id", "_p.attribute", "_p.value").distinct())
    stars = raw_business.groupBy("business_id").agg(F.max(_as_number("stars")).alias("star"))
    return (held.join(stars, "business_id").groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("n_businesses"), F.avg("star").alias("mean_star")))
