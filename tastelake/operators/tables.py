"""Builders of the six lake tables and the unpacking operators over them.

Each builder is a single projection or filter over its raw input (plus one join
for the review fact table), so Catalyst collapses it into one scan-project stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelake.functions import (
    category_slots, iso_weekday, leading_date, normalize_categories, parse_timestamp,
    split_list, strip_ws, trimmed_pieces, weekday_abbrev,
)
from tastelake.schemas import (
    REVIEW_COLUMNS, TIP_COLUMNS, UNUSED_COMPLIMENTS, USER_LAKE_COLUMNS,
)


def build_business(raw: DataFrame, slots: int = 3) -> DataFrame:
    """Business lake table: drop ``attributes``, rewrite JSON-array categories as a
    comma-and-space list, add ``category_1..category_<slots>`` (the first pieces split
    at every comma, untrimmed), rename ``business_id`` to ``b_id`` and ``stars`` to
    ``star``. Values are copied as text, unchanged; repeated rows stay repeated."""
    cats = normalize_categories(F.col("categories"))
    slot_cols = [c.alias(f"category_{i + 1}") for i, c in enumerate(category_slots(cats, slots))]
    return raw.select(
        F.col("business_id").alias("b_id"), "name", "address", "city", "state", "postal_code",
        "latitude", "longitude", F.col("stars").alias("star"), "review_count", "is_open",
        cats.alias("categories"), "hours", *slot_cols,
    )


def restaurants_match(business: DataFrame, category: str = "Restaurants",
                      match: str = "slots") -> Column:
    """Predicate selecting businesses of ``category``.

    ``match="slots"`` compares the three untrimmed slots exactly (so ``"Pizza,
    Restaurants"`` misses because its slot is ``" Restaurants"``); ``match="any"``
    looks for the category anywhere in the trimmed list. Both are case-sensitive.
    """
    if match == "slots":
        slots = [c for c in business.columns if c.startswith("category_")]
        return F.lit(category).isin(*[F.col(c) for c in slots])
    if match == "any":
        return F.coalesce(F.array_contains(trimmed_pieces(F.col("categories")), category), F.lit(False))
    raise ValueError(f"unknown match mode {match!r}")


def build_restaurants(business: DataFrame, category: str = "Restaurants",
                      match: str = "slots") -> DataFrame:
    """The business lake rows of one category (see :func:`restaurants_match`)."""
    return business.where(restaurants_match(business, category, match))


def build_review(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Review fact table: every review joined to each business lake row with its id,
    carrying the business ``name``. Reviews of unknown or null businesses drop out;
    a business delivered twice doubles its reviews.

    Only ``b_id`` and ``name`` of the business side are read. Spark broadcasts that
    side when its measured size is under the broadcast threshold and otherwise
    runs a sort-merge join, splitting a hot business's partition at run time.
    """
    names = business.select(F.col("b_id"), F.col("name").alias("_business_name"))
    joined = reviews.join(names, reviews["business_id"] == names["b_id"], "inner")
    return joined.select(*[reviews[c] for c in REVIEW_COLUMNS], F.col("_business_name").alias("name"))


def build_user(raw: DataFrame) -> DataFrame:
    """User lake table: reviewer records without seven unused compliment counters."""
    return raw.drop(*UNUSED_COMPLIMENTS).select(*USER_LAKE_COLUMNS)


def build_tip(raw: DataFrame) -> DataFrame:
    """Tip lake table: every raw tip plus a unique surrogate ``tip_id``. The ids are
    unique and non-null but depend on partitioning; see
    :func:`tastelake.operators.ids.stable_tip_ids` for content-derived ids."""
    return raw.select(*TIP_COLUMNS, F.monotonically_increasing_id().alias("tip_id"))


def build_checkin(raw: DataFrame) -> DataFrame:
    """Check-in lake table: per raw record, the date of its first listed timestamp,
    that date's ISO weekday ('1'..'7') and name ('Mon'..'Sun'), and the number of
    listed timestamps (an empty text counts 1, null gives null)."""
    first = leading_date(F.col("date"))
    count = F.when(F.col("date").isNotNull(), F.size(split_list(F.col("date")))).cast("int")
    return raw.select(
        "business_id", "date", first.alias("date_only"),
        iso_weekday(first).cast("string").alias("day_number"),
        weekday_abbrev(first).alias("day"), count.alias("checkin_count"),
    )


def explode_categories(business: DataFrame) -> DataFrame:
    """One row per distinct (b_id, category): categories split at commas, trimmed,
    empty pieces dropped. Case is kept."""
    return (business
            .select("b_id", F.explode(trimmed_pieces(F.col("categories"))).alias("category"))
            .distinct())


def explode_checkins(checkins: DataFrame) -> DataFrame:
    """One row per valid check-in timestamp of each raw record; junk pieces, invalid
    dates and null lists give no rows, repeats stay repeated."""
    pieces = F.transform(split_list(F.col("date")), lambda x: strip_ws(x))
    return (checkins.select("business_id", F.explode(pieces).alias("_piece"))
            .select("business_id", parse_timestamp(F.col("_piece")).alias("checkin_ts"))
            .where(F.col("checkin_ts").isNotNull()))
