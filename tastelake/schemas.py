"""Declared schemas of the raw inputs and of the lake tables.

Raw inputs arrive either as headed CSV (every column text) or as JSON lines (typed).
Readers always apply these schemas, so no job pays for a schema-inference pass.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw business records in their CSV form: fourteen text columns.
BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars", "review_count", "is_open", "attributes", "categories", "hours",
]
BUSINESS_RAW = _struct([(c, S) for c in BUSINESS_COLUMNS])

REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date",
]
REVIEW_RAW = _struct([
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("useful", L),
    ("funny", L), ("cool", L), ("text", S), ("date", S),
])

# Reviewer records; the eleven compliment counters follow the fixed fields.
COMPLIMENT_COLUMNS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_note", "compliment_plain", "compliment_cool",
    "compliment_funny", "compliment_writer", "compliment_photos",
]
USER_RAW = _struct(
    [("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("friends", S),
     ("useful", L), ("funny", L), ("cool", L), ("elite", S), ("fans", L),
     ("average_stars", D)]
    + [(c, L) for c in COMPLIMENT_COLUMNS]
)
# Compliment counters the user lake table leaves out.
UNUSED_COMPLIMENTS = [
    "compliment_list", "compliment_more", "compliment_note", "compliment_photos",
    "compliment_plain", "compliment_profile", "compliment_writer",
]
USER_LAKE_COLUMNS = [
    "user_id", "name", "review_count", "member_since", "friends", "useful", "funny", "cool",
    "elite", "fans", "average_stars", "compliment_cool", "compliment_cute",
    "compliment_funny", "compliment_hot",
]

TIP_COLUMNS = ["business_id", "user_id", "text", "date"]
TIP_RAW = _struct([(c, S) for c in TIP_COLUMNS])

CHECKIN_COLUMNS = ["business_id", "date"]
CHECKIN_RAW = _struct([(c, S) for c in CHECKIN_COLUMNS])

LANDED_FILES = T.StructType([
    T.StructField("object_key", S, True),
    T.StructField("size_bytes", L, True),
    T.StructField("line_count", L, True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
])

# Rating records with the time each was delivered.
REVIEW_DELIVERIES = _struct([
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D), ("date", S), ("delivered_at", T.TimestampNTZType()),
])

SENTIMENT_WORDS = _struct([("word", S), ("weight", D)])

RAW_SCHEMAS = {
    "businesses": BUSINESS_RAW,
    "reviews": REVIEW_RAW,
    "reviewers": USER_RAW,
    "tips": TIP_RAW,
    "checkins": CHECKIN_RAW,
    "landed_files": LANDED_FILES,
    "review_deliveries": REVIEW_DELIVERIES,
    "sentiment_words": SENTIMENT_WORDS,
}

# Business lake table: sixteen text columns.
BUSINESS_LAKE_COLUMNS = [
    "b_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude",
    "star", "review_count", "is_open", "categories", "hours", "category_1", "category_2",
    "category_3",
]
REVIEW_LAKE_COLUMNS = REVIEW_COLUMNS + ["name"]
TIP_LAKE_COLUMNS = TIP_COLUMNS + ["tip_id"]
CHECKIN_LAKE_COLUMNS = ["business_id", "date", "date_only", "day_number", "day", "checkin_count"]

# The six lake tables, in build order.
LAKE_TABLES = ["business", "business_rest", "review", "user", "tip", "checkin"]
