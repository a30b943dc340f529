"""Record linkage: one place listed under several business ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelake.operators.geo import neighbours
from tastelake.operators.graph import link_components
from tastelake.sources.lake import materialize


def similar_names(a, b, one_in: int = 5):
    """Whether one text becomes the other, in lower case, by at most one edit of a character for
    every ``one_in`` characters of the longer one."""
    a, b = F.lower(a), F.lower(b)
    longer = F.greatest(F.char_length(a), F.char_length(b))
    # The difference in length is a lower bound, and much cheaper than the distance itself.
    close = F.abs(F.char_length(a) - F.char_length(b)) * one_in <= longer
    return F.when(close, F.levenshtein(a, b) * one_in <= longer).otherwise(F.lit(False))


def relisted_places(listings: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """(business_id, place_id, n_listings) of every listing that matches another one.

    ``listings`` has business_id, name, latitude and longitude, one row per id; rows with a null
    are left out. Two match when they lie within ``radius_m`` metres and have similar names. A
    chain of matches makes one place, named by the least id in it."""
    points = listings.select(F.col("business_id").alias("b_id"), "latitude", "longitude", "name").dropna()
    pairs = neighbours(points, radius_m).where(F.col("a.b_id") < F.col("b.b_id"))
    links = pairs.where(similar_names(F.col("a.name"), F.col("b.name"))).select(F.col("a.b_id").alias("u"), F.col("b.b_id").alias("v"))
    places = materialize(link_components(links), "places")
    sizes = places.groupBy("component").agg(F.count(F.lit(1)).alias("n_listings"))
    return places.join(sizes, "component").select(F.col("u").alias("business_id"), F.col("component").alias("place_id"), "n_listings")
