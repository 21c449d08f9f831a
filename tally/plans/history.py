"""The history of every user's rating of a movie, as versions with a first and a last moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.ratings import epoch_ts
from tally.operators.beside import with_beside
from tally.plans.ratings import valid_ratings
from tally.session import staged
from tally.sources.files import read_table

PAIR = ["user_id", "movie_id"]
PERIOD_SECONDS = 30 * 86_400


def rating_versions(ratings: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """``(user_id, movie_id, rating, valid_from, valid_to)``: one row per version of a valid rating.

    A version begins where the rating differs from the one before it, and ends where the next begins; the current version has
    no ``valid_to``.  Of ratings at the same second the highest counts.  The order of the rows doesn't matter, so a late
    row splits or shifts versions when the history is built again.
    """
    moments = valid_ratings(ratings).groupBy(*PAIR, "rated_epoch").agg(F.max("rating").alias("rating"))
    moments = staged(moments, "rating-moments")
    changes = with_beside(moments, PAIR, "rated_epoch", "rating", "before", period_seconds)
    changes = staged(changes.filter("before IS NULL OR before <> rating").drop("before"), "rating-changes")
    versions = with_beside(changes, PAIR, "rated_epoch", "rated_epoch", "until", period_seconds, after=True)
    return versions.select(*PAIR, "rating", epoch_ts().alias("valid_from"), epoch_ts("until").alias("valid_to"))


def ratings_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """``(user_id, movie_id, rating)`` as they stood at a moment."""
    begun = F.col("valid_from") <= F.lit(moment)
    return versions.filter(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(*PAIR, "rating")


def ratings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every rating in the export."""
    return rating_versions(read_table(spark, data_dir, "movie_ratings"))


RATINGS_HISTORY_SQL = """
WITH moments AS (
  SELECT user_id, movie_id, rated_epoch, max(rating) AS rating FROM movie_ratings
  WHERE rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2) AND rated_epoch BETWEEN 0 AND 9999999999
  GROUP BY user_id, movie_id, rated_epoch
), compared AS (
  SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch) AS before FROM moments
)
SELECT user_id, movie_id, rating, make_timestamp(rated_epoch * 1000000) AS valid_from,
  make_timestamp(lead(rated_epoch) OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch) * 1000000) AS valid_to
FROM compared WHERE before IS NULL OR before <> rating
"""
