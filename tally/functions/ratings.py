"""Column expressions for the ratings export: validity, reject reasons and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Star ratings run from 0.5 to 5.0 in half steps; epochs are seconds, so anything above
# ten digits is a millisecond value or garbage.
MIN_RATING = 0.5
MAX_RATING = 5.0
MAX_EPOCH_SECONDS = 9_999_999_999


def good_rating(rating: Column | str = "rating") -> Column:
    """A rating that is a number, not NaN, from 0.5 to 5.0 in half steps."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (
        r.isNotNull()
        & ~F.isnan(r)
        & r.between(MIN_RATING, MAX_RATING)
        & (F.floor(r * 2) == r * 2)
    )


def good_time(epoch: Column | str = "rated_epoch") -> Column:
    """An epoch from 0 to 9,999,999,999 seconds."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return e.isNotNull() & e.between(0, MAX_EPOCH_SECONDS)


def is_valid(rating: Column | str = "rating", epoch: Column | str = "rated_epoch") -> Column:
    """A usable rating row: a half-step rating in range and a plausible epoch in seconds.

    Never null (each test starts with a null check), and written as plain
    conjuncts so the range tests reach the Parquet scan as pushed filters.
    """
    return good_rating(rating) & good_time(epoch)


def reject_reason(known_movie: Column) -> Column:
    """First failing check of a rating row, or null for a clean row."""
    r = F.col("rating")
    return (
        F.when(r.isNull(), F.lit("null_rating"))
        .when(~good_rating(r), F.lit("bad_rating"))
        .when(~F.coalesce(good_time("rated_epoch"), F.lit(False)), F.lit("bad_time"))
        .when(~F.coalesce(known_movie, F.lit(False)), F.lit("unknown_movie"))
    )


def epoch_ts(epoch: Column | str = "rated_epoch") -> Column:
    """Epoch seconds as a timestamp."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.timestamp_seconds(e)


def epoch_day(epoch: Column | str = "rated_epoch") -> Column:
    """UTC calendar day of an epoch in seconds, whatever the session time zone."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return F.date_from_unix_date(F.floor(e / 86400).cast("int"))
