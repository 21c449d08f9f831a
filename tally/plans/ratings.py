"""Ratings jobs over the ``movie_ratings`` export and the ``movies`` catalog.

The export is dirty: null, NaN and off-step ratings, millisecond epochs,
exact repeats, late re-ratings and a guest user (id 0) holding about a
tenth of all rows.  Jobs that say "valid" use
:func:`tally.functions.ratings.is_valid`; the histogram and the reject
report look at every row.  Per-key results are grouped aggregates, which
Spark pre-aggregates in every task, so the guest user never lands whole in
one task.  Joins with the catalog are left to Spark's size-checked join
selection: the catalog is broadcast while its statistics stay under the
broadcast threshold and sort-merge joined beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.ratings import epoch_day, epoch_ts, is_valid, reject_reason
from tally.operators import journal
from tally.operators.counting import top_k, value_histogram
from tally.operators.dedupe import latest_per_key
from tally.operators.journal import merge_units
from tally.operators.sessions import gap_sessions
from tally.operators.sketches import approx_distinct, approx_median
from tally.session import work_path
from tally.sources.files import read_csv_inferred, read_table

RATINGS = "movie_ratings"
MOVIES = "movies"
CURRENT_SCHEMA = "user_id long, movie_id long, rating double, rated_epoch long"
PAIR = ["user_id", "movie_id"]
LATEST = ["rated_epoch", "rating"]
SESSION_GAP_SECONDS = 1800


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MOVIES)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a half-step rating from 0.5 to 5.0 and a plausible epoch in seconds."""
    return ratings.filter(is_valid())


def catalog_ids(movies: DataFrame) -> DataFrame:
    """Catalog keys; ``movie_id`` is unique in the catalog, so no dedupe is needed."""
    return movies.select("movie_id")


# ---------------------------------------------------------------- transformations


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``(rating, count)`` over every row, nulls first and NaN last."""
    return value_histogram(ratings.select("rating"), "rating")


def with_reasons(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``reason``: the first failed check, null for a clean row."""
    known = catalog_ids(movies).withColumn("_known", F.lit(True))
    joined = ratings.join(known, "movie_id", "left")
    return joined.select("user_id", "movie_id", "rating", "rated_epoch", reject_reason(F.col("_known")).alias("reason"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating per (user, movie): latest valid time wins, then the higher rating."""
    return latest_per_key(
        valid_ratings(ratings), ["user_id", "movie_id"], ["rated_epoch", "rating"], ["rating", "rated_epoch"]
    )


def movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(movie_id, title, n_ratings, mean_rating, n_raters)`` per catalog movie with valid ratings."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_raters"),
    )
    titles = movies.select("movie_id", "title")
    return per_movie.join(titles, "movie_id").select("movie_id", "title", "n_ratings", "mean_rating", "n_raters")


# ---------------------------------------------------------------- table jobs


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct rating value over the whole export, ascending, nothing dropped."""
    return rating_counts(_ratings(spark, data_dir))


def rating_histogram_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same histogram over a headered CSV export with inferred column types."""
    return rating_counts(read_csv_inferred(spark, path))


def ratings_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the export into a clean table and a quarantine of rejected rows with their reason.

    Both tables are written in one pass, as ``table=clean`` and
    ``table=quarantine`` partitions of ``out_dir``; the quarantine is returned.
    """
    out = out_dir or work_path(spark, "ratings_quarantine")
    tagged = with_reasons(_ratings(spark, data_dir), _movies(spark, data_dir))
    tagged = tagged.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    tagged.write.mode("errorifexists").partitionBy("table").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out).filter(F.col("table") == "quarantine").select(
        "user_id", "movie_id", "rating", "rated_epoch", "reason"
    )


def ratings_latest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid rating of every (user, movie): latest time, then higher rating."""
    return latest_ratings(_ratings(spark, data_dir)).select(*[c.split()[0] for c in CURRENT_SCHEMA.split(",")])


def merge_daily(spark: SparkSession, ratings: DataFrame, target: str) -> DataFrame:
    """Merge valid ratings into ``target`` one UTC day of ``rated_epoch`` after another, oldest first; return the current ratings.

    Days already merged are skipped, so a stopped run resumes at the next day and re-running a day changes nothing.
    """
    rows = valid_ratings(ratings).select("user_id", "movie_id", "rating", "rated_epoch", epoch_day().alias("day"))
    merge_units(spark, target, rows, "day", PAIR, LATEST)
    return journal.read_current(spark, target, CURRENT_SCHEMA, PAIR, LATEST)


def ratings_upsert_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current ratings kept by merging the export day by day."""
    return merge_daily(spark, _ratings(spark, data_dir), target or work_path(spark, "ratings_current"))


def rating_histogram_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (movie, rating value) over every row of the export."""
    return _ratings(spark, data_dir).groupBy("movie_id", "rating").count()


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog movie: valid ratings, mean rating and distinct raters, with the title."""
    return movie_summary(_ratings(spark, data_dir), _movies(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The k best mean-rated catalog movies among those with ``min_ratings`` valid ratings."""
    summary = movie_rating_summary(spark, data_dir).filter(F.col("n_ratings") >= min_ratings)
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    return top_k(summary.select("movie_id", "title", "n_ratings", "mean_rating"), order, k)


def rating_histogram_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of catalog movies counted once per distinct genre of the movie."""
    genres = movie_genres(_movies(spark, data_dir))
    per_movie = valid_ratings(_ratings(spark, data_dir)).groupBy("movie_id", "rating").count()
    return per_movie.join(genres, "movie_id").groupBy("genre", "rating").agg(F.sum("count").cast("bigint").alias("count"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)`` once per distinct genre of each catalog movie, split on '|' as written."""
    pieces = F.array_distinct(F.array_remove(F.split("genres", r"\|", -1), ""))
    return movies.select("movie_id", F.explode(pieces).alias("genre"))


def genre_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of catalog movies per genre and UTC year of rating: count and mean.

    Ratings are first reduced per (movie, year) so the join with the genre
    list carries one row per movie and year, not one per rating.
    """
    valid = valid_ratings(_ratings(spark, data_dir))
    per_movie = valid.groupBy("movie_id", F.year(epoch_day()).alias("year")).agg(
        F.count("*").alias("_n"), F.sum("rating").alias("_s")
    )
    joined = per_movie.join(movie_genres(_movies(spark, data_dir)), "movie_id")
    return joined.groupBy("genre", "year").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"), (F.sum("_s") / F.sum("_n")).alias("mean_rating")
    )


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings and mean rating per catalog movie and UTC month, beside the month before.

    ``prev_ratings`` is 0 and ``prev_mean`` null when the movie had no valid
    rating the month before; ``change`` is ``n_ratings - prev_ratings``.
    """
    valid = valid_ratings(_ratings(spark, data_dir)).join(catalog_ids(_movies(spark, data_dir)), "movie_id")
    month = F.trunc(epoch_day(), "month")
    monthly = valid.groupBy("movie_id", month.alias("month")).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    prev = monthly.select(
        "movie_id",
        F.add_months("month", 1).alias("month"),
        F.col("n_ratings").alias("prev_ratings"),
        F.col("mean_rating").alias("prev_mean"),
    )
    joined = monthly.join(prev, ["movie_id", "month"], "left")
    return joined.select(
        "movie_id",
        "month",
        "n_ratings",
        "mean_rating",
        F.coalesce("prev_ratings", F.lit(0).cast("bigint")).alias("prev_ratings"),
        "prev_mean",
        (F.col("n_ratings") - F.coalesce("prev_ratings", F.lit(0))).alias("change"),
    )


def ratings_unknown_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog, with rows and distinct users naming them."""
    ratings = _ratings(spark, data_dir)
    unknown = ratings.join(catalog_ids(_movies(spark, data_dir)), "movie_id", "left_anti")
    return unknown.groupBy("movie_id").agg(F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: valid ratings, distinct movies, mean rating and first and last rating time."""
    valid = valid_ratings(_ratings(spark, data_dir))
    return valid.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        epoch_ts(F.min("rated_epoch")).alias("first_rated"),
        epoch_ts(F.max("rated_epoch")).alias("last_rated"),
    )


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: valid ratings, distinct raters and mean rating."""
    valid = valid_ratings(_ratings(spark, data_dir))
    return valid.groupBy(epoch_day().alias("day")).agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )


def user_rating_sessions(spark: SparkSession, data_dir: str, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each rater's valid ratings, split at gaps of more than ``gap`` seconds."""
    sessions = gap_sessions(valid_ratings(_ratings(spark, data_dir)), "user_id", "rated_epoch", gap)
    return sessions.select(
        "user_id",
        epoch_ts("session_start").alias("session_start"),
        epoch_ts("session_end").alias("session_end"),
        F.col("n").alias("n_ratings"),
    )


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters of every rated movie (HyperLogLog, about 1% error)."""
    return _ratings(spark, data_dir).groupBy("movie_id").agg(approx_distinct(F.col("user_id"), 14).alias("approx_raters"))


def approx_median_rating_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximate median valid rating per movie (rank error 1e-4) and the exact count."""
    valid = valid_ratings(_ratings(spark, data_dir))
    return valid.groupBy("movie_id").agg(approx_median(F.col("rating")).alias("approx_median"), F.count("*").alias("n"))


def movie_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with the trailing ``(YYYY)`` or ``(YYYY-YYYY)`` split out as ``year``; genres as an array."""
    return clean_catalog(_movies(spark, data_dir))


def clean_catalog(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, year, genres)`` of a catalog, one row per row."""
    t = F.trim(F.col("title"))
    pattern = r"^(.*?)\(([0-9]{4})(?:-[0-9]{4})?\)$"
    has_year = t.rlike(pattern)
    title = F.when(has_year, F.trim(F.regexp_extract(t, pattern, 1))).otherwise(t)
    year = F.when(has_year, F.regexp_extract(t, pattern, 2).cast("int"))
    pieces = F.array_remove(F.split("genres", r"\|", -1), "")
    genres = F.when(F.col("genres") == "(no genres listed)", F.array().cast("array<string>")).otherwise(pieces)
    return movies.select("movie_id", title.alias("title"), year.alias("year"), genres.alias("genres"))


# ---------------------------------------------------------------- DuckDB statements of the results

VALID_SQL = (
    "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2 "
    "AND rated_epoch IS NOT NULL AND rated_epoch BETWEEN 0 AND 9999999999"
)

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS count FROM movie_ratings GROUP BY rating"

RATINGS_QUARANTINE_SQL = """
SELECT user_id, movie_id, rating, rated_epoch,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN isnan(rating) OR rating < 0.5 OR rating > 5.0 OR floor(rating * 2) <> rating * 2 THEN 'bad_rating'
            WHEN rated_epoch IS NULL OR rated_epoch < 0 OR rated_epoch > 9999999999 THEN 'bad_time'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
FROM movie_ratings
WHERE rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5.0 OR floor(rating * 2) <> rating * 2
   OR rated_epoch IS NULL OR rated_epoch < 0 OR rated_epoch > 9999999999
   OR movie_id NOT IN (SELECT movie_id FROM movies)
"""

RATINGS_LATEST_PER_PAIR_SQL = f"""
SELECT user_id, movie_id, arg_max(rating, rated_epoch * 10 + rating * 2) AS rating, max(rated_epoch) AS rated_epoch
FROM movie_ratings WHERE {VALID_SQL}
GROUP BY user_id, movie_id
"""

RATING_HISTOGRAM_BY_MOVIE_SQL = "SELECT movie_id, rating, count(*) AS count FROM movie_ratings GROUP BY 1, 2"

MOVIE_RATING_SUMMARY_SQL = f"""
SELECT r.movie_id, m.title, count(*) AS n_ratings, avg(r.rating) AS mean_rating, count(DISTINCT r.user_id) AS n_raters
FROM movie_ratings r JOIN movies m USING (movie_id)
WHERE {VALID_SQL}
GROUP BY r.movie_id, m.title
"""

RATING_HISTOGRAM_BY_GENRE_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, rating, count(*) AS count
FROM movie_ratings r JOIN g USING (movie_id)
WHERE {VALID_SQL} AND genre <> ''
GROUP BY genre, rating
"""

RATINGS_UNKNOWN_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       make_timestamp(min(rated_epoch) * 1000000) AS first_rated, make_timestamp(max(rated_epoch) * 1000000) AS last_rated
FROM movie_ratings WHERE {VALID_SQL}
GROUP BY user_id
"""

DAILY_RATING_COUNTS_SQL = f"""
SELECT CAST(make_timestamp(rated_epoch * 1000000) AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM movie_ratings WHERE {VALID_SQL}
GROUP BY 1
"""

DAILY_RATING_TOTALS_SQL = f"""
SELECT CAST(make_timestamp(rated_epoch * 1000000) AS DATE) AS day, count(*) AS n_ratings
FROM movie_ratings WHERE {VALID_SQL}
GROUP BY 1
"""

USER_RATING_SESSIONS_SQL = f"""
WITH v AS (SELECT user_id, rated_epoch FROM movie_ratings WHERE {VALID_SQL}),
s AS (SELECT user_id, rated_epoch,
             CASE WHEN rated_epoch - lag(rated_epoch) OVER (PARTITION BY user_id ORDER BY rated_epoch) <= 1800
                  THEN 0 ELSE 1 END AS opens
      FROM v),
g AS (SELECT user_id, rated_epoch, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_epoch
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM s)
SELECT user_id, make_timestamp(min(rated_epoch) * 1000000) AS session_start,
       make_timestamp(max(rated_epoch) * 1000000) AS session_end, count(*) AS n_ratings
FROM g GROUP BY user_id, sid
"""

GENRE_RATING_TRENDS_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, CAST(year(make_timestamp(rated_epoch * 1000000)) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(rating) AS mean_rating
FROM movie_ratings r JOIN g USING (movie_id)
WHERE {VALID_SQL} AND genre <> ''
GROUP BY 1, 2
"""

MOVIE_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT movie_id, CAST(date_trunc('month', make_timestamp(rated_epoch * 1000000)) AS DATE) AS month,
         count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM movie_ratings WHERE {VALID_SQL} AND movie_id IN (SELECT movie_id FROM movies)
  GROUP BY 1, 2)
SELECT a.movie_id, a.month, a.n_ratings, a.mean_rating, coalesce(b.n_ratings, 0) AS prev_ratings,
       b.mean_rating AS prev_mean, a.n_ratings - coalesce(b.n_ratings, 0) AS change
FROM m a LEFT JOIN m b ON a.movie_id = b.movie_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

MOVIE_CATALOG_CLEAN_SQL = """
WITH t AS (SELECT movie_id, trim(title, ' ') AS t, genres FROM movies)
SELECT movie_id,
       CASE WHEN regexp_matches(t, '^(.*?)\\(([0-9]{4})(?:-[0-9]{4})?\\)$')
            THEN trim(regexp_extract(t, '^(.*?)\\(([0-9]{4})(?:-[0-9]{4})?\\)$', 1), ' ') ELSE t END AS title,
       CASE WHEN regexp_matches(t, '^(.*?)\\(([0-9]{4})(?:-[0-9]{4})?\\)$')
            THEN CAST(regexp_extract(t, '^(.*?)\\(([0-9]{4})(?:-[0-9]{4})?\\)$', 2) AS INTEGER) END AS year,
       CASE WHEN genres = '(no genres listed)' THEN []
            ELSE list_filter(string_split(genres, '|'), lambda g: g <> '') END AS genres
FROM t
"""
