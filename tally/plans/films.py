"""Films: catalog entries that name the same film under several ids, and segments of raters by the genres of films."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import normalized_words
from tally.operators.dedupe import latest_per_key
from tally.plans.ratings import clean_catalog, latest_ratings, movie_genres, valid_ratings
from tally.session import staged, work_path
from tally.sources.files import read_table

NO_GENRES = "(no genres listed)"


def film_ids(movies: DataFrame) -> DataFrame:
    """``(movie_id, film_id)``: the smallest id among the entries with the same year and the same words in the title.

    Case, punctuation and Unicode form don't matter, and a closing ", The" stands at the front.  Entries without a year or
    without a word are films of their own.
    """
    article = r"(?i),\x20the$"
    title = F.when(F.col("title").rlike(article), F.concat(F.lit("The "), F.regexp_replace("title", article, ""))).otherwise(F.col("title"))
    named = clean_catalog(movies).select("movie_id", "year", normalized_words(title).alias("words"))
    named = staged(named.withColumn("words", F.when(F.col("year").isNotNull() & (F.size("words") > 0), F.concat_ws(" ", "words"))), "titles")
    films = named.filter("words IS NOT NULL").groupBy("year", "words").agg(F.min("movie_id").alias("film_id"))
    return named.join(films, ["year", "words"], "left").select("movie_id", F.coalesce("film_id", "movie_id").alias("film_id"))


def movie_catalog_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(movie_id, merged_ids, n_raters, mean_rating)`` per film; each user counts once, with their current rating of the film.

    Writes ``films``, the film of every catalog id, and ``ratings``, the current ratings under the films' ids, to ``out_dir``.
    """
    out = (out_dir or work_path(spark, "films")).rstrip("/")
    film_ids(read_table(spark, data_dir, "movies")).write.parquet(f"{out}/films")
    films = spark.read.parquet(f"{out}/films")
    moved = valid_ratings(read_table(spark, data_dir, "movie_ratings")).join(films, "movie_id").drop("movie_id")
    current = latest_per_key(moved, ["user_id", "film_id"], ["rated_epoch", "rating"], ["rating", "rated_epoch"])
    current.withColumnRenamed("film_id", "movie_id").write.parquet(f"{out}/ratings")
    rated = spark.read.parquet(f"{out}/ratings").groupBy("movie_id").agg(F.count("*").alias("n_raters"), F.avg("rating").alias("mean_rating"))
    merged = films.groupBy(F.col("film_id").alias("movie_id")).agg(F.array_sort(F.collect_list("movie_id")).alias("merged_ids"))
    return merged.join(rated, "movie_id", "left").select("movie_id", "merged_ids", F.coalesce("n_raters", F.lit(0)).alias("n_raters"), "mean_rating")


def genre_profiles(current: DataFrame, genres: DataFrame) -> DataFrame:
    """``(user_id, profile)``: the share of every genre in the movies a user rated, as a vector; a movie counts once per genre."""
    names = [row.genre for row in genres.select("genre").distinct().orderBy("genre").collect()]
    rated = current.join(genres, "movie_id")
    counts = rated.groupBy("user_id").agg(F.count("*").alias("all"), *[F.count_if(F.col("genre") == name).alias(f"g{k}") for k, name in enumerate(names)])
    shares = counts.select("user_id", *[(F.col(f"g{k}") / F.col("all")).alias(f"g{k}") for k in range(len(names))])
    return VectorAssembler(inputCols=shares.columns[1:], outputCol="profile").transform(shares).select("user_id", "profile")


def segments(profiles: DataFrame, k: int = 8, seeds: int = 10) -> DataFrame:
    """``(user_id, segment)``: users dealt to ``k`` segments around mean profiles (k-means), none of them empty.

    A start that leaves a segment empty is repeated with another seed; with fewer than ``k`` different profiles,
    the start that fills the most segments is taken.
    """
    profiles = staged(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.select("user_id", F.lit(0).alias("segment"))
    best, filled = None, 0
    for seed in range(seeds):
        model = KMeans(k=k, featuresCol="profile", predictionCol="segment", seed=seed, maxIter=200, tol=1e-9).fit(profiles)
        found = sum(size > 0 for size in model.summary.clusterSizes)
        if found > filled:
            best, filled = model, found
        if filled == k:
            break
    return best.transform(profiles).select("user_id", "segment")


def rater_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight segments of signed-in raters by the genres of the movies they rated."""
    genres = movie_genres(read_table(spark, data_dir, "movies")).filter(F.col("genre") != NO_GENRES)
    current = latest_ratings(read_table(spark, data_dir, "movie_ratings")).filter("user_id <> 0").select("user_id", "movie_id")
    return segments(genre_profiles(current, genres))
