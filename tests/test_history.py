import datetime as dt
import random

from tally.plans.history import rating_versions, ratings_as_of, ratings_history
from tally.plans.ratings import latest_ratings

RATINGS = "user_id long, movie_id long, rating double, rated_epoch long"


def moment(seconds):
    return None if seconds is None else dt.datetime.fromtimestamp(seconds)


def expected(rows):
    pairs = {}
    for user, movie, rating, time in rows:
        times = pairs.setdefault((user, movie), {})
        times[time] = max(rating, times.get(time, 0))
    versions = []
    for pair, times in pairs.items():
        begins = []
        for time, rating in sorted(times.items()):
            if not begins or begins[-1][1] != rating:
                begins.append((time, rating))
        for (time, rating), (until, _) in zip(begins, [*begins[1:], (None, None)]):
            versions.append((*pair, rating, moment(time), moment(until)))
    return sorted(versions, key=lambda v: v[:4])


def found(versions):
    return sorted((tuple(r) for r in versions.collect()), key=lambda v: v[:4])


def test_versions_in_any_order_and_across_periods(spark):
    draw = random.Random(5)
    # One pair holds half of all rows.
    rows = [(draw.choice([0, 0, 1, 2]), draw.choice([7, 7, 8]), draw.choice([1.0, 1.5, 5.0]), draw.randrange(3000)) for _ in range(600)]
    df = spark.createDataFrame(rows, RATINGS)
    assert found(rating_versions(df, period_seconds=100)) == expected(rows)
    assert found(rating_versions(df.unionByName(df).orderBy("rating"), period_seconds=7000)) == expected(rows)


def test_a_late_row_splits_a_version_and_returning_begins_one(spark):
    rows = [(1, 1, 4.0, 100), (1, 1, 4.0, 300), (1, 1, 2.0, 200), (1, 1, None, 250), (1, 1, 3.0, -5)]
    versions = rating_versions(spark.createDataFrame(rows, RATINGS))
    assert found(versions) == [(1, 1, r, moment(a), moment(b)) for r, a, b in [(2.0, 200, 300), (4.0, 100, 200), (4.0, 300, None)]]
    assert [tuple(r) for r in ratings_as_of(versions, moment(299)).collect()] == [(1, 1, 2.0)]
    assert ratings_as_of(versions, moment(99)).collect() == []


def test_the_open_version_is_the_current_rating(spark, small_dir):
    current = latest_ratings(spark.read.parquet(f"{small_dir}/movie_ratings.parquet")).select("user_id", "movie_id", "rating")
    versions = ratings_history(spark, small_dir).filter("valid_to IS NULL").select("user_id", "movie_id", "rating")
    assert sorted(map(tuple, versions.collect())) == sorted(map(tuple, current.collect()))
