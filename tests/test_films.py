import os
import unicodedata

import numpy as np
import pytest
import regex

from tally.plans.films import genre_profiles, movie_catalog_merge, rater_taste_segments, segments
from tally.plans.ratings import latest_ratings, movie_catalog_clean, movie_genres

MOVIES = "movie_id long, title string, genres string"
RATINGS = "user_id long, movie_id long, rating double, rated_epoch long"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def valid(r):
    return r.rating in [n / 2 for n in range(1, 11)] and r.rated_epoch is not None and 0 <= r.rated_epoch <= 9_999_999_999


def merged(catalog, ratings):
    """Films, their ids, raters and mean ratings, from cleaned catalog rows."""
    films = {}
    for row in catalog:
        title = row.title or ""
        title = "The " + title[:-5] if title.lower().endswith(", the") else title
        words = tuple(w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", title)))
        films.setdefault((row.year, words) if row.year and words else row.movie_id, []).append(row.movie_id)
    film_of = {i: min(ids) for ids in films.values() for i in ids}
    current = {}
    for r in ratings:
        if valid(r) and r.movie_id in film_of:
            key = film_of[r.movie_id], r.user_id
            current[key] = max(current.get(key, (-1, 0)), (r.rated_epoch, r.rating))
    rows = {}
    for ids in films.values():
        stars = [rating for (film, _), (_, rating) in current.items() if film == min(ids)]
        rows[min(ids)] = (sorted(ids), len(stars), pytest.approx(sum(stars) / len(stars)) if stars else None)
    return rows


def test_catalog_merge_equals_plain_python(spark, folder):
    found = {r.movie_id: tuple(r)[1:] for r in movie_catalog_merge(spark, folder).collect()}
    catalog = movie_catalog_clean(spark, folder).collect()
    assert found == merged(catalog, spark.read.parquet(f"{folder}/movie_ratings.parquet").collect())


def test_the_same_film_under_several_names(spark, scratch):
    # Made-up titles.
    titles = ["The Foo  Bar (1999)", "FOO BAR, the (1999)", "Foo Bar, The (2001)", '"The" Foo-Bar (1999-2001)', "Foo", "Foo", "... (1999)", "!! (1999)"]
    spark.createDataFrame([(9 - k, t, "") for k, t in enumerate(titles)], MOVIES).write.parquet(f"{scratch}/movies.parquet")
    rows = [(1, 9, 1.0, 10), (1, 8, 5.0, 20), (2, 6, 3.0, 5), (2, 6, 4.5, 5), (0, 9, 2.5, 7), (1, 77, 1.0, 1)]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{scratch}/movie_ratings.parquet")
    out = f"{scratch}/out"
    found = {r.movie_id: tuple(r)[1:] for r in movie_catalog_merge(spark, scratch, out).collect()}
    assert found == {6: ([6, 8, 9], 3, 4.0), **{i: ([i], 0, None) for i in (2, 3, 4, 5, 7)}}
    assert {r.movie_id: r.film_id for r in spark.read.parquet(f"{out}/films").collect()} == {9: 6, 8: 6, 6: 6, **{i: i for i in (2, 3, 4, 5, 7)}}
    assert {r.movie_id for r in spark.read.parquet(f"{out}/ratings").collect()} == {6}


def test_segments_lie_around_their_means(spark, small_dir):
    genres = movie_genres(spark.read.parquet(f"{small_dir}/movies.parquet")).filter("genre <> '(no genres listed)'")
    current = latest_ratings(spark.read.parquet(f"{small_dir}/movie_ratings.parquet")).filter("user_id <> 0")
    profiles = {r.user_id: r.profile.toArray() for r in genre_profiles(current, genres).collect()}
    found = {r.user_id: r.segment for r in rater_taste_segments(spark, small_dir).collect()}
    assert set(found) == set(profiles) and set(found.values()) == set(range(8))
    users = sorted(found)
    points, own = np.stack([profiles[u] for u in users]), np.array([found[u] for u in users])
    assert points.sum(axis=1) == pytest.approx(1)
    means = np.stack([points[own == k].mean(axis=0) for k in range(8)])
    squares = ((points[:, None] - means) ** 2).sum(axis=2)
    to_own = squares[np.arange(len(users)), own]
    assert np.mean(np.sqrt(to_own) <= np.sqrt(squares.min(axis=1)) + 1e-9) >= 0.95
    assert to_own.sum() <= 0.92 * ((points - points.mean(axis=0)) ** 2).sum()


def test_fewer_profiles_than_segments(spark):
    current = spark.createDataFrame([(u, u % 2) for u in range(6)], "user_id long, movie_id long")
    genres = spark.createDataFrame([(0, "a"), (1, "b")], "movie_id long, genre string")
    found = {r.user_id: r.segment for r in segments(genre_profiles(current, genres), seeds=2).collect()}
    assert len(found) == 6 and {found[u] for u in (0, 2, 4)}.isdisjoint({found[u] for u in (1, 3, 5)})
    assert segments(genre_profiles(current.limit(0), genres)).collect() == []
