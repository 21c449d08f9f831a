import random

import pytest

from tally.functions.ratings import epoch_day
from tally.operators import journal
from tally.operators.journal import merged_units
from tally.operators.sessions import gap_sessions
from tally.plans import ratings

SCHEMA = "user_id long, movie_id long, rating double, rated_epoch long"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_reasons_in_order(spark):
    rows = [
        (1, 1, None, None),
        (1, 1, float("nan"), 10),
        (1, 1, 3.25, 10),
        (1, 1, 5.5, None),
        (1, 1, 4.0, 10_000_000_000_000),
        (1, 1, 4.0, -5),
        (1, 99, 4.0, 10),
        (1, 1, 4.0, 10),
        (1, 1, 4.0, 10),
    ]
    movies = spark.createDataFrame([(1, "A (1999)", "Drama")], "movie_id long, title string, genres string")
    got = [r.reason for r in ratings.with_reasons(_df(spark, rows), movies).orderBy("rated_epoch", "rating").collect()]
    assert sorted(got, key=str) == sorted(
        ["null_rating", "bad_rating", "bad_rating", "bad_rating", "bad_time", "bad_time", "unknown_movie", None, None], key=str
    )


def test_latest_per_pair(spark):
    rows = [(1, 1, 3.0, 100), (1, 1, 4.0, 200), (1, 1, 2.0, 200), (1, 1, 5.0, 300_000_000_000), (0, 1, 1.0, 5), (0, 1, 1.0, 5)]
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_epoch) for r in ratings.latest_ratings(_df(spark, rows)).collect()}
    assert got == {(1, 1): (4.0, 200), (0, 1): (1.0, 5)}


def _current(df):
    return sorted((r.user_id, r.movie_id, r.rating, r.rated_epoch) for r in df.collect())


def test_days_are_merged_once(spark, scratch):
    rows = [(1, 1, 3.0, 86_400 * 3), (1, 1, 4.0, 86_400 * 5), (2, 1, 2.0, 86_400 * 5 + 10), (1, 1, 1.0, 86_400 * 4), (3, 1, None, 5)]
    df = _df(spark, rows)
    target = f"{scratch}/current"
    assert _current(ratings.merge_daily(spark, df.limit(0), target)) == []
    for _ in range(2):
        assert _current(ratings.merge_daily(spark, df, target)) == _current(ratings.latest_ratings(df))
        assert merged_units(spark, target) == ["1970-01-04", "1970-01-05", "1970-01-06"]


def _brute_sessions(rows, gap):
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_with_a_hot_user(spark):
    rng = random.Random(3)
    rows = [(0, rng.randrange(0, 400_000)) for _ in range(6000)]
    rows += [(u, rng.randrange(0, 100_000)) for u in range(1, 40) for _ in range(rng.randrange(1, 30))]
    rows += [(7, 5000), (7, 5000), (7, 6800), (7, 8601)]
    df = spark.createDataFrame([(u, 1, 3.0, t) for u, t in rows], SCHEMA).repartition(5)
    got = sorted((r.user_id, r.session_start, r.session_end, r.n) for r in gap_sessions(df, "user_id", "rated_epoch", 1800, partitions=7).collect())
    assert got == _brute_sessions(rows, 1800)


def test_histogram_orders_null_first_nan_last(spark):
    rows = [(1, 1, None, 1), (1, 1, float("nan"), 1), (1, 1, 0.5, 1), (1, 1, -1.0, 1), (1, 1, 0.5, 1)]
    got = [(r.rating, r["count"]) for r in ratings.rating_counts(_df(spark, rows)).collect()]
    assert got[0] == (None, 1) and got[1] == (-1.0, 1) and got[2] == (0.5, 2)
    assert got[3][0] != got[3][0]


def test_catalog_clean(spark):
    movies = spark.createDataFrame(
        [(1, " Foo Bar (1999) ", "A|B"), (2, "No Year", "(no genres listed)"), (3, "Range (1990-1995)", "A||C"), (4, "Quoted \"X\" (20x0)", "D")],
        "movie_id long, title string, genres string",
    )
    import tempfile

    d = tempfile.mkdtemp(prefix="tally-run-")
    movies.write.parquet(f"{d}/movies.parquet")
    got = {r.movie_id: (r.title, r.year, r.genres) for r in ratings.movie_catalog_clean(spark, d).collect()}
    assert got == {
        1: ("Foo Bar", 1999, ["A", "B"]),
        2: ("No Year", None, []),
        3: ("Range", 1990, ["A", "C"]),
        4: ('Quoted "X" (20x0)', None, ["D"]),
    }


def test_a_stopped_merge_resumes_at_the_next_day(spark, scratch, small_dir, monkeypatch):
    rows = spark.read.parquet(f"{small_dir}/movie_ratings.parquet")
    target, marked, set_mark = f"{scratch}/current", [], journal.set_mark

    def stop_after_50(fs, mark):
        if len(marked) == 50:
            raise KeyboardInterrupt
        marked.append(mark.getName().partition("@")[0])
        set_mark(fs, mark)

    monkeypatch.setattr(journal, "set_mark", stop_after_50)
    with pytest.raises(KeyboardInterrupt):
        ratings.merge_daily(spark, rows, target)
    days = [str(r.day) for r in ratings.valid_ratings(rows).select(epoch_day().alias("day")).distinct().orderBy("day").collect()]
    assert merged_units(spark, target) == marked == days[:50]
    monkeypatch.setattr(journal, "set_mark", set_mark)
    assert _current(ratings.merge_daily(spark, rows, target)) == _current(ratings.latest_ratings(rows))
    assert merged_units(spark, target) == days
