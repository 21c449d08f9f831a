"""Values of stream and model jobs: streams equal the same job over the whole table, models beat their quality limits."""

import math
import os

import pytest

from tally.plans import feed, ratings, text
from tally.streaming import jobs


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_streams_equal_whole_table_jobs(spark, small_dir):
    assert _rows(jobs.stream_top_words(spark, small_dir)) == _rows(text.top_words(spark, small_dir))
    assert str(_rows(jobs.stream_rating_histogram(spark, small_dir))) == str(_rows(ratings.rating_histogram(spark, small_dir)))
    current = _rows(jobs.stream_ratings_upsert(spark, small_dir))
    assert sorted(current) == sorted(_rows(ratings.ratings_latest_per_pair(spark, small_dir))) and current


def test_language_model_is_right_for_nine_in_ten(spark, medium_dir):
    rows = feed.language_classifier(spark, medium_dir).collect()
    assert sum(r.lang == r.predicted for r in rows) >= 0.9 * len(rows) > 0
