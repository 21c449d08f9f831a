"""Jobs that run again at a known place, and inputs that leave an output empty."""

import json
from datetime import datetime

from tally.plans import feed, ratings
from tally.streaming.runner import snapshot_writer

AT = datetime(2026, 1, 1)


def _land(spark, folder, *lines):
    rows = [(AT, line) for line in lines]
    spark.createDataFrame(rows, "received_at timestamp, line string").write.mode("append").parquet(f"{folder}/feed_lines.parquet")


def _post(number):  # made up for the test
    return json.dumps({"id": number, "text": f"post {number}", "created_at": "Thu Jan 01 01:26:35 +0000 2026"})


def test_new_files_at_a_known_path_are_landed(spark, scratch):
    data, out, rejects = f"{scratch}/data", f"{scratch}/posts", f"{scratch}/rejects"
    _land(spark, data, _post(1), "broken")
    assert feed.feed_typed_table(spark, data, out, rejects).count() == 1
    _land(spark, data, _post(2), "broken", "{")
    for _ in range(2):
        assert {r.id for r in feed.feed_typed_table(spark, data, out, rejects).collect()} == {1, 2}
        assert sorted(r.line for r in spark.read.parquet(f"{rejects}/*/*").collect()) == ["broken", "broken", "{"]


def test_nothing_accepted_and_nothing_rejected(spark, scratch):
    _land(spark, scratch, _post(1))
    assert feed.feed_ingest(spark, scratch, track="unused").count() == 0
    spark.createDataFrame([(1, 1, 4.0, 1_600_000_000)], "user_id bigint, movie_id bigint, rating double, rated_epoch bigint").write.parquet(f"{scratch}/movie_ratings.parquet")
    spark.createDataFrame([(1, "A (2000)", "x")], "movie_id bigint, title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    assert ratings.ratings_quarantine(spark, scratch).count() == 0


def test_a_finished_batch_is_not_sent_again(spark, scratch):
    sent = []
    write = snapshot_writer(f"{scratch}/out", lambda batch: sent.append(1) or batch)
    for _ in range(2):
        write(spark.range(3), 0)
    assert len(sent) == 1
