"""Streams that begin with many waiting files: the cost of a micro-batch and their number."""

import os

import pytest

from tally.streaming import jobs


def test_state_of_a_stream_of_small_files_is_kept_in_few_partitions(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(3):
        (landing / f"{i}.txt").write_text(f"#one #tag{i}\n")
        os.utime(landing / f"{i}.txt", (1_000_000 + i, 1_000_000 + i))
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 7))
    try:
        counts = jobs.trending_hashtags_folder(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [tuple(r) for r in counts.collect()] == [("#one", 3), ("#tag0", 1), ("#tag1", 1), ("#tag2", 1)]
    assert jobs.batch_folders(spark, str(tmp_path / "out")) == [0, 1, 2]
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == cores


def test_many_waiting_files_are_taken_in_few_micro_batches(spark, tmp_path):
    lines = spark.createDataFrame([(f"word w{i}",) for i in range(20)], "line string").repartition(20)
    lines.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "prose_lines.parquet"))
    counts = jobs.stream_word_count(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert {r.word: r["count"] for r in counts.collect()} == {"word": 20, **{f"w{i}": 1 for i in range(20)}}
    assert 1 < len(jobs.batch_folders(spark, str(tmp_path / "out"))) <= jobs.BACKLOG_BATCHES


# Made-up rows: per table its columns, and three rows that hold one common entry and one of their own.
MESSAGE = "CAST('#one #t{i}' AS BINARY) AS value, 'region-posts' AS topic, timestamp'2026-01-01' AS timestamp"
JOBS = [
    ("socket_trending_hashtags", "post_files", "'#one #t{i}' AS line", [("#one", 3), ("#t0", 1), ("#t1", 1), ("#t2", 1)]),
    ("kafka_publish_counts", "post_messages", MESSAGE, [("#one", 3), ("#t0", 1), ("#t1", 1), ("#t2", 1)]),
    ("stream_top_words", "prose_lines", "'one t{i}' AS line", [(1, "one", 3), (2, "t0", 1), (3, "t1", 1), (4, "t2", 1)]),
    ("stream_rating_histogram", "movie_ratings", "CAST({i} AS DOUBLE) AS rating", [(0.0, 1), (1.0, 1), (2.0, 1)]),
    ("stream_word_count", "prose_lines", "'one t{i}' AS line", [("one", 3), ("t0", 1), ("t1", 1), ("t2", 1)]),
]


@pytest.mark.parametrize("job, table, row, expected", JOBS)
def test_running_counts_keep_their_state_in_one_partition_per_core(spark, tmp_path, job, table, row, expected):
    for i in range(3):
        spark.sql(f"SELECT {row.format(i=i)}").write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 7))
    try:
        counts = getattr(jobs, job)(spark, str(tmp_path), out_dir=str(tmp_path / "out"), checkpoint=str(tmp_path / "checkpoint"))
        assert sorted(tuple(r) for r in counts.collect()) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == cores
