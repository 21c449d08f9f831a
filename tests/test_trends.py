import json

import pytest

from tally import cli
from tally.plans.feed import filtered_text
from tally.sources.topics import FolderTopic, KafkaTopic
from tally.streaming.jobs import running_tag_counts
from tally.streaming.trends import live_post_trends, start_ranking

FEED = "received_at timestamp, line string"


def post(text, **fields):
    """A made-up post that passes the default filters."""
    return json.dumps({"text": text, "lang": "en", "lon": 80.0, "lat": 20.0} | fields)


PARTS = [
    [post("#One two #ONE"), post("#one\nnext #two"), "no json", ""],
    [post("#One two #ONE"), post("#fr", lang="fr"), post(5)],
    [post("a#b\r\n#one,"), post("plain"), post("#two")],
]


def land(spark, folder, lines):
    rows = spark.createDataFrame([(line,) for line in lines], "line string").selectExpr("timestamp'2026-01-01' AS received_at", "line")
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")


def ranking_of(spark, lines):
    """The ranking by its batch rule."""
    feed = spark.createDataFrame([(None, line) for line in lines], FEED)
    counts = running_tag_counts(filtered_text(feed), "text", mode="token").collect()
    return sorted(((r.hashtag, r["count"]) for r in counts), key=lambda r: (-r[1], r[0]))


def test_stopping_between_batches_changes_nothing(spark, scratch, capfd):
    data, root, lines = f"{scratch}/data", f"{scratch}/root", []
    for part in PARTS:
        land(spark, data, part)
        lines += part
        found = [tuple(r) for r in live_post_trends(spark, data, root).collect()]
        assert found == ranking_of(spark, lines)
        printed = capfd.readouterr().out
        assert "".join(f"{tag}\t{n}\n" for tag, n in found) in printed
    assert [tuple(r) for r in live_post_trends(spark, data, root).collect()] == found

    published = FolderTopic(f"{root}/posts", "posts").records(spark)
    texts = [r.text for r in filtered_text(spark.createDataFrame([(None, line) for line in lines], FEED)).collect()]
    assert sorted(bytes(r.value).decode() for r in published.collect()) == sorted(texts)
    assert published.filter("key IS NOT NULL").count() == 0
    archive = spark.read.option("recursiveFileLookup", "true").text(f"{root}/archive").collect()
    assert sorted(r.value for r in archive) == sorted(t.replace("\r\n", " ").replace("\n", " ") for t in texts)
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/quarantine").collect()
    assert sorted(r.reason for r in rejects) == ["malformed", "malformed", "non_string_text"]
    last = FolderTopic(f"{root}/counts", "counts").records(spark).orderBy("offset").collect()[-len(found) :]
    assert [tuple(json.loads(bytes(r.value)).values()) for r in last] == found


def test_a_batch_is_published_once(spark, scratch):
    topic = FolderTopic(f"{scratch}/topic", "t")
    messages = spark.createDataFrame([(b"k", b"v"), (None, b"w")], "key binary, value binary")
    topic.publish(messages, 0)
    topic.publish(messages, 0)
    topic.publish(messages, 1)
    rows = topic.records(spark).collect()
    assert len(rows) == len({r.offset for r in rows}) == 4


def test_kafka_ranking_is_printed_in_full(spark, scratch, monkeypatch, capfd):
    topic = FolderTopic(f"{scratch}/topic", "posts")
    # More tokens than a console prints by default, one of them longer than it shows.
    tokens = [f"#tag{n}" for n in range(50)] + ["#" + "x" * 100]
    topic.publish(spark.createDataFrame([(t.encode(),) for t in tokens], "value binary"), 0)
    monkeypatch.setattr(KafkaTopic, "stream", lambda self, spark: topic.stream(spark))
    cli.main(["stream", "kafka-trending-tokens", "--servers", "b:1", "--topic", "posts", "--console", "--once", "--checkpoint", f"{scratch}/c"])
    printed = capfd.readouterr().out.split("\n")
    assert [line for line in printed if line.startswith("#")] == [f"{t}\t1" for t in sorted(tokens)]


def test_route_runs_from_the_command_line(spark, scratch):
    with open(f"{scratch}/feed.txt", "w", encoding="utf-8") as file:
        file.write("\n".join(PARTS[0]))
    cli.main(["stream", "post-trends", "--folder", f"{scratch}/*.txt", "--output", f"{scratch}/out", "--once", "--checkpoint", f"{scratch}/c"])
    found = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/out/ranking").collect()
    assert sorted(tuple(r) for r in found) == sorted(ranking_of(spark, PARTS[0]))


def test_ranking_needs_no_output_folder(spark, scratch, capfd):
    topic = FolderTopic(f"{scratch}/topic", "posts")
    topic.publish(spark.createDataFrame([(b"#a #A",), (None,)], "value binary"), 0)
    start_ranking(spark, topic, f"{scratch}/c", available=True)
    assert "#a\t2" in capfd.readouterr().out
    with pytest.raises(ValueError):
        KafkaTopic("", "posts").stream(spark)
