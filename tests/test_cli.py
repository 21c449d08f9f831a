import os

from tally import cli


def test_batch_word_count_over_text_files(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("to be  or not\nTo be, again \n\n")
    with open(os.path.join(folder, "b.txt"), "w", encoding="utf-8") as f:
        f.write("to be\n")
    out = os.path.join(scratch, "words")
    cli.main(["batch", "word-count", folder, "--output", out])
    got = {r.word: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "To": 1, "be,": 1, "again": 1}


def test_batch_top_connected_over_text_files(spark, scratch):
    graph = os.path.join(scratch, "graph.txt")
    names = os.path.join(scratch, "names.txt")
    with open(graph, "w", encoding="utf-8") as f:
        f.write("1 2 3 \n1 3\n2 1\n3\n4 1 2 3 5\n\n")
    with open(names, "w", encoding="utf-8") as f:
        f.write('1 "ALPHA"\n2 " BETA, JR. "\n3 "GAMMA"\n5 "EPSILON"\n6 no quotes\n')
    out = os.path.join(scratch, "top")
    cli.main(["batch", "top-connected", graph, "--names", names, "--k", "3", "--output", out])
    got = sorted((r.node_id, r.name, r.degree) for r in spark.read.parquet(out).collect())
    assert got == [("1", "ALPHA", 3), ("2", "BETA, JR.", 1), ("3", "GAMMA", 0)]


def test_batch_rating_histogram_over_csv(spark, scratch):
    # A made-up ratings export for the test.
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("userId,movieId,rating,timestamp\n1,1,4.0,10\n1,2,0.5,11\n2,1,4.0,12\n")
    out = os.path.join(scratch, "hist")
    cli.main(["batch", "rating-histogram", path, "--output", out])
    got = sorted((r.rating, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(0.5, 1), (4.0, 2)]


def test_batch_degrees_and_hashtags(spark, scratch):
    graph_file = os.path.join(scratch, "g.txt")
    with open(graph_file, "w", encoding="utf-8") as f:
        f.write("1 2 3 \n1 3\n\n")
    out = os.path.join(scratch, "deg")
    cli.main(["batch", "degrees", graph_file, "--output", out])
    assert {r.node_id: r.degree for r in spark.read.parquet(out).collect()} == {"1": 3}
    posts_file = os.path.join(scratch, "p.txt")
    with open(posts_file, "w", encoding="utf-8") as f:
        f.write("#Spark is fast #spark\nlove #Spark, and C#\n")
    out = os.path.join(scratch, "tags")
    cli.main(["batch", "hashtags", posts_file, "--output", out, "--mode", "token"])
    assert {r.hashtag: r["count"] for r in spark.read.parquet(out).collect()} == {"#spark": 2, "#spark,": 1, "c#": 1}


def test_streams_print_or_write_text_files(spark, scratch, monkeypatch):
    from tally.streaming import jobs

    # The console belongs to the JVM, so the rows that would be printed go to a table in memory.
    monkeypatch.setattr(jobs, "console_writer", lambda df: df.writeStream.format("memory").queryName("printed").outputMode("complete"))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("#one two\n#one\n")
    cli.main(["stream", "trending-hashtags", "--folder", folder, "--console", "--once", "--checkpoint", f"{scratch}/c1"])
    assert [tuple(r) for r in spark.table("printed").collect()] == [("#one", 2)]
    cli.main(["stream", "rolling-text", "--folder", folder, "--output", f"{scratch}/text", "--once", "--checkpoint", f"{scratch}/c2"])
    assert sorted(r.value for r in spark.read.text(f"{scratch}/text").collect()) == ["#one", "#one two"]


def test_publish_posts_sends_accepted_text_and_keeps_rejects(spark, scratch, monkeypatch):
    from tally.streaming import jobs

    sent = []
    monkeypatch.setattr(jobs, "write_kafka", lambda rows, servers, topic: sent.append((topic, [bytes(r.value) for r in rows.collect()])))
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        # A made-up post and a line that is not JSON.
        f.write('{"text": "#in", "lang": "en", "lon": 80.0, "lat": 20.0}\nnot json\n')
    out = f"{scratch}/out"
    cli.main(
        ["stream", "publish-posts", "--folder", folder, "--servers", "b:1", "--to-topic", "t", "--output", out, "--once", "--checkpoint", f"{scratch}/c"]
    )
    assert sent == [("t", [b"#in"])]
    rejects = spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/rejected").collect()
    assert [(r.line, r.reason) for r in rejects] == [("not json", "malformed")]
