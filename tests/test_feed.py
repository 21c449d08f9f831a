import json

from conftest import lines_df

from tally.functions.feed import DEFAULT_BOX
from tally.plans import feed

# Made-up feed lines for the test, covering each validation outcome.
ACCEPTED = ['{"text":"hi"}', '{"text":""}', '{"text":"a\\nb"}', '  {"text":"pad"} ']
MALFORMED = ["", '{"text":', "{'text':'sq'}", '{"text":"x"} junk', '{"text":"x"},', '{"text":"x"}{"a":1}', '{"text":"x"},0]', '{"text":NaN}']
MISSING = ['{"limit":5}', '[{"text":"x"}]', '"just a string"', "null", "7"]
NON_STRING = ['{"text":7}', '{"text":null}', '{"text":{"a":1}}', '{"text":true}', '{"text":[1]}']


def test_every_line_gets_one_reason(spark):
    lines = ACCEPTED + MALFORMED + MISSING + NON_STRING
    got = {r.line: r.reason for r in feed.classify(lines_df(spark, lines)).collect()}
    for line in ACCEPTED:
        assert got[line] == "ok", line
    for line in MALFORMED:
        assert got[line] == "malformed", line
    for line in MISSING:
        assert got[line] == "missing_text", line
    for line in NON_STRING:
        assert got[line] == "non_string_text", line


def _post(text, lang="en", lon=80.0, lat=20.0, **extra):
    d = {"text": text, "lang": lang}
    if lon is not None:
        d["lon"] = lon
    if lat is not None:
        d["lat"] = lat
    d.update(extra)
    return json.dumps(d)


def test_filters_all_and_any(spark):
    west, south, east, north = DEFAULT_BOX
    lines = [
        _post("#in box"),
        _post("no tag in box"),
        _post("#outside", lon=10.0),
        _post("#edge", lon=west, lat=north),
        _post("#fr", lang="fr"),
        _post("#nocoords", lon=None, lat=None),
        json.dumps({"text": "#strlon", "lang": "en", "lon": "80", "lat": 20}),
    ]
    df = lines_df(spark, lines)
    all_texts = sorted(r.text for r in feed.filtered_text(df).collect())
    assert all_texts == ["#edge", "#in box"]
    any_texts = sorted(r.text for r in feed.filtered_text(df, match="any").collect())
    assert any_texts == ["#edge", "#in box", "#nocoords", "#outside", "#strlon", "no tag in box"]


def test_ingest_writes_quarantine_and_accepted(spark, scratch):
    lines = [_post("#ok one"), "", '{"text":7}', _post("#ok one")]
    df = spark.createDataFrame([("2026-01-01 00:00:00", x) for x in lines], "received_at string, line string")
    from pyspark.sql import functions as F

    df = df.withColumn("received_at", F.to_timestamp("received_at"))
    out = f"{scratch}/ingest"
    got = sorted(r.text for r in feed.ingest(spark, df, out).collect())
    assert got == ["#ok one", "#ok one"]
    q = {r.reason for r in spark.read.parquet(f"{out}/table=quarantine").collect()}
    assert q == {"malformed", "non_string_text"}


def test_posts_table_dedupes_and_types(spark):
    from pyspark.sql import functions as F

    # Made-up feed posts and a delete notice for the test.
    rows = [
        ("2026-01-02 00:00:10", json.dumps({"id": 5, "text": "late copy", "created_at": "Fri Jan 02 00:00:00 +0000 2026"})),
        ("2026-01-02 00:00:01", json.dumps({"id": 5, "text": "first", "created_at": "Fri Jan 02 00:00:00 +0000 2026", "user": {"id": 9, "screen_name": "u9"}, "lon": 80, "lat": 20.5})),
        ("2026-01-02 00:00:02", json.dumps({"id": 6, "text": "bad day", "created_at": "Mon Jan 02 00:00:00 +0000 2026", "lon": 80})),
        ("2026-01-02 00:00:03", json.dumps({"id": 7.5, "text": "float id"})),
        ("2026-01-02 00:00:04", '{"id": 1300000000000000007, "text": "big"}'),
        ("2026-01-02 00:00:05", json.dumps({"delete": {"status": {"id": 6}}})),
    ]
    df = spark.createDataFrame(rows, "received_at string, line string").withColumn("received_at", F.to_timestamp("received_at"))
    posts = {r.id: r for r in feed.posts_table(df).collect()}
    assert set(posts) == {5, 6, 1300000000000000007}
    assert posts[5].text == "first" and posts[5].user_id == 9 and posts[5].screen_name == "u9"
    assert posts[5].lon == 80.0 and posts[5].lat == 20.5
    assert str(posts[5].created_at) == "2026-01-02 00:00:00"
    assert posts[6].created_at is None and posts[6].lon is None and posts[6].lat is None
    kept = {r.id for r in feed.remove_deleted(feed.posts_table(df), feed.delete_notices(df)).collect()}
    assert kept == {5, 1300000000000000007}


def test_tag_pairs_once_per_post(spark):
    df = spark.createDataFrame([("#b #a #b #c",), ("#a",), ("#A #b",)], "text string")
    got = sorted((r.tag_a, r.tag_b) for r in feed.tag_pairs(df).collect())
    assert got == [("#a", "#b"), ("#a", "#b"), ("#a", "#c"), ("#b", "#c")]


def test_feed_rejects_on_table(spark, small_dir):
    rows = feed.feed_rejects(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/feed_lines.parquet").count()
    for r in rows:
        try:
            v = json.loads(r.line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            assert r.reason == "malformed", r.line
            continue
        if not isinstance(v, dict) or "text" not in v:
            assert r.reason == "missing_text", r.line
        elif not isinstance(v["text"], str):
            assert r.reason == "non_string_text", r.line
        else:
            assert r.reason == "ok", r.line


def test_rolling_text_files_hold_at_most_n_lines(spark, scratch):
    from tally.sources.sinks import write_rolling_text

    df = spark.createDataFrame([(f"post {i}\nline two",) for i in range(25)], "text string").coalesce(1)
    out = f"{scratch}/rolling"
    write_rolling_text(df, "text", out, lines_per_file=10)
    import glob

    files = glob.glob(f"{out}/part-*")
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in files]
    assert max(sizes) <= 10 and sum(sizes) == 25
    assert sorted(r.value for r in spark.read.text(out).collect())[0] == "post 0 line two"


def test_posts_table_rerun_leaves_it_unchanged(spark, scratch, small_dir):
    from tally.operators.merge import current_version

    out, quarantine = f"{scratch}/posts", f"{scratch}/quarantine"
    first = sorted(tuple(r) for r in feed.feed_typed_table(spark, small_dir, out, quarantine).collect())
    again = sorted(tuple(r) for r in feed.feed_typed_table(spark, small_dir, out, quarantine).collect())
    assert first == again
    assert current_version(spark, out) == 1
    assert len({r.id for r in spark.read.parquet(f"{scratch}/posts/snapshots").collect()}) == len(first)


def test_delete_notice_before_post_removes_later_arrival(spark, scratch):
    from pyspark.sql import functions as F

    from tally.plans.feed import apply_deletes, classify, delete_notices, land_posts

    def lines(rows):
        df = spark.createDataFrame(rows, "received_at string, line string")
        return classify(df.withColumn("received_at", F.to_timestamp("received_at")))

    posts_t, notices_t = f"{scratch}/posts", f"{scratch}/notices"
    first = lines([("2026-01-01 00:00:01", json.dumps({"id": 1, "text": "keep"})), ("2026-01-01 00:00:02", json.dumps({"delete": {"status": {"id": 2}}}))])
    land_posts(spark, first, posts_t, "batch-1")
    after_first = apply_deletes(spark, posts_t, notices_t, delete_notices(first), "batch-1")
    assert sorted(r.id for r in after_first.collect()) == [1]
    second = lines([("2026-01-01 00:00:03", json.dumps({"id": 2, "text": "deleted before it landed"})), ("2026-01-01 00:00:04", json.dumps({"id": 3, "text": "new"}))])
    land_posts(spark, second, posts_t, "batch-2")
    after_second = apply_deletes(spark, posts_t, notices_t, delete_notices(second), "batch-2")
    assert sorted(r.id for r in after_second.collect()) == [1, 3]


def test_rfc_edge_cases_agree_with_strict_python(spark):
    # Made-up JSON lines probing the edges of RFC 8259.
    cases = [
        '{"text":"a","n":1e400}', '{"text":"a","n":-0}', '{"text":"\\ud800"}', "﻿{\"text\":\"a\"}", '{"text":"a",\n"b":2}',
        '{"text":"x"}\t', '{"text" : "x"}', "{ }", '{"":1}', '{"text":"x","t":' + "[" * 200 + "]" * 200 + "}",
        '{"text":"x","n":.5}', '{"text":"x","n":+1}', '{"text":"x","n":0x10}', '{"text":"\\x41"}', '{"text":"x"}\r\n',
        '{"text":"x","n":1.}', '{"text":"x"} // c', '{"text":"x","n":123456789012345678901234567890}', '["text"]',
        '{"Text":"a"}', '{"text":"x"} ',
    ]

    def strict(line):
        def bad(c):
            raise ValueError(c)

        try:
            v = json.loads(line, parse_constant=bad)
        except ValueError:
            return "malformed"
        if not isinstance(v, dict) or "text" not in v:
            return "missing_text"
        return "ok" if isinstance(v["text"], str) else "non_string_text"

    got = {r.line: r.reason for r in feed.classify(lines_df(spark, cases)).collect()}
    assert got == {c: strict(c) for c in cases}


def test_objects_may_repeat_a_key_in_any_session(spark):
    # Made-up JSON lines with a repeated key.
    df = lines_df(spark, ['{"text":"a","text":"b"}', '{"text":7,"text":"s"}', '{"text":"a","x":1,"x":2}'])
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    assert {r.reason for r in feed.classify(df).collect()} == {"ok"}
    assert sorted(r.text for r in feed.accepted(df).select("text").collect()) == ["a", "b", "s"]
