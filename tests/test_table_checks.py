"""Jobs without a SQL statement, checked against plain-Python versions on the small and odd tables."""

import csv
import datetime as dt
import io
import math
import os
import unicodedata
from collections import Counter, defaultdict, deque

import pytest
import regex

from tally.plans import graph, posts, ratings, text

TAG = regex.compile(r"(?<![\p{L}\p{M}\p{N}_])#[\p{L}\p{M}\p{N}_]+")
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _norm_words(line):
    return [w.lower() for w in WORD.findall(unicodedata.normalize("NFC", line))]


def test_csv_mode_word_count(spark, folder):
    want = Counter()
    for r in spark.read.parquet(f"{folder}/prose_lines.parquet").collect():
        if r.line == "":
            continue
        record = next(csv.reader(io.StringIO(r.line)), None)
        if record and record[0] is not None:
            want.update(p for p in record[0].split(" ") if p)
    got = {r.word: r["count"] for r in text.word_count_csv_mode(spark, folder).collect()}
    assert got == dict(want)


def test_doc_frequency_and_tfidf(spark, folder):
    per_file = defaultdict(Counter)
    for r in spark.read.parquet(f"{folder}/prose_lines.parquet").collect():
        per_file[r.file_name].update(_norm_words(r.line))
    df = Counter()
    occ = Counter()
    for words in per_file.values():
        df.update(set(words))
        occ.update(words)
    got = {r.word: (r.n_files, r.n_occurrences) for r in text.word_doc_frequency(spark, folder).collect()}
    assert got == {w: (df[w], occ[w]) for w in df}
    docs = {f: c for f, c in per_file.items() if sum(c.values()) > 0}
    n = len(docs)
    want = {}
    for f, c in docs.items():
        total = sum(c.values())
        scored = sorted(((-(k / total) * math.log(n / df[w]), w) for w, k in c.items()))[:10]
        want[f] = [(w, -s) for s, w in scored]
    got_rows = defaultdict(list)
    for r in text.tfidf_top_terms(spark, folder).orderBy("file_name", "rank").collect():
        got_rows[r.file_name].append((r.word, r.score))
    assert set(got_rows) == set(want)
    for f, rows in got_rows.items():
        assert len(rows) == len(want[f])
        for (gw, gs), (ww, ws) in zip(rows, want[f]):
            assert math.isclose(gs, ws, rel_tol=1e-9, abs_tol=1e-12)
            assert gw == ww or math.isclose(gs, ws, abs_tol=1e-12)


def test_mentions(spark, folder):
    pat = regex.compile(r"(?<![A-Za-z0-9_])@[A-Za-z0-9_]+")
    lines = [r.line for r in spark.read.parquet(f"{folder}/post_files.parquet").collect()]
    want = Counter(m.lower() for line in lines for m in pat.findall(line))
    assert {r.mention: r["count"] for r in posts.mention_counts(spark, folder).collect()} == dict(want)


def test_kafka_decode_and_offsets(spark, folder):
    rows = spark.read.parquet(f"{folder}/post_messages.parquet").collect()
    got = {(r.topic, r.partition, r.offset): r.text for r in posts.kafka_value_decode(spark, folder).collect()}
    assert got == {(r.topic, r.partition, r.offset): None if r.value is None else bytes(r.value).decode("utf-8", "replace") for r in rows}
    groups = defaultdict(list)
    for r in rows:
        groups[(r.topic, r.partition)].append(r)
    want = {}
    for k, rs in groups.items():
        offs = [r.offset for r in rs]
        want[k] = (len(rs), min(offs), max(offs), max(offs) - min(offs) + 1 - len(set(offs)), sum(r.value is None for r in rs), min(r.timestamp for r in rs), max(r.timestamp for r in rs))
    got = {(r.topic, r.partition): (r.n_records, r.min_offset, r.max_offset, r.n_missing, r.n_null_values, r.first_ts, r.last_ts) for r in posts.kafka_offset_summary(spark, folder).collect()}
    assert got == want


def test_sliding_top(spark, folder):
    rows = spark.read.parquet(f"{folder}/post_messages.parquet").filter("topic = 'region-posts' AND value IS NOT NULL").collect()
    counts = defaultdict(Counter)
    quarter = dt.timedelta(minutes=15)
    for r in rows:
        tags = [t.lower() for t in TAG.findall(bytes(r.value).decode("utf-8", "replace"))]
        if not tags:
            continue
        ts = r.timestamp
        start = ts.replace(minute=(ts.minute // 15) * 15, second=0, microsecond=0)
        for i in range(4):
            counts[start - i * quarter].update(tags)
    want = {}
    for w, c in counts.items():
        for rank, (t, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3], 1):
            want[(w, rank)] = (t, n)
    got = {(r.window_start, r.rank): (r.hashtag, r["count"]) for r in posts.hashtag_sliding_top(spark, folder).collect()}
    assert got == want


def test_top_rated_movies(spark, folder):
    summary = [r for r in ratings.movie_rating_summary(spark, folder).collect() if r.n_ratings >= 50]
    summary.sort(key=lambda r: (-r.mean_rating, -r.n_ratings, r.movie_id))
    got = ratings.top_rated_movies(spark, folder).collect()
    assert [(r.rank, r.movie_id) for r in got] == [(i + 1, s.movie_id) for i, s in enumerate(summary[:10])]


def test_bfs_on_table(spark, folder):
    adj = defaultdict(set)
    nodes = set()
    for r in spark.read.parquet(f"{folder}/hero_graph.parquet").collect():
        p = [x for x in r.value.split(" ") if x]
        nodes.update(p)
        for m in p[1:]:
            if m != p[0]:
                adj[p[0]].add(m)
                adj[m].add(p[0])
    dist = {}
    if "1" in nodes:
        dist["1"] = 0
        q = deque(["1"])
        while q:
            u = q.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
    got = {r.node_id: r.hops for r in graph.hero_degrees_of_separation(spark, folder).collect()}
    assert got == dist


def test_hourly_counts_equal_batch_when_one_micro_batch(spark, folder):
    from tally.streaming import jobs

    rows = spark.read.parquet(f"{folder}/post_messages.parquet").filter("topic = 'region-posts' AND value IS NOT NULL").collect()
    want = Counter()
    for r in rows:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        for t in TAG.findall(bytes(r.value).decode("utf-8", "replace")):
            want[(hour, t.lower())] += 1
    got = {(r.window_start, r.hashtag): r["count"] for r in jobs.hashtag_hourly_counts(spark, folder).collect()}
    assert got == dict(want)
