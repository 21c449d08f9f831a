"""Laws that hold for any input: counts add up and results do not depend on partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.operators.sessions import gap_sessions
from tally.plans import text

WORDS = st.text(alphabet=st.sampled_from(list("ab \t,É")), max_size=12)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(lines=st.lists(WORDS, max_size=12), parts=st.integers(1, 5))
def test_word_counts_add_up_and_ignore_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(parts)
    got = {r.word: r["count"] for r in text.word_counts(df).collect()}
    assert sum(got.values()) == sum(len([p for p in x.split(" ") if p]) for x in lines)
    raw = {r.word: r["count"] for r in text.word_counts(df, keep_empty=True).collect()}
    assert sum(raw.values()) == len(lines) + sum(x.count(" ") for x in lines)
    assert all(raw[w] == c for w, c in got.items())


@FAST
@given(times=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20_000)), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_sessions_cover_every_row(spark, times, parts):
    df = spark.createDataFrame([(u, 1, 3.0, t) for u, t in times], "user_id long, movie_id long, rating double, rated_epoch long")
    rows = gap_sessions(df.repartition(parts), "user_id", "rated_epoch", 1800, partitions=parts).collect()
    assert sum(r.n for r in rows) == len(times)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append((r.session_start, r.session_end))
    for spans in by_user.values():
        spans.sort()
        for (s0, e0), (s1, e1) in zip(spans, spans[1:]):
            assert s1 - e0 > 1800


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["text", "lang", "id", "x"]), inner, max_size=3),
    max_leaves=8,
)


@FAST
@given(values=st.lists(st.tuples(JSON_VALUES, st.sampled_from(["", " ", "\t", " x", ",", "}", "]", ",0]", "{}", "\n"])), min_size=1, max_size=12))
def test_feed_reasons_match_strict_json(spark, values):
    import json

    from tally.plans import feed

    lines = [json.dumps(v) + junk for v, junk in values]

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

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.line, r.reason) for r in feed.classify(df).collect()]
    assert got == [(x, strict(x)) for x in lines]
