"""Feed jobs over raw JSON post lines (``feed_lines``): validation, ingestion, the posts table and its reports.

Every line is validated once (:mod:`tally.functions.feed`).  Accepted lines
with an integer id form the posts table: one row per id, the earliest
delivery winning, kept as a grouped aggregate so redelivered posts and the
one very active bot account never gather in one task.  Outputs that the
jobs write (quarantine, accepted text, the posts table) go to folders given
as arguments, or to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.feed import (
    DEFAULT_BOX,
    DEFAULT_LANG,
    DEFAULT_TRACK,
    MALFORMED,
    MISSING_TEXT,
    NON_STRING_TEXT,
    OK,
    created_at,
    in_box,
    integer_field,
    number_field,
    post_filter,
    reject_reason,
    string_field,
    utc_day,
    with_parsed,
)
from tally.functions.kafka import encode_utf8
from tally.functions.text import hashtags
from tally.operators.dedupe import earliest_per_key
from tally.operators.merge import current_version, delete_keys, read_current, upsert
from tally.operators.sessions import gap_sessions
from tally.operators.sketches import approx_distinct
from tally.session import checkpoint_root, staged, work_path
from tally.sources.files import input_version, read_table, table_path
from tally.sources.paths import finished_subfolders
from tally.sources.sinks import write_kafka, write_rolling_text

FEED = "feed_lines"
POST_COLUMNS = ["id", "created_at", "text", "lang", "lon", "lat", "user_id", "screen_name", "received_at"]
LANGUAGES = ["en", "es", "fr", "de"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED, spread_narrow=True)


# ---------------------------------------------------------------- transformations


def classify(feed: DataFrame, column: str = "line") -> DataFrame:
    """Every line with its parsed value ``_v`` (null unless valid JSON) and ``reason``."""
    return with_parsed(feed, column).withColumn("reason", reject_reason(F.col("_v")))


def accepted(feed: DataFrame, column: str = "line") -> DataFrame:
    """Accepted lines with their top-level fields: ``text, lang, lon, lat`` plus the input columns."""
    return accepted_from_classified(classify(feed, column))


def accepted_from_classified(classified: DataFrame) -> DataFrame:
    """Accepted lines of an already classified feed with ``text, lang, lon, lat``."""
    ok = classified.filter(F.col("reason") == OK)
    v = F.col("_v")
    return ok.select(
        "*",
        string_field(v, "$.text").alias("text"),
        string_field(v, "$.lang").alias("lang"),
        number_field(v, "$.lon").alias("lon"),
        number_field(v, "$.lat").alias("lat"),
    )


def filtered_text(
    feed: DataFrame,
    lang: str | None = DEFAULT_LANG,
    box=DEFAULT_BOX,
    track: str | None = DEFAULT_TRACK,
    match: str = "all",
    column: str = "line",
) -> DataFrame:
    """``(text)`` of accepted lines passing the language, box and term filters."""
    return text_of_accepted(classify(feed, column), lang, box, track, match)


def text_of_accepted(
    classified: DataFrame,
    lang: str | None = DEFAULT_LANG,
    box=DEFAULT_BOX,
    track: str | None = DEFAULT_TRACK,
    match: str = "all",
) -> DataFrame:
    """``(text)`` of already classified lines that are accepted and pass the filters."""
    posts = accepted_from_classified(classified)
    keep = post_filter(F.col("text"), F.col("lang"), F.col("lon"), F.col("lat"), lang, box, track, match)
    return posts.filter(keep).select("text")


def posts_table(feed: DataFrame) -> DataFrame:
    """One row per post id: the accepted line delivered first (ties: the smaller line text)."""
    return posts_from_classified(classify(feed))


def posts_from_classified(classified: DataFrame, keep_line: bool = False) -> DataFrame:
    """The posts table from lines already carrying ``_v`` and ``reason`` (with ``line`` on request)."""
    ok = classified.filter(F.col("reason") == OK)
    v = F.col("_v")
    lon, lat = number_field(v, "$.lon"), number_field(v, "$.lat")
    both = lon.isNotNull() & lat.isNotNull()
    fields = ok.select(
        integer_field(v, "$.id").alias("id"),
        created_at(v).alias("created_at"),
        string_field(v, "$.text").alias("text"),
        string_field(v, "$.lang").alias("lang"),
        F.when(both, lon).alias("lon"),
        F.when(both, lat).alias("lat"),
        integer_field(v, "$.user.id").alias("user_id"),
        string_field(v, "$.user.screen_name").alias("screen_name"),
        "received_at",
        "line",
    ).filter(F.col("id").isNotNull())
    payload = [c for c in POST_COLUMNS if c != "id"] + ["line"]
    best = earliest_per_key(fields, ["id"], ["received_at", "line"], payload)
    return best.select(*POST_COLUMNS, *(["line"] if keep_line else []))


def delete_notices(feed: DataFrame) -> DataFrame:
    """``(id, noticed_at)`` of every post named by a ``{"delete": {"status": {"id": n}}}`` notice.

    Takes raw lines or lines already carrying ``_v``.
    """
    parsed = feed if "_v" in feed.columns else with_parsed(feed)
    ids = parsed.select(integer_field(F.col("_v"), "$.delete.status.id").alias("id"), F.col("received_at").alias("noticed_at"))
    return ids.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min("noticed_at").alias("noticed_at"))


def remove_deleted(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Posts whose id no notice names, wherever the notice sits in the feed."""
    return posts.join(notices, "id", "left_anti")


def post_tags(posts: DataFrame) -> DataFrame:
    """``(id, ..., hashtag)``: one row per distinct hashtag of each post."""
    return posts.select("*", F.explode(F.array_distinct(hashtags(F.col("text")))).alias("hashtag"))


def tag_pairs(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b)`` once per post for every two different tags it holds, ``tag_a < tag_b``."""
    tags = F.array_sort(F.array_distinct(hashtags(F.col("text"))))
    with_tags = posts.select(tags.alias("t")).filter(F.size("t") >= 2)
    n = F.size("t")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(
                F.slice(F.col("t"), i + 1, n - i), lambda b: F.struct(F.get(F.col("t"), i - 1).alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return with_tags.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")


# ---------------------------------------------------------------- table jobs


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with ``reason``: ok, malformed, missing_text or non_string_text."""
    return classify(_feed(spark, data_dir)).select("received_at", "line", "reason")


def ingest(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    lang: str | None = DEFAULT_LANG,
    box=DEFAULT_BOX,
    track: str | None = DEFAULT_TRACK,
    match: str = "all",
) -> DataFrame:
    """Validate and filter a feed in one pass, writing ``out_dir/table=accepted`` and ``table=quarantine``.

    Accepted rows keep ``text``; rejected rows keep ``received_at, line, reason``.
    Returns the accepted text read back from the output.
    """
    posts = classify(feed)
    v = F.col("_v")
    text = string_field(v, "$.text")
    keep = post_filter(text, string_field(v, "$.lang"), number_field(v, "$.lon"), number_field(v, "$.lat"), lang, box, track, match)
    tagged = posts.select(
        F.when(F.col("reason") == OK, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("table"),
        "received_at",
        "line",
        "reason",
        text.alias("text"),
        keep.alias("_keep"),
    ).filter((F.col("table") == "quarantine") | F.col("_keep"))
    rows = tagged.drop("_keep")
    rows.write.mode("errorifexists").partitionBy("table").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir).filter(F.col("table") == "accepted").select("text")


def feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, **filters) -> DataFrame:
    """Validate the feed, keep accepted posts passing the filters, and write text and quarantine; returns the text."""
    return ingest(spark, _feed(spark, data_dir), out_dir or work_path(spark, "feed_ingest"), **filters)


def post_filter_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts in English and either inside the region box or containing '#'."""
    return filtered_text(_feed(spark, data_dir), match="any")


def feed_to_kafka(
    spark: SparkSession, data_dir: str, servers: str | None = None, topic: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Unkeyed UTF-8 messages of accepted, filtered post text; sent when ``servers`` and ``topic`` are given.

    Rejected lines are set aside with their reason.  Returns the messages as they are (or would be) sent.
    """
    feed = _feed(spark, data_dir)
    write_quarantine(classify(feed), quarantine_dir or work_path(spark, "kafka_quarantine"), table_path(data_dir, FEED))
    messages = filtered_text(feed).select(encode_utf8(F.col("text")).alias("value"))
    if servers and topic:
        write_kafka(messages, servers, topic)
    return messages


def feed_to_text_files(spark: SparkSession, data_dir: str, out_dir: str | None = None, lines_per_file: int = 100_000) -> DataFrame:
    """Accepted, filtered post text written as rolling text files, read back one row per line."""
    out = out_dir or work_path(spark, "feed_text")
    write_rolling_text(filtered_text(_feed(spark, data_dir)), "text", out, lines_per_file)
    return spark.read.text(out)


POSTS_SCHEMA = (
    "id long, created_at timestamp, text string, lang string, lon double, lat double, "
    "user_id long, screen_name string, received_at timestamp, line string, day date"
)


def land_posts(spark: SparkSession, classified: DataFrame, target: str, unit: str) -> DataFrame:
    """Upsert the posts of one input (``unit``) into the posts table at ``target``.

    The table is keyed by id and keeps the earliest delivery, partitioned by
    UTC day of ``created_at``; an input already landed is skipped, so a re-run
    leaves the table unchanged.  Returns the current table.
    """
    posts = posts_from_classified(classified, keep_line=True).withColumn("day", utc_day(F.col("created_at")))
    upsert(spark, target, posts, [unit], ["id"], ["received_at", "line"], POSTS_SCHEMA, keep="earliest", partition_by=["day"])
    return read_current(spark, target, POSTS_SCHEMA)


REJECT_SCHEMA = "received_at timestamp, line string, reason string"


def write_quarantine(classified: DataFrame, quarantine_dir: str, source: str) -> None:
    """Set aside the rejected lines of ``source`` under ``quarantine_dir``, each delivered line once.

    Every attempt writes its own folder, and only what finished attempts don't hold yet: a re-run
    adds nothing, and lines that arrive later at the same source are added.
    """
    spark = classified.sparkSession
    base = f"{quarantine_dir.rstrip('/')}/input={hashlib.sha1(source.encode()).hexdigest()[:16]}"
    rejects = classified.filter(F.col("reason") != OK).select("received_at", "line", "reason")
    done = [f"{base}/{name}" for name in finished_subfolders(spark, base, "attempt=")]
    if done:
        rejects = staged(rejects.exceptAll(spark.read.schema(REJECT_SCHEMA).parquet(*done)), "rejects")
        if rejects.isEmpty():
            return
    rejects.write.mode("errorifexists").parquet(f"{base}/attempt={uuid.uuid4().hex[:12]}")


def feed_typed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Land the feed as a typed posts table partitioned by day, with rejected lines set aside."""
    out = out_dir or work_path(spark, "posts")
    quarantine = quarantine_dir or work_path(spark, "feed_quarantine")
    unit = input_version(spark, table_path(data_dir, FEED))
    classified = classify(_feed(spark, data_dir)).persist()
    write_quarantine(classified, quarantine, table_path(data_dir, FEED))
    table = land_posts(spark, classified, out, unit)
    classified.unpersist()
    return table.select(*POST_COLUMNS)


NOTICE_SCHEMA = "id long, noticed_at timestamp"


def apply_deletes(spark: SparkSession, posts_target: str, notices_target: str, notices: DataFrame, unit: str) -> DataFrame:
    """Record delete notices, then remove every post they name from the posts table as a merge.

    Notices stay in their own keyed table.  The removal pass is keyed by the
    versions of both tables, so it runs again whenever new posts land or new
    notices arrive: a post whose notice came first is removed when it lands.
    """
    upsert(spark, notices_target, notices, [unit], ["id"], ["noticed_at"], NOTICE_SCHEMA, keep="earliest")
    pass_unit = f"deletes@notices-v{current_version(spark, notices_target)}@posts-v{current_version(spark, posts_target)}"
    doomed = read_current(spark, notices_target, NOTICE_SCHEMA)
    delete_keys(spark, posts_target, doomed, ["id"], pass_unit, POSTS_SCHEMA, partition_by=["day"])
    return read_current(spark, posts_target, POSTS_SCHEMA)


def feed_apply_deletes(
    spark: SparkSession, data_dir: str, posts_dir: str | None = None, notices_dir: str | None = None
) -> DataFrame:
    """Land the feed's posts, then honour every delete notice in it, before or after its post."""
    posts_target = posts_dir or work_path(spark, "posts")
    notices_target = notices_dir or work_path(spark, "delete_notices")
    unit = input_version(spark, table_path(data_dir, FEED))
    classified = classify(_feed(spark, data_dir)).persist()
    land_posts(spark, classified, posts_target, unit)
    table = apply_deletes(spark, posts_target, notices_target, delete_notices(classified), unit)
    classified.unpersist()
    return table.select("id", "text")


def health_by_hour(feed: DataFrame) -> DataFrame:
    """One row per clock hour from the first line to the last, hours without a line too; the columns are described in
    :func:`feed_health_hourly`.
    """
    v = F.col("_v")
    hour = F.floor(F.unix_seconds("received_at") / 3600).alias("hour")
    lines = classify(feed).select("received_at", "line", "reason", integer_field(v, "$.id").alias("id"), created_at(v).alias("created_at"))
    lines = staged(lines, "feed-lines")
    reasons = [F.count_if(F.col("reason") == reason).alias(f"n_{reason}") for reason in (OK, MALFORMED, MISSING_TEXT, NON_STRING_TEXT)]
    posts = lines.filter((F.col("reason") == OK) & F.col("id").isNotNull())
    received = lines.groupBy(hour).agg(
        F.count("*").alias("n_lines"), *reasons, F.count_if(F.col("line") == "").alias("n_empty"),
        F.count_if((F.col("reason") == OK) & F.col("id").isNotNull()).alias("n_posts"),
    )
    first = earliest_per_key(posts, ["id"], ["received_at", "line"], ["received_at", "created_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1_000_000
    kept = first.groupBy(hour).agg(F.count("*").alias("n_kept"), F.avg(delay).alias("mean_delay_seconds"))
    received = staged(received, "feed-hours")
    ends = received.agg(F.min("hour"), F.max("hour")).first()
    hours = feed.sparkSession.range(*((ends[0], ends[1] + 1) if ends[0] is not None else (0, 0))).withColumnRenamed("id", "hour")
    joined = hours.join(received, "hour", "left").join(kept, "hour", "left")
    zero = lambda name: F.coalesce(name, F.lit(0))
    counts = [name for name in received.columns if name.startswith("n_") and name != "n_posts"]
    return joined.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), *[zero(name).alias(name) for name in counts],
        (zero("n_posts") - zero("n_kept")).alias("n_redelivered"), "mean_delay_seconds",
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the feed per hour of arrival, to spot outages and changes of format.

    Lines in all, per reject reason and empty ones; posts delivered again; and the mean delay in seconds between
    writing and first delivery of a post.
    """
    return health_by_hour(_feed(spark, data_dir))


def feed_user_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author with first and last post time, over the deduplicated posts table."""
    posts = posts_table(_feed(spark, data_dir)).filter(F.col("user_id").isNotNull())
    return posts.groupBy("user_id").agg(
        F.count("*").alias("n_posts"), F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post")
    )


def posts_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per declared language (missing or non-string ``lang`` is one null group)."""
    return posts_table(_feed(spark, data_dir)).groupBy("lang").agg(F.count("*").alias("n_posts"))


def posts_geo_grid(spark: SparkSession, data_dir: str, box=DEFAULT_BOX) -> DataFrame:
    """Posts inside the region box counted per one-degree cell of ``floor(lon), floor(lat)``."""
    posts = posts_table(_feed(spark, data_dir)).filter(in_box(F.col("lon"), F.col("lat"), box))
    return posts.groupBy(
        F.floor("lon").cast("int").alias("cell_lon"), F.floor("lat").cast("int").alias("cell_lat")
    ).agg(F.count("*").alias("n_posts"))


def hashtag_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real hashtag occurrence counted per declared language of its post."""
    posts = posts_table(_feed(spark, data_dir))
    tags = posts.select("lang", F.explode(hashtags(F.col("text"))).alias("hashtag"))
    return tags.groupBy("lang", "hashtag").count()


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different tags used in the same post, counted once per post."""
    pairs = tag_pairs(posts_table(_feed(spark, data_dir)))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_posts"))


def hashtag_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: posts holding it at least once and distinct authors among them."""
    tagged = post_tags(posts_table(_feed(spark, data_dir)))
    return tagged.groupBy("hashtag").agg(F.count("*").alias("n_posts"), F.count_distinct("user_id").alias("n_users"))


def hashtag_daily_lift(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Posts per (day, tag) against the previous calendar day, with lift = (n + 1) / (prev + 1)."""
    tagged = post_tags(posts_table(_feed(spark, data_dir)).filter(F.col("created_at").isNotNull()))
    daily = tagged.groupBy(utc_day(F.col("created_at")).alias("day"), "hashtag").agg(F.count("*").alias("n_posts"))
    prev = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("n_posts").alias("prev_posts"))
    return (
        daily.filter(F.col("n_posts") >= min_posts)
        .join(prev, ["day", "hashtag"], "left")
        .select(
            "day",
            "hashtag",
            "n_posts",
            F.coalesce("prev_posts", F.lit(0).cast("bigint")).alias("prev_posts"),
        )
        .withColumn("lift", (F.col("n_posts") + 1) / (F.col("prev_posts") + 1))
    )


def approx_distinct_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ``created_at``: estimated distinct tags (HyperLogLog) and exact tagged posts."""
    posts = posts_table(_feed(spark, data_dir)).filter(F.col("created_at").isNotNull())
    tagged = posts.select("id", utc_day(F.col("created_at")).alias("day"), F.explode(hashtags(F.col("text"))).alias("hashtag"))
    return tagged.groupBy("day").agg(
        approx_distinct(F.col("hashtag"), 16).alias("approx_tags"), F.count_distinct("id").alias("n_posts")
    )


def tag_bursts(posts: DataFrame, gap: int = 1800) -> DataFrame:
    """Bursts of each author's tagged posts split at gaps over ``gap`` seconds, with their tags.

    Returns ``(user_id, session_start, session_end, n_session_posts, hashtag,
    n_posts)``: one row per burst and tag, ``n_posts`` being the burst's posts
    holding the tag.  Bursts come from the skew-safe session operator; posts
    are matched to bursts on (author, UTC day), each burst listed once for
    every day it touches, so a very active account never pairs all of its
    posts with all of its bursts.
    """
    tagged = posts.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id", F.unix_seconds("created_at").alias("t"), F.array_distinct(hashtags(F.col("text"))).alias("tags")
    ).filter(F.size("tags") > 0)
    checkpoint_root(posts.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    bursts = gap_sessions(tagged, "user_id", "t", gap)
    by_day = bursts.select(
        "user_id", "session_start", "session_end", F.col("n").alias("n_session_posts"),
        F.explode(F.sequence(F.floor(F.col("session_start") / 86400), F.floor(F.col("session_end") / 86400))).alias("d"),
    )
    matched = tagged.withColumn("d", F.floor(F.col("t") / 86400)).join(by_day, ["user_id", "d"]).filter(
        F.col("t").between(F.col("session_start"), F.col("session_end"))
    )
    counts = matched.select(
        "user_id", "session_start", "session_end", "n_session_posts", F.explode("tags").alias("hashtag")
    ).groupBy("user_id", "session_start", "session_end", "n_session_posts", "hashtag").agg(F.count("*").alias("n_posts"))
    return counts.select(
        "user_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "n_session_posts",
        "hashtag",
        "n_posts",
    )


def hashtag_user_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Per author, bursts of tagged posts separated by more than 30 minutes, with the tags of each burst."""
    return tag_bursts(posts_table(_feed(spark, data_dir)), gap)


# ---------------------------------------------------------------- language model


def char_grams(text: F.Column, n: int = 3) -> F.Column:
    """Lower-cased words plus character n-grams of the padded words, as one token array."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}]+", -1), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" ")))
    grams = F.flatten(
        F.transform(
            padded,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w) - n + 1, F.lit(1))), lambda i: F.substring(w, i, n)
            ),
        )
    )
    return F.concat(words, grams)


def language_pipeline() -> Pipeline:
    """Words and character trigrams, hashed, into a multinomial naive Bayes model."""
    indexer = StringIndexer(inputCol="lang", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb])


def train_language_model(posts: DataFrame) -> PipelineModel:
    """Fit the word and trigram naive Bayes pipeline on posts with a ``lang`` label."""
    return language_pipeline().fit(posts.select("lang", char_grams(F.col("text")).alias("tokens")))


def predict_language(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add the model's ``predicted`` language to posts with ``text``."""
    labels = model.stages[0].labels
    scored = model.transform(posts.withColumn("tokens", char_grams(F.col("text"))))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored)


def language_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on labelled posts whose id is not a multiple of 10, save the model, predict the rest."""
    posts = posts_table(_feed(spark, data_dir)).filter(F.col("lang").isin(LANGUAGES))
    train = posts.filter(F.col("id") % 10 != 0)
    held_out = posts.filter(F.col("id") % 10 == 0)
    model = train_language_model(train)
    path = model_dir or work_path(spark, "language_model")
    model.write().save(path)
    scored = predict_language(PipelineModel.load(path), held_out.select("id", "lang", "text"))
    return scored.select("id", "lang", "predicted")

