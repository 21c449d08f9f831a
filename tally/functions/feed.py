"""Column expressions that validate raw JSON feed lines and read typed post fields.

Validation is strict: a line is accepted only when it is exactly one JSON value
(nothing but white space around it) that is an object whose top-level
``text`` is a JSON string.  Spark's ``try_parse_json`` rejects single quotes,
NaN, comments and other lenient forms, but it stops reading after the first
complete value and ignores whatever follows.  Each line is therefore parsed
inside two arrays with different sentinels, ``[line,0]`` and ``[line,1]``:
both give a two-element array ending in their sentinel only when the line
holds a single value and no trailing text.  Objects with a repeated key are
valid JSON; the last value wins, as in strict JSON parsers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
MALFORMED = "malformed"
MISSING_TEXT = "missing_text"
NON_STRING_TEXT = "non_string_text"

# The default region box (west, south, east, north) and tracked term of the feed filter.
DEFAULT_BOX = (68.116667, 8.066667, 97.416667, 37.1)
DEFAULT_LANG = "en"
DEFAULT_TRACK = "#"


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(line: Column, sentinel: int) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f",{sentinel}]")))


def _single_value(wrapped: Column, sentinel: int) -> Column:
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    return (F.array_size(elements) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "int") == sentinel
    )


def parse_line(c: Column | str) -> Column:
    """The line as a VARIANT when it is exactly one valid JSON value, else null.

    Use :func:`with_parsed` on DataFrames: as a bare expression the parse is
    repeated wherever the optimizer inlines it, and whether an object may
    repeat a key is left to the session's setting.
    """
    line = _col(c)
    return _accept(_wrapped(line, 0), _wrapped(line, 1))


def _accept(first: Column, second: Column) -> Column:
    ok = _single_value(first, 0) & _single_value(second, 1)
    return F.when(F.coalesce(ok, F.lit(False)), F.try_variant_get(first, "$[0]", "variant"))


def with_parsed(df: DataFrame, column: str = "line", name: str = "_v") -> DataFrame:
    """Add the parsed line as a VARIANT column ``name`` (null unless exactly one valid JSON value).

    The two sentinel parses are produced by a generator over a one-element
    array.  Filters on columns derived from them cannot be pushed below a
    generator, so Catalyst never copies the parse into a predicate and each
    line is parsed once per sentinel.  Spark reads whether keys may repeat from
    the session when the job runs, so the session is set to allow it.
    """
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    line = F.col(column)
    wrapped = F.struct(_wrapped(line, 0).alias("_w0"), _wrapped(line, 1).alias("_w1"))
    parsed = df.select("*", F.inline(F.array(wrapped)))
    return parsed.withColumn(name, _accept(F.col("_w0"), F.col("_w1"))).drop("_w0", "_w1")


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at a JSON path (``STRING``, ``BIGINT``, ``OBJECT<...>``, ...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    """Whether a VARIANT holds a JSON object."""
    return F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))


def reject_reason(parsed: Column) -> Column:
    """'ok', 'malformed', 'missing_text' or 'non_string_text' for a parsed line."""
    text_type = json_type(parsed, "$.text")
    return (
        F.when(parsed.isNull(), F.lit(MALFORMED))
        .when(~is_object(parsed) | text_type.isNull(), F.lit(MISSING_TEXT))
        .when(text_type != "STRING", F.lit(NON_STRING_TEXT))
        .otherwise(F.lit(OK))
    )


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null (numbers are not cast)."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits 64 bits exactly, else null."""
    t = json_type(v, path)
    return F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(v, path, "bigint"))


def number_field(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    t = json_type(v, path)
    is_number = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | F.startswith(
        t, F.lit("DECIMAL")
    )
    return F.when(is_number, F.try_variant_get(v, path, "double"))


_WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
_CREATED_AT_SHAPE = r"^(Sun|Mon|Tue|Wed|Thu|Fri|Sat) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def parse_created_at(s: Column) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss +0000 yyyy`` (English names) as UTC; null if it does not fit.

    Spark's parser takes no day-of-week field, so the weekday is checked
    against the parsed date instead.
    """
    shaped = F.when(s.rlike(_CREATED_AT_SHAPE), s)
    ts = F.try_to_timestamp(F.substring(shaped, 5, 64), F.lit("MMM dd HH:mm:ss xx yyyy"))
    weekday = F.array_position(F.array(*[F.lit(d) for d in _WEEKDAYS]), F.substring(shaped, 1, 3))
    return F.when(F.dayofweek(utc_day(ts)) == weekday, ts)


def created_at(v: Column) -> Column:
    """created_at of a post as a UTC timestamp, null when missing or not in the feed's format."""
    return parse_created_at(string_field(v, "$.created_at"))


def in_box(lon: Column, lat: Column, box=DEFAULT_BOX) -> Column:
    """Inclusive bounding-box test; a null coordinate fails."""
    west, south, east, north = box
    return F.coalesce(lon.between(west, east) & lat.between(south, north), F.lit(False))


def post_filter(
    text: Column,
    lang: Column,
    lon: Column,
    lat: Column,
    want_lang: str | None = DEFAULT_LANG,
    box=DEFAULT_BOX,
    track: str | None = DEFAULT_TRACK,
    match: str = "all",
) -> Column:
    """Language, box and term filter over accepted posts.

    ``match='all'`` needs every given filter to hold; ``match='any'`` needs the
    language and either the box or the term.  Omitted filters (None) are skipped.
    """
    if match not in ("all", "any"):
        raise ValueError("match must be 'all' or 'any'")
    lang_ok = F.coalesce(lang == want_lang, F.lit(False)) if want_lang is not None else None
    box_ok = in_box(lon, lat, box) if box is not None else None
    track_ok = F.coalesce(text.contains(track), F.lit(False)) if track is not None else None
    if match == "all":
        tests = [t for t in (lang_ok, box_ok, track_ok) if t is not None]
        cond = F.lit(True)
        for t in tests:
            cond = cond & t
        return cond
    either = [t for t in (box_ok, track_ok) if t is not None]
    cond = either[0] if either else F.lit(True)
    for t in either[1:]:
        cond = cond | t
    return cond if lang_ok is None else (lang_ok & cond)
