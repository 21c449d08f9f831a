"""Column expressions for Kafka records: payload decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(c: Column | str) -> Column:
    """Binary payload to text; invalid bytes become U+FFFD per maximal subpart, null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(col.cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """Text to a UTF-8 binary payload."""
    col = F.col(c) if isinstance(c, str) else c
    return F.encode(col, "UTF-8")


def count_json(token: Column, count: Column) -> Column:
    """A ``{"hashtag": token, "count": n}`` JSON object as text."""
    return F.to_json(F.struct(token.alias("hashtag"), count.alias("count")))


def count_pair_text(token: Column, count: Column) -> Column:
    """The pair rendered as Spark renders a struct: ``{token, n}``."""
    return F.struct(token, count).cast("string")
