"""Column expressions that turn text into tokens.

All tokenisers return ``array<string>`` columns built from Spark's own string
and array functions without lambda functions, so they stay inside
whole-stage code generation (Spark evaluates higher-order functions such as
``transform`` row by row in interpreted mode).  The one exception is Unicode
NFC normalisation, which Spark lacks; it runs as an Arrow-batched pandas UDF
that only receives the lines holding non-ASCII text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A real hashtag: '#' plus a maximal run of letters, marks, numbers or underscores,
# where the '#' starts the text or follows a character outside that class (group 1).
HASHTAG_PATTERN = r"(?:^|[^\p{L}\p{M}\p{N}_])(#[\p{L}\p{M}\p{N}_]+)"

# An @mention: '@' plus ASCII letters, digits or underscores, not preceded by one of them (group 1).
MENTION_PATTERN = r"(?:^|[^A-Za-z0-9_])(@[A-Za-z0-9_]+)"

# A normalised word: a maximal run of Unicode letters, marks and numbers.
WORD_RUN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A '#'-token: a whole space-separated piece holding '#' (possessive, so long pieces never backtrack).
HASH_TOKEN_PATTERN = r"(?<![^ ])[^ #]*+#[^ ]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_split(c: Column | str, keep_empty: bool = False) -> Column:
    """Split on the space character U+0020 only; other white space stays inside pieces.

    With ``keep_empty`` every piece is kept, so a line with n spaces gives n + 1
    pieces and an empty line one empty piece; otherwise empty pieces are dropped.
    """
    pieces = F.split(_col(c), " ", -1)
    if keep_empty:
        return pieces
    return F.array_remove(pieces, "")


def lower_all(tokens: Column) -> Column:
    """Lower-case every element of an array of strings that hold no U+0020 space.

    The elements are joined by spaces, lower-cased in one call and split again;
    a space is neither cased nor case-ignorable, so context-dependent mappings
    such as the final sigma come out as for each element alone.
    """
    joined = F.split(F.lower(F.array_join(tokens, " ")), " ", -1)
    return F.when(F.size(tokens) > 0, joined).otherwise(tokens)


def regex_split(c: Column | str, pattern: str = r"\W+") -> Column:
    """Split on a Java regular expression; the default splits on runs of non-word characters.

    With the default, '#' and accented letters are separators, so no piece
    ever holds a '#'; use :func:`hashtags` to find tags.
    """
    return F.split(_col(c), pattern, -1)


def drop_last_char(c: Column | str) -> Column:
    """The string without its last character (empty stays empty)."""
    col = _col(c)
    return F.substring(col, F.lit(1), F.greatest(F.length(col) - 1, F.lit(0)))


def hashtags(c: Column | str) -> Column:
    """Real hashtags of a text, lower-cased, every occurrence kept (null text gives null)."""
    return lower_all(F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1))


def hash_tokens(c: Column | str) -> Column:
    """Space-split pieces that contain '#' anywhere, lower-cased ('C#', 'a#b', '#tag,' all count)."""
    return lower_all(F.regexp_extract_all(_col(c), F.lit(HASH_TOKEN_PATTERN), 0))


def mentions(c: Column | str) -> Column:
    """@mentions of ASCII account names, lower-cased, every occurrence kept."""
    return lower_all(F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 1))


def _nfc_batch(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None or unicodedata.is_normalized("NFC", v):
            return None
        return unicodedata.normalize("NFC", v)

    return s.map(one)


_nfc_udf = F.pandas_udf(_nfc_batch, StringType())


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column.

    ASCII strings are already in NFC, so they reach the Python worker as nulls
    and cost nothing to transfer; the UDF also answers null for strings already
    in NFC, and the original value is kept in both cases.
    """
    col = _col(c)
    needs_check = F.when(F.length(col) != F.octet_length(col), col)
    return F.coalesce(_nfc_udf(needs_check), col)


def normalized_words(c: Column | str) -> Column:
    """NFC, then maximal runs of letters, marks and numbers, each lower-cased."""
    return lower_all(F.regexp_extract_all(nfc(c), F.lit(WORD_RUN_PATTERN), 0))


def consecutive_pairs(tokens: Column) -> Column:
    """Pairs of neighbouring elements of an array as ``struct(first, second)``."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice(tokens, 1, n), F.slice(tokens, 2, n))
    return zipped.cast("array<struct<first:string,second:string>>")


def replace_line_breaks(c: Column | str) -> Column:
    """Replace every line break (CR LF, LF or CR) by one space."""
    return F.regexp_replace(_col(c), r"\r\n|\r|\n", " ")


__all__ = [
    "HASHTAG_PATTERN",
    "HASH_TOKEN_PATTERN",
    "lower_all",
    "MENTION_PATTERN",
    "WORD_RUN_PATTERN",
    "space_split",
    "regex_split",
    "drop_last_char",
    "hashtags",
    "hash_tokens",
    "mentions",
    "nfc",
    "normalized_words",
    "consecutive_pairs",
    "replace_line_breaks",
]
