"""Text jobs over lines of text files: word counts, rankings, n-grams and file statistics.

Each job has a transformation that takes any DataFrame of lines (a text file
read, a table column or a stream) and a table job ``name(spark, data_dir)``
that applies it to the ``prose_lines`` table of a data folder.  Words are the
pieces between U+0020 spaces; the normalised jobs use Unicode word runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import consecutive_pairs, normalized_words, space_split
from tally.operators.counting import count_tokens, top_k, top_k_per_group
from tally.operators.sketches import approx_distinct, heavy_hitters
from tally.session import staged
from tally.sources.files import read_csv_schema, read_table

TABLE = "prose_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, spread_narrow=True)


# ---------------------------------------------------------------- transformations


def word_counts(lines: DataFrame, column: str = "line", keep_empty: bool = False) -> DataFrame:
    """``(word, count)`` over every line; with ``keep_empty`` the empty piece is a word too."""
    return count_tokens(lines, space_split(F.col(column), keep_empty=keep_empty), "word")


def ranked_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, word, count)``: the k most frequent words, ties by word."""
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)


def bigrams(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(first, second, count)`` of neighbouring words within a line."""
    pairs = lines.select(F.explode(consecutive_pairs(space_split(F.col(column)))).alias("p"))
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).count()


def normalized_word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, count)`` of NFC, lower-cased letter/mark/number runs."""
    return count_tokens(lines, normalized_words(F.col(column)), "word")


def file_words(lines: DataFrame, column: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(file_name, word, n)``: normalised word occurrences per file."""
    words = lines.select(file_col, F.explode(normalized_words(F.col(column))).alias("word"))
    return words.groupBy(file_col, "word").agg(F.count("*").alias("n"))


def doc_frequency(lines: DataFrame, column: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(word, n_files, n_occurrences)`` over normalised words."""
    per_file = file_words(lines, column, file_col)
    return per_file.groupBy("word").agg(
        F.count("*").alias("n_files"), F.sum("n").cast("bigint").alias("n_occurrences")
    )


def inverted_index(lines: DataFrame, column: str = "line", file_col: str = "file_name", line_col: str = "line_no", part_lines: int = 4096) -> DataFrame:
    """``(word, file_name, n_occurrences, line_nos)``: where every normalised word stands, line numbers ascending.

    The line numbers of a word in a file are gathered in parts of ``part_lines`` lines, on many tasks, and then joined, so a
    very common word in a very long file is never sorted in one go.
    """
    words = lines.select(file_col, line_col, F.explode(normalized_words(F.col(column))).alias("word"))
    part = F.floor(F.col(line_col) / part_lines).alias("part")
    parts = words.groupBy("word", file_col, part).agg(F.count("*").alias("n"), F.array_sort(F.collect_set(line_col)).alias("line_nos"))
    in_order = F.array_sort(F.collect_list(F.struct("part", "line_nos")))
    joined = parts.groupBy("word", file_col).agg(F.sum("n").alias("n_occurrences"), in_order.alias("parts"))
    return joined.select("word", file_col, "n_occurrences", F.flatten("parts.line_nos").alias("line_nos"))


def word_lines(index: DataFrame, query: str) -> DataFrame:
    """``(file_name, line_nos)``: the lines that hold every word of a query, from the index."""
    words = F.array_distinct(normalized_words(F.lit(query)))
    wanted = [row.word for row in index.sparkSession.range(1).select(F.explode(words).alias("word")).collect()]
    found = index.filter(F.col("word").isin(wanted)).groupBy("file_name").agg(F.collect_list("line_nos").alias("lists"))
    common = F.aggregate(F.slice("lists", 2, len(wanted)), F.get("lists", 0), F.array_intersect)
    return found.filter(F.size("lists") == len(wanted)).select("file_name", common.alias("line_nos")).filter(F.size("line_nos") > 0)


def tfidf_top(lines: DataFrame, k: int = 10, column: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(file_name, rank, word, score)``: the k highest tf-idf words of every file.

    Per-file counts are checkpointed once and feed the lengths, the document
    frequencies and the scores.  The number of documents enters as a scalar subquery, so no row is
    broadcast or cross-joined to attach it; a file holds a word exactly when
    one of its lines holds a letter, mark or number, so that count needs no
    tokenising.
    """
    per_file = staged(file_words(lines, column, file_col), "file-words")
    has_word = F.col(column).rlike(r"[\p{L}\p{M}\p{N}]")
    n_docs = lines.filter(has_word).select(F.count_distinct(file_col)).scalar()
    file_len = per_file.groupBy(file_col).agg(F.sum("n").alias("_len"))
    df = staged(per_file.groupBy("word").agg(F.count("*").alias("_df")), "word-files")
    scored = (
        per_file.join(df, "word")
        .join(file_len, file_col)
        .select(
            file_col,
            "word",
            ((F.col("n") / F.col("_len")) * F.ln(n_docs / F.col("_df"))).alias("score"),
        )
    )
    top = top_k_per_group(scored, [file_col], [F.col("score").desc(), F.col("word").asc()], k)
    return top.select(file_col, "rank", "word", "score")


def repeated_lines(lines: DataFrame, column: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(line, n_rows, n_files)`` for space-trimmed, non-empty lines on two or more rows."""
    trimmed = lines.select(F.trim(F.col(column)).alias("line"), F.col(file_col).alias("_f")).filter(
        F.col("line") != ""
    )
    per_file = trimmed.groupBy("line", "_f").agg(F.count("*").alias("_n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").alias("n_files"))
        .filter(F.col("n_rows") >= 2)
    )


def text_stats(lines: DataFrame, column: str = "line", file_col: str = "file_name") -> DataFrame:
    """``(file_name, n_lines, n_empty, n_words, n_chars)`` per file."""
    line = F.col(column)
    return lines.groupBy(file_col).agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(line == "", 1)).alias("n_empty"),
        F.coalesce(F.sum(F.size(space_split(line))), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.length(line)), F.lit(0)).cast("bigint").alias("n_chars"),
    )


# ---------------------------------------------------------------- table jobs


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words are the U+0020-separated pieces of each line, case and punctuation kept."""
    return word_counts(_lines(spark, data_dir))


def word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw split: empty pieces from doubled, edge spaces and empty lines count as ''."""
    return word_counts(_lines(spark, data_dir), keep_empty=True)


def csv_record_words(records: DataFrame, column: str = "line") -> DataFrame:
    """Word count over lines that were read as one-column CSV records (null records give nothing)."""
    return word_counts(records.filter(F.col(column).isNotNull()), column)


def word_count_csv(spark: SparkSession, path: str) -> DataFrame:
    """Word count of text files read as headerless one-column CSV records.

    Text after an unquoted comma is lost and quoted commas stay; use
    :func:`word_count` to count whole lines.
    """
    return csv_record_words(read_csv_schema(spark, path, "line string"))


def word_count_csv_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count with every line first parsed as a one-column headerless CSV record."""
    records = _lines(spark, data_dir).select(F.from_csv(F.col("line"), "line string").getField("line").alias("line"))
    return csv_record_words(records)


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ranked by count then word and numbered."""
    return ranked_words(word_count(spark, data_dir), k)


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of neighbouring word pairs within a line."""
    return bigrams(_lines(spark, data_dir))


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of NFC, lower-cased letter/mark/number runs."""
    return normalized_word_counts(_lines(spark, data_dir))


def word_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised word: files containing it and total occurrences."""
    return doc_frequency(_lines(spark, data_dir))


def word_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every normalised word, the files and lines that hold it."""
    return inverted_index(_lines(spark, data_dir))


def tfidf_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten highest tf-idf normalised words of every file."""
    return tfidf_top(_lines(spark, data_dir), k)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-trimmed lines found on two or more rows, with rows and files."""
    return repeated_lines(_lines(spark, data_dir))


def file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, empty lines, words and characters."""
    return text_stats(_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(approx_words, n_tokens)``: a HyperLogLog estimate of distinct words and the exact token count."""
    words = _lines(spark, data_dir).select(F.explode(space_split(F.col("line"))).alias("word"))
    return words.agg(
        approx_distinct(F.col("word"), 16).alias("approx_words"), F.count("*").alias("n_tokens")
    )


def approx_top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """``(word, approx_count)``: up to n heavy-hitter words from a mergeable Misra-Gries summary."""
    words = _lines(spark, data_dir).select(F.explode(space_split(F.col("line"))).alias("word"))
    summary = heavy_hitters(words, "word", capacity=4000)
    return top_k(summary, [F.col("approx_count").desc(), F.col("word").asc()], n, rank_col=None).select(
        "word", "approx_count"
    )


# ---------------------------------------------------------------- DuckDB statements of the results

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines)
WHERE word <> ''
GROUP BY word
"""

WORD_COUNT_KEEP_EMPTY_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM prose_lines)
GROUP BY word
"""

TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (""" + WORD_COUNT_SQL + """)
ORDER BY count DESC, word
LIMIT 20
"""

BIGRAM_COUNTS_SQL = """
WITH t AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS w FROM prose_lines),
p AS (SELECT w, unnest(range(1, len(w))) AS i FROM t WHERE len(w) > 1)
SELECT w[i] AS first, w[i + 1] AS second, count(*) AS count
FROM p GROUP BY 1, 2
"""

DUPLICATE_LINES_SQL = """
SELECT trim(line, ' ') AS line, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
FROM prose_lines
WHERE trim(line, ' ') <> ''
GROUP BY 1
HAVING count(*) >= 2
"""

FILE_TEXT_STATS_SQL = """
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (WHERE line = '') AS n_empty,
       CAST(sum(len(list_filter(string_split(line, ' '), lambda x: x <> ''))) AS BIGINT) AS n_words,
       CAST(sum(length(line)) AS BIGINT) AS n_chars
FROM prose_lines
GROUP BY file_name
"""
