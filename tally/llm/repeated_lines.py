"""Quality rules, with lines removed that many documents of one host share.

One pass over the texts measures each document and hashes its normalised lines.  Lines are counted by
distinct documents per host; those above the limits are boilerplate.  A document that loses too
much of its text with them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import IS_MARK, IS_SPACE, mix, running_hash, span_hash, split_words, text_blocks
from tally.session import staged
from tally.sources.files import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
ONE_DIGIT = np.arange(256, dtype=np.uint8)
ONE_DIGIT[48:58] = 48
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in the same text, and which have an earlier one."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    either, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    either[order[1:]] = same
    either[order[:-1]] |= same
    return either, later


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            n, data = len(block.offsets) - 1, block.data
            words = split_words(block)
            count = np.bincount(words.text, minlength=n)
            of_byte = np.repeat(np.arange(n), np.diff(block.offsets))
            chars = np.bincount(of_byte[~IS_SPACE[data] & ((data & 0xC0) != 0x80)], minlength=n)
            symbols = np.bincount(of_byte[IS_SYMBOL[data]], minlength=n)

            windows = np.flatnonzero(words.text[:-2] == words.text[2:]) if len(words.text) > 2 else np.zeros(0, int)
            h = words.hash
            three = mix(h[windows] + np.uint64(3) * h[windows + 1] + np.uint64(7) * h[windows + 2])
            twice = windows[_repeated(three, words.text[windows])[0]]
            covered = np.unique(np.concatenate([twice, twice + 1, twice + 2]))
            repeated = np.bincount(words.text[covered], minlength=n)

            breaks = np.flatnonzero(data == 10)
            start = np.union1d(block.offsets[:-1], breaks + 1)
            start = start[start < len(data)]
            end = np.append(start[1:], len(data))[: len(start)]
            end = end - (data[end - 1] == 10)
            line_words = np.bincount(np.searchsorted(start, words.start, side="right") - 1, minlength=len(start))
            full = np.flatnonzero(line_words)
            line_text = np.searchsorted(block.offsets, start[full], side="right") - 1
            exact = span_hash(running_hash(data), start[full], end[full])
            duplicates = np.bincount(line_text[_repeated(exact, line_text)[1]], minlength=n)

            plain = split_words(block._replace(data=ONE_DIGIT[data]), lower=True, breaks=IS_MARK)
            line = np.searchsorted(start, plain.start, side="right") - 1
            first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, int)
            place = (np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))).astype(np.uint64)
            total = np.add.reduceat(mix(plain.hash + place), first) if len(first) else np.zeros(0, np.uint64)
            line = line[first]
            owner = np.searchsorted(block.offsets, start[line], side="right") - 1
            first_line = np.searchsorted(start, block.offsets[:-1])
            lines = pa.StructArray.from_arrays(
                [
                    pa.array((line - first_line[owner]).astype(np.int32)),
                    pa.array(total.view(np.int64)),
                    pa.array(line_words[line].astype(np.int64)),
                ],
                names=["at", "line", "words"],
            )
            parts = pa.array(np.searchsorted(owner, np.arange(n + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name).slice(block.first, n) for name in ("doc_id", "source")),
                    *(pa.array(m.astype(np.int64)) for m in (count, chars, symbols, duplicates, repeated)),
                    pa.ListArray.from_arrays(parts, lines),
                ],
                names=["doc_id", "source", *MEASURES, "lines"],
            )


def judge_documents(docs: DataFrame, least: int = 10, share: float = 0.5, left: float = 0.5) -> DataFrame:
    """Measure every document, find the lines its host repeats, and say whether it is worth keeping.

    A line is repeated if at least ``least`` documents of its ``source`` hold it, however many the source has.  In
    small sources three documents are enough if they are more than ``share`` of all.  Letter case, digits and
    punctuation don't count.  ``removed_lines`` has the numbers of such lines,
    from 0; ``without_lines`` takes them out.  ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows.  ``kept``: not so, and at least ``left`` of the words remain.  Null texts are empty; rows
    without a source are one host.
    """
    types = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", "source")}
    schema = f"doc_id {types['doc_id']}, source {types['source']}, {', '.join(f'{m} bigint' for m in MEASURES)}"
    rows = docs.select("doc_id", "source", "text").mapInArrow(
        _measured, f"{schema}, lines array<struct<at:int,line:bigint,words:bigint>>"
    )
    measured = staged(rows.withColumn("row", F.monotonically_increasing_id()), "lines").withColumn(
        "host", F.coalesce(F.col("source").cast("string"), F.lit(""))
    )
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"))
    repeated = staged(
        measured.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min(least, 3))
        .join(hosts, "host")
        .filter((F.col("n") >= least) | (F.col("n") > share * F.col("documents")))
        .select("host", "line"),
        "repeated",
    )
    removed = (
        measured.select("row", "host", F.inline("lines"))
        .join(repeated, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.sort_array(F.collect_list("at")).alias("removed_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.coalesce("removed_words", F.lit(0))
    return measured.join(removed, "row", "left").select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & (F.col("n_words") - lost >= left * F.col("n_words"))).alias("kept"),
        lost.alias("removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, at: ~F.array_contains(removed, at)), "\n")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of all documents, and which to keep once repeated lines are gone."""
    return judge_documents(read_table(spark, data_dir, "documents"))
