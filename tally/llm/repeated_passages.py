"""Remove passages that occur earlier in the corpus, byte for byte.

A passage of ``LENGTH`` bytes is known by the smallest hash among its shorter windows (grams), so equal
passages are found under one key wherever they stand.  Neighbouring starts with one smallest hash form a
run.  Runs are posted under it; where a whole run occurs earlier, all its starts repeat, and one row says so.
A run that is alone under its key repeats nothing.  Only the first copies of runs that differ under one key are
still open: their bytes are cut out and searched again with the next, longer gram, at last start by start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import mix, running_hash, span_hash, text_blocks
from tally.session import staged
from tally.sources.files import read_table

LENGTH = 100
GRAMS = (40, 80, 94, 98, LENGTH)
BLOCK = 1 << 18


def _runs(data: np.ndarray, offsets: np.ndarray, gram: int) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, key, content hash and self-overlap of every run of a block."""
    starts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(starts)), starts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[text]
    sums, window = running_hash(data), LENGTH - gram + 1
    at = np.arange(len(data) - gram + 1)
    grams = span_hash(sums, at, at + gram)
    low, width = grams, 1
    while 2 * width <= window:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: len(grams) - window + 1], low[window - width :])[start]
    new = np.ones(len(low), bool)
    if window > 1:
        new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(low)))
    text, start, key = text[first], start[first], low[first]
    spans = count + window - 1
    place = np.cumsum(spans) - spans
    inside = np.arange(spans.sum()) + np.repeat(start - place, spans)
    overlaps = np.add.reduceat((grams[inside] == np.repeat(key, spans)).astype(np.int64), place) > 1
    content = mix(span_hash(sums, start, start + count - 1 + LENGTH) + count.astype(np.uint64))
    return text, start - offsets[text], count, key.view(np.int64), content.view(np.int64), overlaps


def _posted(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.column("place").to_numpy()
        for block in text_blocks(batch.column("text"), BLOCK):
            if np.diff(block.offsets).max() < LENGTH:
                continue
            text, start, *columns = _runs(block.data, block.offsets, gram)
            row = text + block.first
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    *(pa.array(c) for c in (places[row], places[row] + start, *columns)),
                ],
                names=["doc_id", "place", "start", "count", "key", "content", "overlaps"],
            )


def _merged(spans: pa.ListScalar, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what the spans cover within a text of this size."""
    if not spans.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, high = (spans.values.field(name).to_numpy() for name in ("start", "end"))
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.minimum(np.maximum.accumulate(high[order]), size)
    new = np.append(True, low[1:] > high[:-1])
    return low[new], high[np.append(new[1:], True)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the passages that start in the spans listed with each piece."""
    for batch in batches:
        listed, texts = batch.column("spans"), batch.column("text")
        row = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
        low, high = (listed.flatten().field(name).to_numpy() for name in ("start", "end"))
        order = np.lexsort((low, row))
        row, low, high = row[order], low[order], high[order]
        new = np.append(True, (row[1:] != row[:-1]) | (low[1:] > high[:-1]))[: len(row)]
        row, low, high = row[new], low[new], high[np.append(new[1:], True)[: len(high)]]
        start = low - batch.column("place").to_numpy()[row]
        pieces, current, data = [], -1, b""
        for k, a, b in zip(row.tolist(), start.tolist(), (start + high - low + LENGTH - 1).tolist()):
            if k != current:
                current, data = k, texts[k].as_py()
            pieces.append(data[a:b])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(low), pa.array(pieces, pa.binary())],
            names=["doc_id", "place", "text"],
        )


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            low, high = _merged(spans, len(data))
            edges = [0, *np.stack([low, high], axis=1).ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(low), kept))
        sizes = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *sizes, pa.array([r[3] for r in rows], pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _compared(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that occur earlier as a whole, and the starts still open in each piece."""
    firsts = staged(
        runs.groupBy("key", "content").agg(
            F.min(F.struct("doc_id", "start", "place", "count", "overlaps")).alias("first")
        ),
        "firsts",
    )
    later = (
        runs.join(firsts, ["key", "content"])
        .filter(F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start"))
        .select("doc_id", "start", (F.col("start") + F.col("count") - 1 + LENGTH).alias("end"))
    )
    mixed = firsts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", F.lit(True).alias("mixed"))
    still_open = (
        firsts.join(mixed, "key", "left")
        .filter("mixed OR first.overlaps")
        .groupBy("first.doc_id", "first.place")
        .agg(F.collect_list(F.expr("struct(first.start, first.start + first.count AS end)")).alias("spans"))
    )
    return later, still_open


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take out every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one; strings are judged on
    the texts as given.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left, which may
    begin or end inside a character).  A null text is empty.  Rows that share an id must share their text
    and lose the same; a row without an id loses nothing.
    """
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    pieces = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.lit(0).cast("bigint").alias("place"), F.col("text").cast("binary").alias("text")
    )
    repeated = []
    for gram in GRAMS:
        runs = pieces.mapInArrow(
            partial(_posted, gram=gram),
            f"doc_id {id_type}, place bigint, start bigint, count bigint, key bigint, content bigint, overlaps boolean",
        )
        if gram == GRAMS[0]:
            # Most runs of whole texts are alone.  They are made twice: keeping them would take more room than the texts.
            keys = runs.groupBy("key").agg(F.count("*").alias("n"), F.max("overlaps").alias("o")).filter("n > 1 OR o")
            runs = runs.join(staged(keys.select("key"), "keys"), "key")
        later, still_open = _compared(staged(runs, "runs"))
        repeated.append(staged(later, "repeated"))
        if gram < LENGTH:
            cut = pieces.join(still_open, ["doc_id", "place"])
            pieces = staged(cut.mapInArrow(_cut, f"doc_id {id_type}, place bigint, text binary"), "pieces")
    spans = reduce(DataFrame.unionByName, repeated).groupBy("doc_id")
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _without_spans, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
