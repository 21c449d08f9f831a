"""Find documents that hold benchmark passages, by greedy string tiling.

Word windows shared with an item are the seeds that pair it with a document.  For each pair the
longest match of unmarked words is marked, again and again, down to a few words.  The share of the item
that is marked counts, so passages in another order are found too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import IS_MARK, shingles, split_words, text_blocks
from tally.sources.files import read_table

SEED_WORDS = 5
TILE_WORDS = 3
BLOCK_ITEM_BYTES = 8 << 20


class Items(NamedTuple):
    """A block of benchmark items: ids, windows of each for tiling, and all seeds with their items.

    The windows are also there sorted, with the place of each among the words of all items.
    """

    ids: np.ndarray
    words: np.ndarray
    tiles: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    windows: np.ndarray
    window_place: np.ndarray


def _ranges(low: np.ndarray, number: np.ndarray) -> np.ndarray:
    """All places of ranges given by their starts and lengths."""
    return np.arange(number.sum()) + np.repeat(low - np.cumsum(number) + number, number)


def index_items(ids: list[int], texts: list[str]) -> Items:
    tiles, seeds, owners, counts = [], [], [], []
    for first, block in ((b.first, b) for b in text_blocks(pa.array(texts, pa.large_string()))):
        n = len(block.offsets) - 1
        words = split_words(block, lower=True, breaks=IS_MARK)
        hashes, owner = shingles(words, TILE_WORDS, n, short=False)
        tiles += np.split(hashes, np.searchsorted(owner, np.arange(1, n)))
        hashes, owner = shingles(words, SEED_WORDS, n, short=False)
        seeds.append(hashes)
        owners.append(owner + first)
        counts.append(np.bincount(words.text, minlength=n))
    seeds, owners = np.concatenate(seeds), np.concatenate(owners)
    order, words = np.argsort(seeds, kind="stable"), np.concatenate(counts)
    windows = np.concatenate(tiles)
    places = _ranges(np.cumsum(words) - words, np.array([len(t) for t in tiles]))
    by_hash = np.argsort(windows, kind="stable")
    return Items(np.array(ids, np.int64), words, tiles, seeds[order], owners[order], windows[by_hash], places[by_hash])


def tiled_words(item: np.ndarray, text: np.ndarray, least: int = TILE_WORDS) -> int:
    """Words of the item under the longest non-overlapping matches with the text.

    Both are given as rolling hashes of every window of ``least`` words.
    """
    order = np.argsort(text, kind="stable")
    low = np.searchsorted(text[order], item, side="left")
    number = np.searchsorted(text[order], item, side="right") - low
    at_item = np.repeat(np.arange(len(item)), number)
    at_text = order[_ranges(low, number)]
    diagonal = at_text - at_item
    runs = np.lexsort((at_item, diagonal))
    at_item, at_text, diagonal = at_item[runs], at_text[runs], diagonal[runs]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (np.diff(diagonal) != 0) | (np.diff(at_item) != 1)
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(runs))) + least - 1
    matches = [(-int(n), int(i), int(j)) for n, i, j in zip(lengths, at_item[first], at_text[first])]
    heapq.heapify(matches)
    item_free, text_free = np.ones(len(item) + least - 1, bool), np.ones(len(text) + least - 1, bool)
    marked = 0
    while matches:
        size, i, j = heapq.heappop(matches)
        free = item_free[i : i - size] & text_free[j : j - size]
        if free.all():
            item_free[i : i - size] = text_free[j : j - size] = False
            marked -= size
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]])))
        for a, b in edges.reshape(-1, 2):
            if b - a >= least:
                heapq.heappush(matches, (int(a - b), i + int(a), j + int(a)))
    return marked


def _best_item(items: Items, candidates: np.ndarray, text: np.ndarray) -> tuple[int, float]:
    """The candidate that the text covers most, the first of equals, and the share of its words.

    No tiling marks more than the words under shared windows.  Candidates come in the order of that bound, and the rest is
    left out once it can't win, so a phrase that all items share costs a count and not a tiling for each.
    """
    hashes = np.unique(text)
    low = np.searchsorted(items.windows, hashes, side="left")
    shared = items.window_place[_ranges(low, np.searchsorted(items.windows, hashes, side="right") - low)]
    places = np.unique(shared[:, None] + np.arange(TILE_WORDS))
    owners = np.searchsorted(np.cumsum(items.words), places, side="right")
    most = np.bincount(owners, minlength=len(items.words))[candidates] / items.words[candidates]
    best, share = -1, 0.0
    for k in np.lexsort((candidates, -most)):
        item = int(candidates[k])
        if most[k] < share or (most[k] == share and item > best):
            break
        covered = tiled_words(items.tiles[item], text) / items.words[item]
        if covered > share or (covered == share and item < best):
            best, share = item, covered
    return best, share


def _overlaps(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            n = len(block.offsets) - 1
            words = split_words(block, lower=True, breaks=IS_MARK)
            hashes, owner = shingles(words, SEED_WORDS, n, short=False)
            low = np.searchsorted(items.seeds, hashes, side="left")
            number = np.searchsorted(items.seeds, hashes, side="right") - low
            hit = np.flatnonzero(number)
            best, share = np.full(n, -1), np.zeros(n)
            if len(hit):
                tiles, tile_owner = shingles(words, TILE_WORDS, n, short=False)
                for seeds in np.split(hit, np.flatnonzero(np.diff(owner[hit])) + 1):
                    text = owner[seeds[0]]
                    candidates = np.unique(items.seed_item[_ranges(low[seeds], number[seeds])])
                    a, b = np.searchsorted(tile_owner, [text, text + 1])
                    best[text], share[text] = _best_item(items, candidates, tiles[a:b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(block.first, n),
                    pa.array(np.append(items.ids, 0)[best], pa.int64(), mask=best < 0),
                    pa.array(share),
                ],
                names=["doc_id", "item_id", "coverage"],
            )


def _item_blocks(items: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, each read by itself."""
    ids, texts, size = [], [], 0
    for row in items.filter("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= BLOCK_ITEM_BYTES:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield index_items(ids, texts)


def benchmark_overlap(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The benchmark item that each document covers most, and whether that makes it contaminated.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Words are runs of letters and
    digits, without case.  Returns ``doc_id``, ``item_id`` (null: none shares five words in a row),
    ``coverage`` (share of the item's words) and ``contaminated`` (``threshold`` or more), one row per
    row of ``docs``.  Items under five words match nothing; null texts hold nothing.  The benchmark goes to
    the executors in blocks of bounded size; each block is matched with all documents.
    """
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id bigint, coverage double"
    spark, found = docs.sparkSession, []
    for block in _item_blocks(items.select("item_id", "text")):
        shared = spark.sparkContext.broadcast(block)
        found.append(texts.mapInArrow(lambda batches, shared=shared: _overlaps(batches, shared.value), schema))
    if not found:
        result = texts.select("doc_id", F.lit(None).cast("bigint").alias("item_id"), F.lit(0.0).alias("coverage"))
    elif len(found) == 1:
        result = found[0]
    else:
        every = found[0]
        for more in found[1:]:
            every = every.unionByName(more)
        best = every.groupBy("doc_id").agg(F.max(F.struct("coverage", "item_id")).alias("best"))
        result = (
            texts.select("doc_id").alias("d").join(best.alias("b"), F.expr("d.doc_id <=> b.doc_id"))
            .select("d.doc_id", "b.best.item_id", "b.best.coverage")
        )
    return result.withColumn("contaminated", F.col("coverage") >= threshold)


def benchmark_overlap_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
