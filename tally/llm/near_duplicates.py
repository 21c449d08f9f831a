"""Near-duplicate documents by a join on MinHash signature coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` minima and is posted under each
(coordinate, value) pair.  Values that only one set has cannot collide and are skipped; a set left
with fewer collisions than the match threshold has no partner.  Of the others only the rarest
postings are read, just enough that two signatures above the threshold must meet in one of them.

A posting list is not expanded into pairs.  Each member is compared with the list's most connected
member, and links are confirmed on full shingle sets.  Lists whose members then lie in one
component are done.  The sets of the other lists go through an exact prefix join, in which the
position and size of the first common shingle rule out nearly all pairs that lie in different
components without being similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import distinct_per_text, mix, shingles, split_words, text_blocks
from tally.operators.graph import component_stars
from tally.session import staged
from tally.sources.files import read_table

COORDINATES = 64


def match_threshold(similarity: float, coordinates: int = COORDINATES) -> int:
    """Matches that a pair of this similarity misses about once in 100,000 times."""
    spread = math.sqrt(coordinates * similarity * (1 - similarity))
    return max(1, math.floor(coordinates * similarity - 4.3 * spread))


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, distinct shingles and their offsets, for each block of a batch."""
    for block in text_blocks(batch.column("text")):
        texts = len(block.offsets) - 1
        hashes, owner = shingles(split_words(block, lower=True), words, texts)
        yield block.first, *distinct_per_text(hashes, owner, texts)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    keys = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first, hashes, offsets in _sets(batch, words):
            texts = len(offsets) - 1
            some = np.flatnonzero(offsets[1:] > offsets[:-1])
            minima = np.zeros((texts, COORDINATES), dtype=np.int64)
            total, mixed = np.zeros(texts, np.uint64), np.zeros(texts, np.uint64)
            if len(some):
                for k, key in enumerate(keys):
                    low = np.minimum.reduceat(((hashes * key) >> np.uint64(32)).astype(np.uint32), offsets[some])
                    minima[some, k] = low.astype(np.int64) * COORDINATES + k
                total[some] = np.add.reduceat(hashes, offsets[some])
                mixed[some] = np.bitwise_xor.reduceat(mix(hashes), offsets[some])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, texts),
                    pa.array(np.diff(offsets).astype(np.int64)),
                    pa.array(total.view(np.int64)),
                    pa.array(mixed.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(texts + 1, dtype=np.int32) * COORDINATES, minima.ravel()),
                ],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "signature"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, offsets in _sets(batch, words):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(offsets) - 1),
                    pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64)),
                ],
                names=["doc_id", "shingles"],
            )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, matches: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose signatures match often enough and whose full sets are similar."""
    side = lambda end: sets.select(*(F.col(c).alias(f"{end}_{c}") for c in ("doc_id", "collisions", "shingles")))
    common = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    either = F.size("src_shingles") + F.size("dst_shingles") - common
    return (
        pairs.join(side("src"), F.col("src") == F.col("src_doc_id"))
        .join(side("dst"), F.col("dst") == F.col("dst_doc_id"))
        .filter(F.size(F.array_intersect("src_collisions", "dst_collisions")) >= matches)
        .filter(100 * common >= percent * either)
        .select("src", "dst")
    )


def _remaining_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that may still be similar, from rare shingles first.

    Sets of sizes a and b at the limit share at least (a + b) * percent / (100 + percent) shingles.  With
    shingles in one order from rare to frequent, the first common one stands early enough in both
    for that many to follow.
    """
    share = percent / (100.0 + percent)
    rows = sets.select("doc_id", "component", F.explode("shingles").alias("shingle"))
    common = staged(rows.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1"), "shingles")
    size = F.size("shingles")
    ordered = (
        rows.join(common, "shingle")
        .groupBy("doc_id", "component")
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
        .join(sets.select("doc_id", size.alias("size")), "doc_id")
        .withColumn("alone", F.col("size") - F.size("common"))
        .withColumn("read", (F.col("size") - F.ceil(F.col("size") * percent / 100.0 - 1e-9) + 1 - F.col("alone")).cast("int"))
        .filter("read > 0")
        .select("doc_id", "component", "size", "alone", F.posexplode(F.slice("common", 1, F.col("read"))))
        .select("doc_id", "component", "size", F.col("col.shingle"), (F.col("size") - F.col("alone") - F.col("pos")).alias("left"))
    )
    entries = staged(ordered, "prefixes")
    lists = staged(
        entries.groupBy("shingle")
        .agg(F.min("size").alias("least"), F.min("component").alias("_a"), F.max("component").alias("_b"))
        .filter("_a < _b")
        .select("shingle", "least"),
        "lists",
    )
    partner = F.greatest("least", F.ceil(F.col("size") * percent / 100.0 - 1e-9))
    open_entries = staged(
        entries.join(lists, "shingle").filter(F.col("left") >= share * (F.col("size") + partner) - 1e-6).drop("least"),
        "entries",
    )
    a, b = open_entries.alias("a"), open_entries.alias("b")
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component"))
            & (F.least("a.left", "b.left") >= share * (F.col("a.size") + F.col("b.size")) - 1e-6))
        .select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have at least this Jaccard similarity.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept`` (true for
    that document).  Letters A to Z count as lower case.  A text with fewer words is one shingle; a null or
    wordless text has none and links with nothing.  Rows that share an id are one document.  A row
    without an id is kept and has no component.
    """
    percent, matches = round(100 * similarity), match_threshold(similarity)
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = staged(
        texts.mapInArrow(
            lambda batches: _signatures(batches, words),
            f"doc_id {id_type}, n_shingles bigint, set_sum bigint, set_xor bigint, signature array<bigint>",
        ),
        "signatures",
    )
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = staged(
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature")),
        "classes",
    )
    postings = classes.select(F.col("first_id").alias("doc_id"), F.explode("signature").alias("posting"))
    shared = staged(postings.groupBy("posting").agg(F.count("*").alias("n")).filter("n > 1"), "postings")
    candidates = staged(
        postings.join(shared, "posting")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("collisions"))
        .filter(F.size("collisions") >= matches),
        "candidates",
    )
    entries = staged(
        candidates.select(
            "doc_id",
            F.size("collisions").alias("weight"),
            F.explode(F.slice("collisions.posting", 1, F.size("collisions") - matches + 1)).alias("posting"),
        ),
        "entries",
    )
    hubs = staged(
        entries.groupBy("posting")
        .agg(F.count("*").alias("n"), F.max_by("doc_id", F.struct("weight", "doc_id")).alias("hub"))
        .filter("n > 1")
        .select("posting", "hub"),
        "hubs",
    )
    spokes = (
        entries.join(hubs, "posting")
        .filter(F.col("doc_id") != F.col("hub"))
        .select(F.least("doc_id", "hub").alias("src"), F.greatest("doc_id", "hub").alias("dst"))
        .distinct()
    )
    sets = staged(
        texts.join(candidates.select("doc_id"), "doc_id", "left_semi")
        .mapInArrow(lambda batches: _full_sets(batches, words), f"doc_id {id_type}, shingles array<bigint>")
        .join(candidates.select("doc_id", F.col("collisions.posting").alias("collisions")), "doc_id"),
        "sets",
    )
    links = staged(_confirmed(spokes, sets, percent, matches), "links")
    stars = component_stars(links)

    labelled = entries.join(stars, entries.doc_id == stars.node, "left").select(
        "doc_id", "posting", F.coalesce("component", "doc_id").alias("component")
    )
    undecided = (
        labelled.groupBy("posting")
        .agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
        .filter("_a < _b")
        .select("posting")
    )
    open_docs = staged(labelled.join(undecided, "posting").select("doc_id", "component").distinct(), "open")
    open_sets = staged(sets.join(open_docs, "doc_id"), "open-sets")
    more = staged(_confirmed(_remaining_pairs(open_sets, percent), open_sets, percent, matches), "more")

    copies = (
        signed.join(classes.select(*same_set, "first_id"), same_set)
        .filter(F.col("doc_id") != F.col("first_id"))
        .select(F.col("first_id").alias("src"), F.col("doc_id").alias("dst"))
    )
    joined = component_stars(
        stars.select(F.col("component").alias("src"), F.col("node").alias("dst")).unionByName(more).unionByName(copies)
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(joined, signed.doc_id == joined.node, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 85 % of their three-word shingles in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, similarity=0.85)
