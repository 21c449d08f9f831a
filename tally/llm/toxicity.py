"""Toxicity scores from a classifier chain over hashed words.

Categories are predicted in order.  Each has a linear model that also sees the probabilities of the
categories before it; in training those are out-of-fold predictions, so a later model learns from
probabilities as uncertain as it will meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.words import IS_MARK, distinct_per_text, split_words, text_blocks
from tally.sources.files import read_table

MAX_LABELLED = 5000
BUCKETS = 1 << 18
FOLDS = 3
MIN_DOCUMENTS = 5
MIN_DEVIATION = 5.0
SHRINK = 1e-4


class Link(NamedTuple):
    """One category's model: weights of hashed words, of earlier probabilities, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word buckets and offsets of each text's part, for every block; a word counts once."""
    for block in text_blocks(texts):
        n = len(block.offsets) - 1
        words = split_words(block, lower=True, breaks=IS_MARK)
        hashes, offsets = distinct_per_text(words.hash % np.uint64(BUCKETS), words.text, n)
        yield block.first, hashes.astype(np.int64), offsets


def _predict(link: Link, buckets: np.ndarray, offsets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(link.words[buckets])])
    score = sums[offsets[1:]] - sums[offsets[:-1]] + earlier @ link.earlier + link.bias
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _telling(buckets: np.ndarray, owner: np.ndarray, goal: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Words whose count in the class is far from what their total count predicts, in standard deviations."""
    total = np.bincount(buckets, used[owner], minlength=BUCKETS)
    inside = np.bincount(buckets, (used & goal)[owner], minlength=BUCKETS)
    share = (used & goal).sum() / max(1, used.sum())
    return np.abs(inside - share * total) > MIN_DEVIATION * np.sqrt(share * (1 - share) * total + 1e-9)


def _fit(buckets: np.ndarray, offsets: np.ndarray, earlier: np.ndarray, goal: np.ndarray, used: np.ndarray, rounds: int = 80) -> Link:
    """Logistic regression by Adam with both classes weighted alike; rows outside ``used`` don't count."""
    owner = np.repeat(np.arange(len(goal)), np.diff(offsets))
    weight = np.where(goal, 0.5 / max(1, (goal & used).sum()), 0.5 / max(1, (~goal & used).sum())) * used
    link = Link(np.zeros(BUCKETS), np.zeros(earlier.shape[1]), 0.0)
    telling = _telling(buckets, owner, goal, used)[buckets]
    offsets = np.concatenate([[0], np.cumsum(telling)])[offsets]
    buckets, owner = buckets[telling], owner[telling]
    values = np.zeros(BUCKETS + earlier.shape[1] + 1)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, rounds + 1):
        slope = weight * (_predict(link, buckets, offsets, earlier) - goal)
        gradient = np.concatenate([np.bincount(buckets, slope[owner], minlength=BUCKETS), slope @ earlier, [slope.sum()]])
        gradient[:BUCKETS] += SHRINK * values[:BUCKETS]
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        values -= 0.1 * (first / (1 - 0.9**k)) / (np.sqrt(second / (1 - 0.99**k)) + 1e-4)
        link = Link(values[:BUCKETS], values[BUCKETS:-1], values[-1])
    return link


def train_chain(buckets: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[Link]:
    """One model per column of ``labels``, each fitted with out-of-fold probabilities of the columns before.

    Words of fewer than ``MIN_DOCUMENTS`` documents have no weight.
    """
    rows = len(labels)
    common = np.bincount(buckets, minlength=BUCKETS)[buckets] >= MIN_DOCUMENTS
    offsets = np.concatenate([[0], np.cumsum(common)])[offsets]
    buckets = buckets[common]
    earlier, chain = np.zeros((rows, 0)), []
    for goal in labels.T:
        chain.append(_fit(buckets, offsets, earlier, goal, np.ones(rows, bool)))
        if len(chain) < labels.shape[1]:
            held_out = np.zeros(rows)
            for fold in range(FOLDS):
                out = np.arange(rows) % FOLDS == fold
                held_out[out] = _predict(_fit(buckets, offsets, earlier, goal, ~out), buckets, offsets, earlier)[out]
            earlier = np.column_stack([earlier, held_out])
    return chain


def _scored(batches: Iterator[pa.RecordBatch], chain: list[Link], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, buckets, offsets in hashed_words(batch.column("text")):
            found = np.zeros((len(offsets) - 1, 0))
            for link in chain:
                found = np.column_stack([found, _predict(link, buckets, offsets, found)])
            found[offsets[1:] == offsets[:-1]] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(found)), *(pa.array(column) for column in found.T)],
                names=["doc_id", *names],
            )


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, Column]) -> DataFrame:
    """Probability of every category for every text: ``doc_id`` and one column ``<category>_score`` each.

    ``categories`` maps names, in the order of the chain, to conditions on the columns of ``labels`` (keyed by
    ``doc_id``).  The models learn from at most ``MAX_LABELLED`` labelled documents, chosen by hash.  A text
    without words scores 0; so does every text if nothing is labelled.
    """
    spark = docs.sparkSession
    flags = labels.select("doc_id", *(c.cast("boolean").alias(f"is_{name}") for name, c in categories.items()))
    chosen = flags.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    texts = docs.select("doc_id", "text")
    sample = texts.filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buckets, offsets in hashed_words(batch.column("text")):
                own = batch.slice(first, len(offsets) - 1).drop_columns(["text"])
                words = pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*own.columns, words], names=[*own.schema.names, "words"])

    fields = ", ".join(f"is_{name} boolean" for name in categories)
    learned = sample.mapInArrow(hashed, f"doc_id {id_type}, {fields}, words array<int>").toArrow().sort_by("doc_id")
    names = [f"{name}_score" for name in categories]
    if not learned.num_rows:
        return texts.select("doc_id", *(F.lit(0.0).alias(name) for name in names))
    words = learned["words"].combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
    goals = np.column_stack([learned[f"is_{name}"].to_numpy() for name in categories]).astype(bool)
    chain = spark.sparkContext.broadcast(train_chain(words.flatten().to_numpy().astype(np.int64), offsets, goals))
    return texts.mapInArrow(
        lambda batches: _scored(batches, chain.value, names), f"doc_id {id_type}, {', '.join(f'{n} double' for n in names)}"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is junk and toxic, and whether to call it toxic."""
    categories = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    scores = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), categories)
    return scores.withColumn("toxic", F.col("toxic_score") >= 0.5)
