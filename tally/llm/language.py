"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on a bounded sample of labelled
documents.  Texts are read whole, in windows of bytes that run side by side; every position gets a
label, and a document's probabilities are the mean over its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.words import text_blocks
from tally.sources.files import read_table

DOCS_PER_LANGUAGE = 300
HIDDEN = 8
TRAIN_BYTES = 48
READ_BYTES = 128
ROWS = 512
IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


class Network(NamedTuple):
    """Weights: input table per byte and recurrent matrix of both directions, then the output layer.

    The tables' and matrices' columns are reset gate, update gate and candidate.
    """

    table: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def new_network(classes: int, hidden: int = HIDDEN, seed: int = 0) -> Network:
    draw = lambda *shape: np.random.default_rng(seed + shape[0]).normal(0, 0.3, shape).astype(np.float32)
    return Network(
        [draw(256, 3 * hidden) for _ in "ab"], [draw(hidden, 3 * hidden) for _ in "ab"],
        draw(2 * hidden, classes), np.zeros(classes, np.float32),
    )


def run_direction(table: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after every step; ``steps`` has one row of bytes per step.  ``trace`` receives what training needs."""
    hidden = len(recurrent)
    halved = np.repeat(np.array([0.5, 1], table.dtype), [2 * hidden, hidden])
    table, recurrent = table * halved, recurrent * halved
    state = np.zeros((steps.shape[1], hidden), table.dtype)
    states = np.empty((*steps.shape, hidden), table.dtype)
    for t, at in enumerate(steps):
        given, own = table.take(at, axis=0), state @ recurrent
        gates = given[:, : 2 * hidden] + own[:, : 2 * hidden]
        np.tanh(gates, out=gates)  # a sigmoid is half of this, plus a half
        gates *= 0.5
        gates += 0.5
        reset, update = gates[:, :hidden], gates[:, hidden:]
        candidate = reset * own[:, 2 * hidden :]
        candidate += given[:, 2 * hidden :]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((state, reset, update, candidate, own[:, 2 * hidden :]))
        state = np.subtract(state, candidate, out=states[t])
        state *= update
        state += candidate
    return states


def _back_through_time(table: np.ndarray, recurrent: np.ndarray, steps: np.ndarray, trace: list, slope: np.ndarray):
    """Gradients of a direction's input table and recurrent matrix from those of its states."""
    hidden = len(recurrent)
    given = np.empty((*steps.shape, 3 * hidden), table.dtype)
    matrix, carried = np.zeros_like(recurrent), np.zeros_like(slope[0])
    for t in range(len(steps) - 1, -1, -1):
        before, reset, update, candidate, own = trace[t]
        down = slope[t] + carried
        to_candidate = down * (1 - update) * (1 - candidate**2)
        to_update = down * (before - candidate) * update * (1 - update)
        to_reset = to_candidate * own * reset * (1 - reset)
        given[t] = np.concatenate([to_reset, to_update, to_candidate], axis=1)
        to_own = np.concatenate([to_reset, to_update, to_candidate * reset], axis=1)
        matrix += before.T @ to_own
        carried = down * update + to_own @ recurrent.T
    at, flat = steps.ravel(), given.reshape(-1, 3 * hidden)
    return np.stack([np.bincount(at, column, minlength=256) for column in flat.T], axis=1).astype(table.dtype), matrix


def probabilities(net: Network, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every position, and the states they come from."""
    ahead = run_direction(net.table[0], net.recurrent[0], steps, traces and traces[0])
    back = run_direction(net.table[1], net.recurrent[1], steps[::-1], traces and traces[1])[::-1]
    states = np.concatenate([ahead, back], axis=2)
    scores = states @ net.output + net.bias
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), states


def gradients(net: Network, steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, in the order of ``weights``."""
    traces: tuple[list, list] = ([], [])
    found, states = probabilities(net, steps, traces)
    slope = found.copy()
    slope[:, np.arange(len(labels)), labels] -= 1
    slope /= steps.size
    to_states = slope @ net.output.T
    hidden = to_states.shape[2] // 2
    first = _back_through_time(net.table[0], net.recurrent[0], steps, traces[0], to_states[:, :, :hidden])
    second = _back_through_time(net.table[1], net.recurrent[1], steps[::-1], traces[1], to_states[::-1, :, hidden:])
    output = states.reshape(-1, 2 * hidden).T @ slope.reshape(-1, slope.shape[2])
    return [first[0], second[0], first[1], second[1], output, slope.sum(axis=(0, 1))]


def weights(net: Network) -> list[np.ndarray]:
    return [*net.table, *net.recurrent, net.output, net.bias]


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 160, rows: int = 384, seed: int = 0) -> Network:
    """Fit a network by Adam on random windows of the texts, each language drawn equally often."""
    rng = np.random.default_rng(seed)
    net = new_network(int(labels.max()) + 1)
    members = [np.flatnonzero(labels == k) for k in range(labels.max() + 1)]
    first, second = ([np.zeros_like(w) for w in weights(net)] for _ in "ab")
    for k in range(1, rounds + 1):
        wanted = rng.integers(0, len(members), rows)
        steps = np.full((TRAIN_BYTES, rows), 32, np.uint8)
        for row, label in enumerate(wanted):
            text = texts[rng.choice(members[label])]
            start = rng.integers(0, max(1, len(text) - TRAIN_BYTES + 1))
            part = np.frombuffer(text[start : start + TRAIN_BYTES], np.uint8)
            steps[: len(part), row] = part
        rate = 0.03 * (1 - k / (rounds + 1))
        for w, g, m, v in zip(weights(net), gradients(net, steps, wanted), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (rate * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)).astype(w.dtype)
    return net


def document_probabilities(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean label probabilities over the letters of every text of a block."""
    texts, classes = len(offsets) - 1, len(net.bias)
    lengths = np.diff(offsets)
    windows = -(-lengths // READ_BYTES)
    owner = np.repeat(np.arange(texts), windows)
    start = offsets[:-1][owner] + READ_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
    end = np.minimum(start + READ_BYTES, offsets[1:][owner])
    padded = np.concatenate([data, np.full(READ_BYTES, 32, np.uint8)])
    total, letters = np.zeros((texts, classes)), np.zeros(texts)
    for low in range(0, len(owner), ROWS):
        part = slice(low, low + ROWS)
        at = start[part] + np.arange(READ_BYTES)[:, None]
        steps = np.where(at < end[part], padded[at], 32).astype(np.uint8)
        counted = IS_LETTER[steps]
        found, _ = probabilities(net, steps)
        summed = np.einsum("tbc,tb->bc", found, counted.astype(found.dtype))
        letters += np.bincount(owner[part], counted.sum(axis=0), minlength=texts)
        for k in range(classes):
            total[:, k] += np.bincount(owner[part], summed[:, k], minlength=texts)
    return total / np.maximum(letters, 1)[:, None]


def _labelled(batches: Iterator[pa.RecordBatch], net: Network, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found = document_probabilities(net, block.data, block.offsets)
            best = found.argmax(axis=1)
            own = [column.slice(block.first, len(best)) for column in (batch.column("doc_id"), batch.column("letters"))]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(names).take(pa.array(best)), pa.array(np.clip(found.max(axis=1), 0, 1).astype(float))],
                names=["doc_id", "letters", "lang_pred", "score"],
            )


def _is_held_out() -> Column:
    """Documents that are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Predict the language of every text from its bytes: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    The network learns from ``labelled`` (``docs`` by default): at most ``DOCS_PER_LANGUAGE`` documents of each
    value of ``lang``, none of the fifth whose id's checksum marks them as held out.  A null text, or one
    without a letter, is ``und`` with score 0; so is every text if nothing is labelled.
    """
    spark, source = docs.sparkSession, docs if labelled is None else labelled
    known = source.filter(~_is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= DOCS_PER_LANGUAGE)
    sample = (
        source.select("doc_id", "text", "lang")
        .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
        .select("doc_id", "lang", F.expr("substring(text, 1 + pmod(xxhash64(doc_id), greatest(1, length(text) - 2000)), 2000)").alias("text"))
        .filter("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
        .collect()
    )
    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if sample:
        sample.sort(key=lambda row: (row.doc_id, row.lang, row.text))
        names = sorted({row.lang for row in sample})
        net = train([row.text.encode() for row in sample], np.array([names.index(row.lang) for row in sample]))
        shared = spark.sparkContext.broadcast((net, names))
        id_type = docs.schema["doc_id"].dataType.simpleString()
        texts = texts.mapInArrow(
            lambda batches: _labelled(batches, *shared.value), f"doc_id {id_type}, letters boolean, lang_pred string, score double"
        )
    else:
        texts = texts.select("doc_id", F.lit(False).alias("letters"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.select(
        "doc_id",
        F.coalesce(_is_held_out(), F.lit(False)).alias("held_out"),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
