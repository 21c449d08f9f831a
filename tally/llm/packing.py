"""Pack tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths, at most ``size`` numbers, reaches the driver.  Patterns of up to
three lengths that fill a sequence exactly are fitted to it by non-negative least squares, rounded
to whole repeats, and what is left is packed best-fit.  The plan says for every length which ranks go
to which sequences, so each piece finds its place from its length and its rank among equal ones.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import staged
from tally.sources.files import read_table

# The public split pattern that belongs to byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's look-ahead needs stack for every character of a run of white space.
LONG_SPACE = re.compile(r"\s{10000}")
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint"


def cut(total: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: whole if it fits, else full pieces after a first rest."""
    first = total if total <= size else total % size or size
    return [(0, first), *((start, size) for start in range(first, total, size))]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a byte as the letter of its number if that is visible, else as the next letter from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class Encoder:
    """Token ids of a byte-level vocabulary in the format of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids five times as fast, but fails on very long runs of white space; texts that hold
    one go to ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        parsed, letters = json.loads(vocabulary), _byte_of_letter()
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.vocabulary, self.steady = vocabulary, None

    def encode(self, text: str) -> list[int]:
        if len(text) < 10_000 or not LONG_SPACE.search(text):
            return self.fast.encode(text, allowed_special="all")
        if self.steady is None:
            from tokenizers import Tokenizer

            self.steady = Tokenizer.from_str(self.vocabulary)
        return self.steady.encode(text, add_special_tokens=False).ids


def _tokenised(batches: Iterator[pa.RecordBatch], vocabulary: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    part, seen = TaskContext.get().partitionId(), Counter()
    for batch in batches:
        rows, row_of = [], []
        for row, text in enumerate(batch.column("text")):
            ids = np.array([*encoder.encode(text.as_py() or ""), end_id], dtype="<u4")
            for piece, (start, length) in enumerate(cut(len(ids), size)):
                code = zlib.crc32(ids[start : start + length].tobytes())
                rows.append((piece, start, length, code, part, seen[length]))
                row_of.append(row)
                seen[length] += 1
        columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row_of, pa.int64())), *(pa.array(c).cast(t) for c, t in zip(columns, types))],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"],
        )


def fit_patterns(counts: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Length patterns that fill a sequence, and repeats fitted to ``counts`` by non-negative least squares.

    ``counts[l]`` is the number of pieces of length ``l``; the last index is the sequence length.  A
    pattern has two or three lengths, 0 standing for none.  Solved by accelerated projected gradient.
    """
    size = len(counts) - 1
    present = np.flatnonzero(counts[1:size]) + 1
    a, b = np.meshgrid(np.concatenate([[0], present]), present, indexing="ij")
    c = size - a - b
    fits = (a <= b) & (b <= c) & (c < size)
    patterns = np.stack([a[fits], b[fits], c[fits]], axis=1)
    patterns = patterns[counts[patterns[:, 2]] > 0]
    goal = counts.astype(float)
    goal[0] = 0
    use = (patterns > 0).astype(float)
    repeats = ahead = np.zeros(len(patterns))
    if not len(patterns):
        return patterns, repeats
    made = lambda x: np.bincount(patterns.ravel(), (use * x[:, None]).ravel(), minlength=size + 1)
    step = 1.0 / (3 * np.bincount(patterns.ravel(), use.ravel()).max())
    for k in range(rounds):
        slope = ((made(ahead) - goal)[patterns] * use).sum(axis=1)
        after = np.maximum(ahead - step * slope, 0)
        ahead = after + k / (k + 3) * (after - repeats)
        repeats = after
    return patterns, repeats


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Where pieces go: rows (length, first rank, first sequence, offset), for consecutive ranks and sequences."""
    size = len(counts) - 1
    left, used, plan, sequences = counts.astype(np.int64), np.zeros(size + 1, np.int64), [], 0

    def place(length: int, first: int, offset: int, number: int) -> None:
        plan.append((length, used[length], first, offset))
        used[length] += number
        left[length] -= number

    patterns, repeats = fit_patterns(counts)
    for k in np.argsort(-repeats, kind="stable"):
        lengths = Counter(int(length) for length in patterns[k] if length)
        number = min(max(1, round(repeats[k])), *(int(left[length]) // n for length, n in lengths.items()))
        if number and repeats[k] > 0:
            offset = 0
            for length in lengths.elements():
                place(length, sequences, offset, number)
                offset += length
            sequences += number
    space: dict[int, list[tuple[int, int]]] = {}
    for length in range(size, 0, -1):
        while left[length]:
            room = next((s for s in range(length, size) if space.get(s)), None)
            if room is None:
                each = size // length
                number = max(1, int(left[length]) // each)
                first, sequences = sequences, sequences + number
                copies = min(each, int(left[length]))
                for k in range(copies):
                    place(length, first, k * length, number)
                space.setdefault(size - copies * length, []).append((first, number))
                continue
            first, there = space[room].pop()
            number = min(there, int(left[length]))
            place(length, first, size - room, number)
            space.setdefault(room - length, []).append((first, number))
            if there > number:
                space[room].append((first + number, there - number))
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 4)


def _placed(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = (plan[:, 0] << 44) + plan[:, 1]
    for batch in batches:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        row = np.searchsorted(keys, (length << 44) + rank, side="right") - 1
        sequence = plan[row, 2] + rank - plan[row, 1]
        kept = [n for n in batch.schema.names if n != "rank"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in kept), pa.array(sequence), pa.array(plan[row, 3])],
            names=[*kept, "sequence_id", "offset"],
        )


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise ``text``, end every document with ``end_id`` and pack them into sequences of ``size`` tokens.

    ``vocabulary`` is a byte-level BPE tokenizer's JSON file, read once by the driver.  Returns a row per piece:
    ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  Only longer documents
    are cut.  A null or empty text is a document of one token.  Ids may be missing or repeated: every row is packed by itself.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = staged(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _tokenised(batches, content.value, size, end_id), f"doc_id {id_type}, {PIECES}"
        ),
        "pieces",
    )
    by_part = pieces.groupBy("length", "part").count()
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, number in by_part.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = number
    plan = spark.sparkContext.broadcast(plan_sequences(counts))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")
    )
    return ranked.mapInArrow(
        lambda batches: _placed(batches, plan.value),
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
