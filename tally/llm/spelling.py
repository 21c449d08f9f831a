"""Group spelling variants: words one inserted, deleted or replaced letter apart, tied to their commonest form.

Words are compared in blocks.  A block holds the words of two adjacent lengths whose letters, counted per letter
class, agree but for one letter.  One matrix product of the words' letter counts gives the squared distance of all
pairs of a block; one edit changes it by two at most, so only pairs that close are compared letter by letter.  Every
near pair meets in exactly one block, and a crowded block is cut into parts that meet two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters of European languages that are about equally frequent; all others form one more class.
LETTER_CLASSES = ("aáàâäãå", "eéèêë", "iíìîïoóòôöõ", "nñml", "tdcç", "rsß")
ROWS_AT_ONCE = 256


def letter_runs(docs: DataFrame, least: int = 1) -> DataFrame:
    """``(doc_id, word)`` per run of at least ``least`` Latin letters in the whole ``text``; A to Z are lower-cased.

    Letters are A to Z, a to z and U+00C0 to U+00FF.  A null text has no runs.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least},}})"))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", UPPER, LOWER).alias("word"))


def _one_edit_apart(short: np.ndarray, long: np.ndarray, same_length: np.ndarray) -> np.ndarray:
    """Which rows of two code-point matrices, padded with zeros, differ by one edit; they are known to differ."""
    differs = short != long
    rest = np.arange(short.shape[1]) > differs.argmax(axis=1)[:, None]
    replaced = ~(differs & rest).any(axis=1)
    inserted = ~((short[:, :-1] != long[:, 1:]) & rest[:, 1:]).any(axis=1)
    return np.where(same_length, replaced, inserted)


def _near_pairs(codes: np.ndarray, length: np.ndarray, counts: np.ndarray, tag: np.ndarray, part: np.ndarray):
    """Positions of the near pairs of one block, shorter word first, from its letters and letter counts."""
    norms = (counts * counts).sum(axis=1)
    two_parts = part.min() != part.max()
    for first in range(0, len(length), ROWS_AT_ONCE):
        rows = slice(first, first + ROWS_AT_ONCE)
        distance = counts[rows] @ (-2 * counts[first:].T)
        distance += norms[first:]
        a, b = np.nonzero(distance <= 2 - norms[rows, None])
        a, b = a + first, b + first
        # Words reduced by a letter of one class have equal counts; those pairs belong to the block of their full counts.
        wanted = (a < b) & ((tag[a] != tag[b]) | (tag[a] < 0))
        if two_parts:
            wanted &= part[a] != part[b]
        a, b = a[wanted], b[wanted]
        if len(a):
            a, b = np.where(length[a] <= length[b], a, b), np.where(length[a] <= length[b], b, a)
            edited = _one_edit_apart(codes[a], codes[b], length[a] == length[b])
            yield a[edited], b[edited]


def _near_in_blocks(table: pa.Table, ends: np.ndarray) -> list[pa.RecordBatch]:
    """Per row whose word has near words in its block: how many, and the commonest, the first in code-point order of equals."""
    words, n = table.column("word"), table.column("n").to_numpy()
    tag, part = table.column("tag").to_numpy(), table.column("part").to_numpy()
    length = pc.utf8_length(words).to_numpy().astype(np.int64)
    start = np.cumsum(length) - length
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    letters, letter = np.unique(flat, return_inverse=True)
    counts = np.bincount(np.repeat(np.arange(len(n)), length) * len(letters) + letter, minlength=len(n) * len(letters))
    counts = counts.reshape(len(n), -1).astype(np.float32 if length.max(initial=0) < 2048 else np.float64)
    one, other = [], []
    for first, end in zip([0, *ends[:-1]], ends):
        if end - first > 1:
            rows, place = slice(first, end), np.arange(length[first:end].max())
            at = np.minimum(start[rows, None] + place, len(flat) - 1)
            codes = np.where(place < length[rows, None], flat[at], 0)
            for a, b in _near_pairs(codes, length[rows], counts[rows], tag[rows], part[rows]):
                one += [a + first, b + first]
                other += [b + first, a + first]
    one, other = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (one, other))
    order = pc.sort_indices(table, [("n", "descending"), ("word", "ascending")]).to_numpy().astype(np.int64)
    rank = np.empty(len(n), dtype=np.int64)
    rank[order] = np.arange(len(n))
    best = np.full(len(n), len(n))
    np.minimum.at(best, one, rank[other])
    found = np.flatnonzero(best < len(n))
    form = order[best[found]]
    near = pa.table({"word": words.take(found), "n_near": np.bincount(one, minlength=len(n))[found], "form": words.take(form), "form_n": n[form]})
    return near.combine_chunks().to_batches()


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of every block; rows come sorted by block, and the last block of a batch waits for the next."""
    held = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        ends = pc.run_end_encode(table.column("block").chunk(0)).run_ends.to_numpy()
        done = int(ends[-2]) if len(ends) > 1 else 0
        if done:
            yield from _near_in_blocks(table.slice(0, done), ends[:-1])
        held = table.slice(done).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield from _near_in_blocks(table, np.array([len(table)]))


def _blocks(words: DataFrame, letter_classes: tuple[str, ...], block_letters: int) -> DataFrame:
    """Words with the key of every block they belong to; near words share exactly one in which both are wanted."""
    known = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in letter_classes]
    counted = words.select("word", "n", F.array(*known, F.length("word")).alias("counts"))
    # The last entry is the length, so taking a letter of no listed class away lowers the length alone.
    size = len(letter_classes) + 1
    entries = [F.col("counts")[i] for i in range(size)]
    other = entries[-1] - sum(entries[:-1], F.lit(0))
    choices = [F.struct(F.lit(-1).alias("tag"), F.xxhash64(*entries).alias("block"))]
    for i in range(size):
        less = [e - 1 if j in (i, size - 1) else e for j, e in enumerate(entries)]
        place = F.struct(F.lit(i).alias("tag"), F.xxhash64(*less).alias("block"))
        choices.append(F.when((entries[i] if i < size - 1 else other) > 0, place))
    placed = counted.select("word", "n", F.explode(F.array(*choices)).alias("place")).filter("place is not null")
    placed = placed.select("word", "n", "place.tag", "place.block")
    sizes = placed.groupBy("block").agg(F.count("*").alias("members"), F.sum(F.length("word")).alias("letters"))
    parts = F.ceil(F.col("letters") / block_letters).cast("int").alias("parts")
    placed = placed.join(sizes.filter("members > 1").select("block", parts), "block")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    met = placed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    pair = F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))
    return met.select(pair.alias("block"), "word", "n", "tag", "part")


def spelling_variants(
    words: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    letter_classes: tuple[str, ...] = LETTER_CLASSES,
    block_letters: int = 1 << 16,
) -> DataFrame:
    """Tie every word to the much commoner word that it is probably a slip of.

    ``words`` has one row per occurrence in column ``word``; other columns are ignored, and so are null words, words under
    ``min_length`` code points and words that occur less than ``min_count`` times.  Two words are near if one
    inserted, deleted or replaced code point turns one into the other.  Returns a row per distinct word: ``word``, ``n``
    (occurrences), ``n_near`` (near words), ``form`` (the near word with the most occurrences, the first in code-point order
    of equals, if it occurs at least ``ratio`` times as often; else null), ``form_n`` (its occurrences) and ``root`` (the
    last word reached by following forms; the word itself if it has none).  An empty table gives an empty result.

    ``letter_classes`` only decide how finely words are dealt to blocks; for alphabets without these letters, pass others.
    A block that holds more than ``block_letters`` letters is cut into parts.
    """
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = staged(counted.filter(F.col("n") >= min_count), "words")
    near = (
        _blocks(counted, letter_classes, block_letters)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_near_words, "word string, n_near bigint, form string, form_n bigint")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    )
    common = -F.col("best.less") >= ratio * F.col("n")
    tied = staged(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.form")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Every form occurs ``ratio`` times as often as its word, which bounds the steps to a root.
    most = tied.agg(F.max("form_n")).first()[0] or 0
    steps = int(math.log(max(most / min_count, 1), max(ratio, 2)) + 1e-9)
    links = tied.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = tied.withColumn("root", F.coalesce("form", "word"))
    for _ in range(steps - 1):
        rooted = rooted.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
