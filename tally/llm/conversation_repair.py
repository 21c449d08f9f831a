"""Find faulty turns in conversations and repair their order with the cheapest edits.

A turn is blank, a duplicate of an earlier turn, or truncated; the first that applies counts.  Blank and duplicate
turns are deleted.  The other edits follow from :mod:`tally.llm.turn_grammar`, which solves every distinct
sequence of roles and faults once, however many conversations share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.turn_grammar import DELETE, INSERT, KEEP, cheapest_edits
from tally.session import staged

WHITE = " \t\n\x0b\f\r"
ORDER = ("turn", "role", "text")
REPORT = "sequence string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
LETTERS_AT_ONCE = 1 << 20


def turn_fault(text: Column) -> Column:
    """``b`` for a blank text, ``t`` for one that doesn't end with ``.``, ``!`` or ``?``, else an empty string."""
    last = F.right(F.rtrim(F.coalesce(text, F.lit("")), F.lit(WHITE)), F.lit(1))
    return F.when(last == "", "b").when(last.isin(".", "!", "?"), "").otherwise("t")


def _with_copies_marked(turns: DataFrame) -> DataFrame:
    """Add ``repeated``: whether role and text stand in an earlier turn of the conversation; copies within one turn number are left."""
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    keyed = turns.withColumn("mark", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    first = keyed.groupBy("conv_id", "mark").agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    joined = keyed.alias("t").join(
        first.alias("f"), F.expr("t.conv_id <=> f.conv_id AND t.mark = f.mark"), "left"
    )
    return joined.select("t.*", F.coalesce(F.struct(F.col("t.turn").isNotNull().alias("known"), "t.turn") > F.col("f.first"), F.lit(False)).alias("repeated"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: its turns as letters, and counts of its faults."""
    first = next(batches, None)
    if first is None:
        return
    names = ["conv_id", *(field.split()[0] for field in REPORT.split(", "))]
    types = [first.schema.field("conv_id").type, pa.string(), *[pa.int64()] * 5]
    found = []
    for conv_id, turns in groupby(_rows(chain([first], batches)), key=lambda row: row[0]):
        letters, faults, illegal, numbers = [], {"b": 0, "d": 0, "t": 0, "": 0}, 0, 0
        lowest = highest = before = initial = None
        for _, turn, role, mark, fault, repeated in turns:
            if turn is not None and turn != highest:
                numbers, highest = numbers + 1, turn
                lowest = turn if lowest is None else lowest
            if fault != "b" and (repeated or before == (turn, mark)):
                fault = "d"
            before = (turn, mark)
            faults[fault] += 1
            illegal += initial is not None and initial + role[:1] not in LEGAL_NEIGHBOURS
            initial = role[:1]
            letter = initial if initial in ("s", "u", "a") else "o"
            letters.append("x" if fault in ("b", "d") else letter.upper() if fault else letter)
        gaps = 0 if lowest is None else highest - lowest + 1 - numbers
        found.append((conv_id, "".join(letters), gaps, faults["b"], faults["d"], faults["t"], illegal))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of distinct sequences, as many under one grammar as fit the limit on letters."""

    def solve(sequences: list[str]) -> pa.RecordBatch:
        costs, audits = zip(*cheapest_edits(sequences))
        return pa.RecordBatch.from_arrays(
            [pa.array(sequences, pa.string()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["sequence", "cost", "audit"]
        )

    held, letters = [], 0
    for (sequence,) in _rows(batches):
        held.append(sequence)
        letters += len(sequence)
        if letters >= LETTERS_AT_ONCE:
            yield solve(held)
            held, letters = [], 0
    if held:
        yield solve(held)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.  Turns go in
    the order of ``turn``, nulls first, then ``role`` and ``text``.  A null role or text counts as empty, repeated rows are
    duplicates, and rows without a ``conv_id`` form one conversation.  An empty table gives an empty result.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` (neighbours whose roles may not follow each other), and ``cost`` and ``audit`` of the repair: a letter per
    edit in order, ``K`` keep, ``R`` give the other role, ``D`` delete, ``I`` insert an empty turn.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    marked = _with_copies_marked(turns.withColumn("fault", turn_fault(F.col("text"))))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    reports = staged(
        ordered.select("conv_id", "turn", "role", "mark", "fault", "repeated").mapInArrow(_sequences, f"conv_id {id_type}, {REPORT}"),
        "turn-sequences",
    )
    solved = reports.select("sequence").distinct().mapInArrow(_solved, "sequence string, cost bigint, audit string")
    return reports.join(solved, "sequence").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its turns."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    repaired, size = [], 0
    for conv_id, rows in groupby(_rows(chain([first], batches)), key=lambda row: row[0]):
        audit, place, last = next(rows)[3], 0, ""
        for edit in audit:
            role, text = next(rows)[1:3] if edit != INSERT else ("", "")
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = "assistant" if last == "u" else "user"
            repaired.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
            place, last, size = place + 1, role[:1], size + len(text)
            if size > LETTERS_AT_ONCE or len(repaired) == 10_000:
                yield pa.RecordBatch.from_pylist(repaired, schema)
                repaired, size = [], 0
    if repaired:
        yield pa.RecordBatch.from_pylist(repaired, schema)


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits in ``audits``, the result of :func:`audit_conversations`.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text``, in order within one partition.  Turns stream through a task one
    batch at a time, so a conversation may be of any length.  A conversation that loses all its turns has no rows.
    """
    turns = conversations.select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    heads = audits.select("conv_id", F.lit(0).alias("kind"), "audit")
    rows = turns.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(
        _edited, f"conv_id {id_type}, place bigint, role string, text string"
    )
