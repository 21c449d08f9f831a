"""Format conversations for training with a chat template, and read the messages back from the result.

Texts may hold the template's own control strings.  Filter ``guard`` puts a backslash after the ``<`` of every ``<|``, and one
more where backslashes already stand there, so that no text can open or close a turn and reading undoes it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.chat_template import compile_template

CHAT_TEMPLATE = r"""
{%- for message in messages -%}
    {{ '<|im_start|>' + (message.role | name) + '\n' }}
    {%- if message.role == 'assistant' -%}
        {%- generation -%} {{- message.text | guard -}} {%- endgeneration -%}
    {%- else -%}
        {{- message.text | guard -}}
    {%- endif -%}
    {{- '<|im_end|>' + '\n' -}}
{%- endfor -%}
"""
TURN = re.compile(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def guard(text: str | None) -> str:
    """Keep a text from being read as control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unguard(text: str) -> str:
    """Undo :func:`guard`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def guard_name(role: str | None) -> str:
    """Guard a role, which also has to stay on one line."""
    return guard((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unguard_name(role: str) -> str:
    """Undo :func:`guard_name`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unguard(role))


FILTERS = {"guard": guard, "name": guard_name}


class Message(NamedTuple):
    """One turn read back from formatted text."""

    role: str
    text: str


def read_messages(formatted: str) -> list[Message]:
    """The messages in text that :data:`CHAT_TEMPLATE` made."""
    return [Message(unguard_name(role), unguard(text)) for role, text in TURN.findall(formatted)]


def learned_texts(formatted: str, learned: list[dict]) -> list[str]:
    """The texts under the learned spans of a part, as they were before formatting."""
    return [unguard(formatted[span["start"] : span["end"]]) for span in learned]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")))


def _formatted(batches: Iterator[pa.RecordBatch], template: str, part_chars: int) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    render = compile_template(template, FILTERS)
    id_type = first.schema.field("conv_id").type
    schema = pa.schema([("conv_id", id_type), ("part", pa.int32()), ("text", pa.string()), ("learned", SPANS)])
    rows, held = [], 0
    for conv_id, turns in groupby(_rows(chain([first], batches)), key=lambda row: row[0]):
        part, texts, spans, length = 0, [], [], 0
        for piece in render({"role": role, "text": text} for _, role, text in turns):
            if piece.learned and piece.text:
                spans.append({"start": length, "end": length + len(piece.text)})
            texts.append(piece.text)
            length += len(piece.text)
            if piece.ends_message and length >= part_chars:
                rows.append({"conv_id": conv_id, "part": part, "text": "".join(texts), "learned": spans})
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
                part, texts, spans, length = part + 1, [], [], 0
        if length or not part:
            rows.append({"conv_id": conv_id, "part": part, "text": "".join(texts), "learned": spans})
            held += length
        if held >= part_chars:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = 1 << 20) -> DataFrame:
    """Render every conversation with a template of :mod:`tally.llm.chat_template`.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored.  Turns go in
    the order of ``turn``, nulls first, then ``role`` and ``text``; repeated rows are repeated turns.  A null role or text is
    empty, and rows without a ``conv_id`` form one conversation.  An empty table gives an empty result.

    Returns ``conv_id``, ``part``, ``text`` and ``learned``, the spans of ``text`` between generation markers (code points, end
    exclusive).  A conversation is one row, part 0, unless its text reaches ``part_chars``; then it is cut after a
    message, so that a task holds one part at a time.  Parts of a conversation come in order within one partition.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select("conv_id", "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        lambda batches: _formatted(batches, template, part_chars),
        f"conv_id {id_type}, part int, text string, learned array<struct<start:int,end:int>>",
    )
