"""Compile chat templates into Python functions.

The language has texts, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %} / {% elif %} / {% else %}``,
``{% set name = expression %}`` and ``{% generation %} ... {% endgeneration %}``, which marks what a model should learn to
write.  A ``-`` inside a tag strips white space on that side.  Expressions know strings, numbers, ``true``, ``false``,
``none``, names, ``x.key``, ``x['key']``, ``+ == != and or not in ( )`` and filters after ``|``.

It is a sandbox: values are read from dictionaries by key, never from Python attributes, and only the filters
that are passed in can be called.  Parts that don't depend on the conversation are computed once, when the template is
compiled.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

TAG = re.compile(r"\{\{(-?)(.*?)(-?)\}\}|\{%(-?)(.*?)(-?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[-+|().\[\]]))""", re.S)
ESCAPED = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}
OPERATORS = {"+": operator.add, "==": operator.eq, "!=": operator.ne, "in": lambda a, b: a in b}

Filter = Callable[[object], object]
Value = Callable[[Mapping[str, object]], object]


class TemplateError(ValueError):
    """A template that cannot be parsed, or a value that it cannot use."""


class Node(NamedTuple):
    """A part of the syntax tree: its kind, its plain value (text, name or operator) and the parts below it."""

    kind: str
    value: object = None
    parts: tuple = ()


class Piece(NamedTuple):
    """Output text, whether it is to be learned, and whether a message ends with it."""

    text: str
    learned: bool = False
    ends_message: bool = False


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append((match.lastgroup, match.group(match.lastgroup)))
            at = match.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of the wanted signs or words; it is then used up."""
        if self.at < len(self.tokens) and self.tokens[self.at][0] in ("sign", "name") and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def next(self, kind: str | None = None) -> tuple[str, str]:
        if self.at == len(self.tokens) or kind not in (None, self.tokens[self.at][0]):
            raise TemplateError(f"something is missing in {self.source.strip()!r}")
        self.at += 1
        return self.tokens[self.at - 1]

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {self.source.strip()!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", parts=(node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", parts=(node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", parts=(self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.added()
        while sign := self.take("==", "!=", "in"):
            node = Node("operator", sign, (node, self.added()))
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("operator", "+", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.item()
        while self.take("|"):
            node = Node("filter", self.next("name")[1], (node,))
        return node

    def item(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError(f"a bracket stays open in {self.source.strip()!r}")
        else:
            kind, token = self.next()
            if kind == "text":
                node = Node("constant", re.sub(r"\\(.)", lambda m: ESCAPED.get(m[1], m[1]), token[1:-1], flags=re.S))
            elif kind == "number":
                node = Node("constant", int(token))
            elif kind == "name":
                node = Node("constant", CONSTANTS[token]) if token in CONSTANTS else Node("name", token)
            else:
                raise TemplateError(f"unexpected {token!r} in {self.source.strip()!r}")
        while sign := self.take(".", "["):
            key = Node("constant", self.next("name")[1]) if sign == "." else self.either()
            if sign == "[" and not self.take("]"):
                raise TemplateError(f"a bracket stays open in {self.source.strip()!r}")
            node = Node("item", parts=(node, key))
        return node


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces: list[tuple[str, str]] = []
    at, strip = 0, False
    for match in TAG.finditer(template):
        kind = "print" if match[2] is not None else "tag"
        before, body, after = match.group(1, 2, 3) if kind == "print" else match.group(4, 5, 6)
        text = template[at : match.start()]
        text = text.lstrip() if strip else text
        pieces += [("text", text.rstrip() if before else text), (kind, body.strip())]
        at, strip = match.end(), bool(after)
    pieces.append(("text", template[at:].lstrip() if strip else template[at:]))
    pieces.reverse()
    node, end = _block(pieces)
    if end:
        raise TemplateError(f"{end!r} closes nothing")
    return node


def _block(pieces: list[tuple[str, str]]) -> tuple[Node, str]:
    """Parts up to the tag that ends this block, and that tag."""
    parts = []
    while pieces:
        kind, body = pieces.pop()
        word, _, rest = body.partition(" ")
        if kind == "text":
            parts.append(Node("constant", body))
        elif kind == "print":
            parts.append(Node("print", parts=(_Expression(body).whole(),)))
        elif word == "set" and (match := re.fullmatch(r"\s*([A-Za-z_]\w*)\s*=(.*)", rest, re.S)):
            parts.append(Node("set", match[1], (_Expression(match[2]).whole(),)))
        elif word == "for" and (match := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s(.*)", rest, re.S)):
            parts.append(Node("for", match[1], (_Expression(match[2]).whole(), _closed(pieces, "endfor"))))
        elif word == "generation":
            parts.append(Node("generation", parts=(_closed(pieces, "endgeneration"),)))
        elif word == "if":
            parts.append(_branches(pieces, rest))
        elif word in ("elif", "else", "endif", "endfor", "endgeneration"):
            return Node("block", parts=tuple(parts)), body
        else:
            raise TemplateError(f"unknown tag {body!r}")
    return Node("block", parts=tuple(parts)), ""


def _closed(pieces: list[tuple[str, str]], closing: str) -> Node:
    node, end = _block(pieces)
    if end != closing:
        raise TemplateError(f"{closing!r} is missing")
    return node


def _branches(pieces: list[tuple[str, str]], condition: str) -> Node:
    body, end = _block(pieces)
    if end.startswith("elif "):
        other = _branches(pieces, end[5:])
    elif end == "else":
        other = _closed(pieces, "endif")
    elif end == "endif":
        other = Node("block")
    else:
        raise TemplateError("'endif' is missing")
    return Node("if", parts=(_Expression(condition).whole(), body, other))


def fold(node: Node, filters: Mapping[str, Filter]) -> Node:
    """Compute what is constant, keep only the branches that can be reached, and join neighbouring texts."""
    node = node._replace(parts=tuple(fold(part, filters) for part in node.parts))
    constant = bool(node.parts) and all(part.kind == "constant" for part in node.parts)
    if node.kind == "filter" and node.value not in filters:
        raise TemplateError(f"unknown filter {node.value!r}")
    if node.kind in ("operator", "and", "or", "not", "filter", "item") and constant:
        return Node("constant", _value(node, filters)({}))
    if node.kind == "print" and constant:
        return Node("constant", _text(node.parts[0].value))
    if node.kind == "if" and node.parts[0].kind == "constant":
        return node.parts[1] if node.parts[0].value else node.parts[2]
    if node.kind == "block":
        parts: list[Node] = []
        for part in node.parts:
            for inner in part.parts if part.kind == "block" else (part,):
                if inner.kind == "constant" and parts and parts[-1].kind == "constant":
                    parts[-1] = Node("constant", parts[-1].value + inner.value)
                elif inner != Node("constant", ""):
                    parts.append(inner)
        return node._replace(parts=tuple(parts))
    return node


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _look_up(container: object, key: object) -> object:
    if not isinstance(container, Mapping):
        raise TemplateError(f"{key!r} was asked of something that is no dictionary")
    return container.get(key)


def _value(node: Node, filters: Mapping[str, Filter]) -> Value:
    """A function of the variables that computes an expression."""
    if node.kind == "constant":
        return lambda names, value=node.value: value
    if node.kind == "name":
        return lambda names, name=node.value: names.get(name)
    one, *rest = (_value(part, filters) for part in node.parts)
    if node.kind == "not":
        return lambda names: not one(names)
    if node.kind == "filter":
        call = filters[node.value]
        return lambda names: call(one(names))
    (other,) = rest
    if node.kind == "item":
        return lambda names: _look_up(one(names), other(names))
    if node.kind == "and":
        return lambda names: one(names) and other(names)
    if node.kind == "or":
        return lambda names: one(names) or other(names)
    call = OPERATORS[node.value]
    return lambda names: call(one(names), other(names))


Writer = Callable[[dict, bool], Iterator[Piece]]


def _writer(node: Node, filters: Mapping[str, Filter]) -> Writer:
    """A function of the variables, and of whether its output is to be learned, that yields the output of a part."""
    if node.kind == "constant":
        return lambda names, learned: iter([Piece(node.value, learned)])
    if node.kind == "generation":
        inside = _writer(node.parts[0], filters)
        return lambda names, learned: inside(names, True)
    if node.kind == "block":
        writers = [_writer(part, filters) for part in node.parts]

        def block(names: dict, learned: bool) -> Iterator[Piece]:
            for write in writers:
                yield from write(names, learned)

        return block
    value = _value(node.parts[0], filters)
    if node.kind == "print":
        return lambda names, learned: iter([Piece(_text(value(names)), learned)])
    if node.kind == "set":

        def assign(names: dict, learned: bool) -> Iterator[Piece]:
            names[node.value] = value(names)
            return iter(())

        return assign
    if node.kind == "if":
        yes, no = (_writer(part, filters) for part in node.parts[1:])
        return lambda names, learned: (yes if value(names) else no)(names, learned)
    body = _writer(node.parts[1], filters)

    def loop(names: dict, learned: bool) -> Iterator[Piece]:
        whole = node.parts[0] == Node("name", "messages")
        for index, item in enumerate(value(names) or ()):
            yield from body(names | {node.value: item, "loop": {"index0": index, "index": index + 1, "first": index == 0}}, learned)
            if whole:
                yield Piece("", ends_message=True)

    return loop


def compile_template(template: str, filters: Mapping[str, Filter] | None = None) -> Callable[[Iterable[Mapping]], Iterator[Piece]]:
    """A function that takes a conversation's messages, which may come one by one, and yields its output in pieces."""
    filters = {"trim": lambda value: _text(value).strip(), **(filters or {})}
    write = _writer(fold(parse(template), filters), filters)
    return lambda messages, **names: write({**names, "messages": messages}, False)
