"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression, so the whole scan stays in the JVM.  Patterns use possessive
repeats and start only where a run starts, so their time grows with the text, not its square.
Positions and context of many matches are running totals over arrays, in n log n steps for n matches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.files import read_table

CONTEXT_CHARS = 40
ENTITY = "struct<start:int,rank:int,end:int,kind:string,score:double>"
BLOCK_CHARS = 1024


# Characters of an account number by country, with country code and check digits.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Takes the first four characters and captures the whole number, so that no number hides the start of another."""
    whole = "|".join(
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{whole})\b))[A-Z0-9]{{4}}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _address(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _iban(value: Column) -> Column:
    """Country and check digits go last, letters count 10 to 35, and the number leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    code = lambda c: F.ascii(c) - F.when(c <= "9", 48).otherwise(55)
    rest = F.aggregate(
        F.split(moved, "(?<=.)(?=.)"), F.lit(0), lambda r, c: (r * F.when(c <= "9", 10).otherwise(100) + code(c)) % 97
    )
    return rest == 1


class Kind(NamedTuple):
    """A kind of personal data: pattern, validator, score without context, and words that raise it.

    A pattern that takes only the first ``taken`` characters of a value captures the whole value as its group.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    taken: int | None = None


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True), 0.9, "mail|contact|write",
    ),
    Kind(
        "ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address, 0.6, r"\bip\b|address|server|host|login",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", _card, 0.7, "card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), _iban, 0.9, "iban|account|bank", taken=4),
    Kind(
        "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda value: F.lit(True), 0.3, "ssn|social security|tax",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BONUS = 0.3


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under an associative ``add``.

    Every pass adds the total that ends 1, 2, 4, ... places before, so n values take n log n steps and no array grows.
    """
    widths = F.array(*(F.lit(1 << k) for k in range(31)))
    widen = lambda totals, width: F.transform(
        totals, lambda own, i: F.when(i >= width, add(F.get(totals, i - width), own)).otherwise(own)
    )
    return _bound(values, lambda v: F.aggregate(F.filter(widths, lambda width: width < F.size(v)), v, widen))


def _located(text: Column, matches: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of the matches of one kind; positions are summed from the pieces between them.

    Context words may stand on either side, up to ``CONTEXT_CHARS`` away.  Matches and short pieces without letters
    add nothing to that distance, so the words around a list count for every number in it.
    """
    chars = F.lit(CONTEXT_CHARS)

    def step(piece: Column, match: Column) -> Column:
        blank = (F.length(piece) < chars) & ~piece.rlike(r"\p{L}")
        side = lambda part: F.when(blank, "").otherwise(F.concat(F.lower(part), F.lit(" ")))
        taken = F.lit(kind.taken) if kind.taken else F.coalesce(F.length(match), F.lit(0))
        return F.struct(
            (F.length(piece) + taken).alias("at"), side(F.right(piece, chars)).alias("before"),
            side(F.left(piece, chars)).alias("after"), taken.alias("taken"), match.alias("match"),
        )

    def follow(earlier: Column, own: Column) -> Column:
        before = F.right(F.concat(earlier["before"], own["before"]), chars)
        return own.withField("at", earlier["at"] + own["at"]).withField("before", before)

    def precede(later: Column, own: Column) -> Column:
        return own.withField("after", F.left(F.concat(own["after"], later["after"]), chars))

    def spans(steps: Column) -> Column:
        def span(step: Column, i: Column) -> Column:
            start = step["at"] - step["taken"]
            near = step["before"].rlike(kind.context) | F.get(steps, i + 1)["after"].rlike(kind.context)
            score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            found = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(step["match"])).alias("end"),
                F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"),
            )
            return F.when(step["match"].isNotNull() & kind.valid(step["match"]), found)

        return F.filter(F.transform(steps, span), lambda found: found.isNotNull())

    steps = _running(F.zip_with(F.split(text, kind.pattern, -1), matches, step), follow)
    return _bound(F.reverse(_running(F.reverse(steps), precede)), spans)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind; only texts with a match are cut into pieces."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.taken else 0))
    located = lambda found: F.when(F.size(found) > 0, _located(text, found, rank, kind))
    return F.coalesce(_bound(matches, located), F.array()).cast(f"array<{ENTITY}>")


def with_personal_data(docs: DataFrame, min_score: float = 0.5, name: str = "entities") -> DataFrame:
    """Add column ``name``: the personal data of ``text``, ordered by start and kind.

    Each has ``start`` and ``end`` in code points (end exclusive), ``kind`` and ``score``.  Kinds without a
    checksum of their own need a context word to reach ``min_score``.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    needed = {"email": "@", "phone": "+"}
    none = F.array().cast(f"array<{ENTITY}>")
    found = [
        F.when(text.contains(needed[kind.name]), _spans(text, rank, kind)).otherwise(none)
        if kind.name in needed
        else _spans(text, rank, kind)
        for rank, kind in enumerate(KINDS)
    ]
    entities = F.filter(F.array_sort(F.concat(*found)), lambda e: e["score"] >= min_score)
    return docs.withColumn(name, entities)


def masked_text(name: str = "entities") -> Column:
    """``text`` with every span of column ``name`` replaced by its kind in angle brackets; overlaps merge.

    The text is cut into blocks first, since finding a position takes time that grows with all characters before it.
    """
    size = F.lit(BLOCK_CHARS)

    def part(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / size).cast("int")
        around = F.slice(blocks, first + 1, F.floor(end / size).cast("int") - first + 1)
        return F.substr(F.array_join(around, ""), start - first * size + 1, end - start)

    def masked(blocks: Column, ends: Column) -> Column:
        def replaced(span: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(span["start"] >= done, F.concat(part(blocks, done, span["start"]), label)).otherwise("")

        rest = part(blocks, F.element_at(ends, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(name, replaced), ""), rest)

    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    ends = _running(F.transform(name, lambda span: span["end"]), lambda a, b: F.greatest(a, b))
    whole = _bound(blocks, lambda blocks: _bound(ends, lambda ends: masked(blocks, ends)))
    return F.when(F.size(name) > 0, whole).otherwise(F.col("text"))


def personal_data_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(F.filter("entities", lambda e: e["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("entities")).alias("spans"),
        F.coalesce(F.array_min(F.transform("entities", lambda e: e["score"])), F.lit(0.0)).alias("lowest_score"),
    )
