import re

from pyspark.sql import functions as F

from tally.llm.personal_data import masked_text, with_personal_data

# All addresses, numbers and accounts here are made up for the test.
TEXTS = [
    None, "", "plain words", "a.b@c.de, x@y and a@b.c%x@y.z mail me@ex-a.mple.org.", "@" * 50 + "a" * 5000,
    "host 1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.02.3.255", "4111 1111 1111 1111, 4111-1111-1111-1112 and 12 34",
    "0" * 12 + " " + "0" * 25, "call +44 (20) 7946-0958. or +1 23 or +1234567890123456", "é😀 b@c.de 🙂 1.1.1.1",
    "1.1.1.1@x.y 4111111111111111@q.r +4111111111111111", "a" + ".b" * 20000 + "@c" + ".d" * 20000, "1.2.3.4" * 300,
]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return sorted(found)


def test_spans_equal_plain_matching(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for row in with_personal_data(docs).collect():
        assert [(e.start, e.rank, e.end) for e in row.entities if e.rank < 4] == _plain(row.text), row.doc_id


def test_checksum_context_and_mask(spark):
    texts = ["pay GB82 WEST 1234 5698 7654 32 now", "pay GB83 WEST 1234 5698 7654 32 now", "ssn 123-45-6789", "part 123-45-6789"]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = with_personal_data(docs).select(masked_text().alias("m")).collect()
    assert [r.m for r in found] == ["pay <IBAN> now", texts[1], "ssn <SSN>", texts[3], None]
    assert with_personal_data(docs.limit(0)).count() == 0


def test_account_numbers_end_at_their_length(spark):
    # Made up for the test.
    number = "DE89 3704 0044 0532 0130 00"
    around = ["{} Please pay", "{} BIC COBADEFF", "{} 250 EUR", "BE12 {} X", "{0} {0}", "{}"]
    texts = [t.format(n) for t in around for n in (number, number.replace(" ", ""))]
    docs = spark.createDataFrame([(t,) for t in [*texts, number + "1"]], "text string")
    found = [r.m for r in with_personal_data(docs).select(masked_text().alias("m")).collect()]
    assert found == [t.format("<IBAN>") for t in around for _ in range(2)] + [number + "1"]


def test_context_counts_on_both_sides_and_for_whole_lists(spark):
    # Made up for the test.
    many = [f"{k}-45-6789" for k in range(123, 163)]
    texts = [
        "SSN 123-45-6789, 234-56-7890", "123-45-6789 (SSN)", "SSN for Ann 123-45-6789 and for Bob 234-56-7890",
        "SSN:\n" + "\n".join(many), ", ".join(many) + " (SSN)", "SSN " + "of other things " * 5 + "123-45-6789",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [texts[r.doc_id][e.start : e.end] for e in r.entities] for r in with_personal_data(docs).collect()}
    assert found == {0: ["123-45-6789", "234-56-7890"], 1: many[:1], 2: ["123-45-6789", "234-56-7890"], 3: many, 4: many, 5: []}


def test_many_matches_in_one_text(spark):
    # Made up for the test.  Every kind of gap: none, blank, wide and without ASCII.
    pieces = [f"{'é😀 ' * (k % 7)}a{k}@b.cd{', ' * (k % 3 + 1)}10.0.0.{k % 300} {'x' * (k % 50)}" for k in range(30_000)]
    text = "".join(pieces)
    docs = spark.createDataFrame([(text,)], "text string")
    row = with_personal_data(docs).select("entities", masked_text().alias("masked")).first()
    assert [(e.start, e.rank, e.end) for e in row.entities] == _plain(text)
    parts, at = [], 0
    for e in row.entities:
        parts += [text[at : e.start], f"<{e.kind.upper()}>"]
        at = e.end
    assert row.masked == "".join(parts) + text[at:]
