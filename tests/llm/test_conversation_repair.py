"""The conversations in these tests are made up."""

import re
from itertools import product

import pytest

from tally.llm.conversation_repair import audit_conversations, repaired_turns
from tally.llm.turn_grammar import cheapest_edits

TURNS = "conv_id long, turn int, role string, text string"
NAMES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def all_ways(letter):
    """Every edit of one turn: its audit letter, cost, and the role initial that stays."""
    yield "D", 4, ""
    if letter != "x":
        flaw = 3 * letter.isupper()
        yield "K", flaw, letter.lower()
        yield "R", 3 + flaw, "u"
        yield "R", 3 + flaw, "a"


def first_of_cheapest(sequence, inserted=2):
    """Try every edit of every turn with up to two inserted turns at every place."""
    best = None
    added = ["", *("".join(p) for n in range(1, inserted + 1) for p in product("ua", repeat=n))]
    for edits in product(*(all_ways(letter) for letter in sequence)):
        for gaps in product(added, repeat=len(sequence) + 1):
            roles = gaps[0] + "".join(edit[2] + gap for edit, gap in zip(edits, gaps[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(gaps[0]) + "".join(edit[0] + "I" * len(gap) for edit, gap in zip(edits, gaps[1:]))
                way = (sum(edit[1] for edit in edits) + 3 * audit.count("I"), audit)
                best = way if best is None else min(best, way)
    return best


def test_edits_equal_a_search_of_all_edits():
    sequences = ["".join(s) for n in range(3) for s in product("suaoSUAx", repeat=n)]
    sequences += ["uua", "aua", "sus", "auS", "xAU", "sau", "uuu", "aaa"]
    assert cheapest_edits(sequences) == [first_of_cheapest(s) for s in sequences]


def test_shared_and_long_sequences_are_solved_alike():
    sequences = ["uauaU", "sua" * 7, "u" * 33, "a", "ua" * 5000]
    assert cheapest_edits(sequences) == [cheapest_edits([s])[0] for s in sequences]
    assert cheapest_edits(["ua" * 100_000])[0] == (0, "K" * 200_000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi there!"), (1, 1, "assistant", "Hi there!"), (1, 4, "user", "More?"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "user", "One."), (2, 3, "assistant", "cut off in"),
        (3, None, None, None), (3, None, "user", " \t\n"),
        (4, None, "user", "First."), (4, 7, "assistant", "Last. \n"), (4, 7, "tool", "Call."),
        (None, 1, "system", "Rules."),
    ]
    return spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", audit string")


def test_faults_and_edits(turns):
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 7, "KKDKI"),
        2: (0, 0, 1, 1, 2, 10, "KIKDK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 1, 4, "KKD"),
        None: (0, 0, 0, 0, 0, 4, "D"),
    }


def test_repaired_turns_follow_the_audit(turns):
    rows = repaired_turns(turns, audit_conversations(turns)).orderBy("conv_id", "place").collect()
    found = {}
    for r in rows:
        assert r.place == len(found.setdefault(r.conv_id, []))
        found[r.conv_id].append((r.role, r.text))
    assert found == {
        1: [("user", "Hello."), ("assistant", "Hi there!"), ("user", "More?"), ("assistant", "")],
        2: [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "cut off in")],
        4: [("user", "First."), ("assistant", "Last. \n")],
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], TURNS)
    audits = audit_conversations(empty)
    assert audits.collect() == [] and repaired_turns(empty, audits).collect() == []
