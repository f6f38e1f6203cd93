"""Conversation repair against all short edit sequences. All turns are made up for the tests."""

import itertools
import re

import pytest

from turnstile.llm import turns
from turnstile.llm.turns import DUPLICATE, TRUNCATED, cheapest_edits

WELL_FORMED = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def every_repair(codes):
    """(cost, edits) of every sequence with at most two inserts in a row, and one for each turn, that gives a well-formed conversation."""
    own = {1: "s", 2: "u", 3: "a"}
    for choice in itertools.product(*[[c for c in "DKR" if c == "D" or code // 4 not in (1, 2)] for code in codes]):
        for inserts in itertools.product(range(3), repeat=len(codes) + 1):
            if sum(inserts) > len(codes):  # no turn needs more than one new partner
                continue
            for roles in itertools.product("ua", repeat=sum(inserts) + choice.count("R")):
                given, audit, made, cost = iter(roles), "", "", 0
                for code, edit, n in itertools.zip_longest(codes, choice, inserts):
                    made += "".join(next(given) for _ in range(n))
                    audit += "I" * n
                    cost += 2 * n
                    if edit:
                        audit += edit
                        made += next(given) if edit == "R" else own.get(code % 4, "?") if edit == "K" else ""
                        cost += {"D": 3, "K": 0, "R": 2}[edit] + (code // 4 == 3 and edit != "D")
                if WELL_FORMED.fullmatch(made):
                    yield cost, audit


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_cheapest_edits_match_brute_force(length):
    kinds = [0, 1, 2, 3, 4 * DUPLICATE + 2, 4 * TRUNCATED + 3][-5 if length > 2 else 0:]
    for codes in itertools.product(kinds, repeat=length):
        found = list(cheapest_edits(bytearray(codes)))
        assert (sum(cost for _, _, cost in found), "".join(edit for edit, _, _ in found)) == min(every_repair(codes)), codes


def test_long_conversation_costs_the_same_from_both_ends():
    codes = bytearray([2, 3, 3, 2, 14, 1, 2, 3] * 5000)
    found = list(cheapest_edits(codes))
    costs = turns.LAST
    for code in reversed(codes):
        costs = turns.before_row(costs, code, {})
    assert sum(cost for _, _, cost in found) == costs[turns.NOTHING]


def repaired(spark, rows, schema=SCHEMA):
    return turns.repaired(spark.createDataFrame(rows, schema)).orderBy("conv_id", "place").collect()


def test_faults_and_edits(spark):
    rows = [(1, 2, "user", "More?"), (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi! "), (1, 3, "assistant", "and then"),
            (1, 4, "user", " \t"), (1, 5, "user", "Hello."), (1, 5, "user", "Hello.")]
    found = repaired(spark, rows)
    assert [(r.edit, r.fault, r.turn, r.new_role, r.cost) for r in found] == [
        ("K", "", 0, "user", 0), ("K", "", 1, "assistant", 0), ("K", "", 2, "user", 0), ("K", "truncated", 3, "assistant", 1),
        ("D", "blank", 4, None, 3), ("D", "duplicate", 5, None, 3), ("D", "duplicate", 5, None, 3)]


def test_nulls_copies_and_other_columns(spark):
    rows = [(None, None, None, None, "x"), (2, None, None, "Yes.", "x"), (2, 1, "assistant", "Done.", "y"), (2, 1, "assistant", "Done.", "y")]
    found = repaired(spark, rows, "conv_id long, turn long, role string, text string, place string")
    assert [(r.conv_id, r.edit, r.fault, r.new_role) for r in found] == [
        (None, "D", "blank", None), (2, "R", "", "user"), (2, "K", "", "assistant"), (2, "D", "duplicate", None)]


def test_no_turns(spark):
    assert repaired(spark, []) == []


def test_texts_beyond_memory_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(turns, "HELD_CHARS", 50)
    conversation = turns.Waiting(1)
    rows = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i} of a long talk.") for i in range(100)]
    for i, row in enumerate(rows):
        conversation.add(row, 2 + i % 2)
    assert conversation.file is not None
    assert [(e[4], e[5], e[6]) for e in conversation.edits()] == rows
