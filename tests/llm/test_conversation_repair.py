"""Conversation repair against plain dynamic programming over strings.

All messages below are made up for the tests.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from wordcast.llm.conversation_repair import apply_repairs, cheapest_edits, find_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string, position long"
MARKS = st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from(["", "", "blank", "duplicate", "truncated"])), max_size=12)


def by_strings(rows):
    """(cost, edits) from the last row back; written: "", "s", "u" or "a"."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def with_insertions(found):
        for _ in range(3):
            found = {w: min([found[w]] + [(c + 2, "I" + e) for c, e in [found[after[w]]]]) for w in found}
        return found

    best = with_insertions({"": (0, ""), "s": (99, "~"), "u": (99, "~"), "a": (0, "")})
    for initial, fault in reversed(rows):
        found = {}
        for written in after:
            ways = [(3, "D", written)]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                ways.append((2 + extra, "R", after[written]))
                if initial == after[written] or (initial, written) == ("s", ""):
                    ways.append((extra, "K", initial))
            found[written] = min((cost + best[to][0], edit + best[to][1]) for cost, edit, to in ways)
        best = with_insertions(found)
    return best[""]


@settings(max_examples=300, deadline=None)
@given(MARKS)
def test_edits_are_the_cheapest_and_first_in_order(rows):
    assert cheapest_edits(rows) == by_strings(rows)


@settings(max_examples=10, deadline=None)
@given(MARKS.filter(bool), st.integers(500, 1100))
def test_long_conversations_are_joined_from_blocks(rows, length):
    rows = (rows * length)[:length]
    assert cheapest_edits(rows) == by_strings(rows)


def test_faults_and_repaired_messages(spark):
    rows = [(1, 5, "user", "Hello there."), (1, 2, "system", "Be kind."), (1, 6, "user", "Are you in?"),
            (1, 9, "assistant", "I am \n"), (1, 9, "assistant", "I am \n"), (1, None, "user", " \t"),
            (2, None, None, None), (None, 1, "user", "No id."), (3, 1, "assistant", "x" * 300_000 + "!")]
    conversations = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)
    repairs = find_repairs(conversations)
    found = {r.conv_id: r for r in repairs.collect()}
    assert tuple(found[1])[1:] == (4, 1, 1, 1, 3, 9, "DKKIKKD")
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 3, "D")
    assert (found[None].cost, found[None].audit) == (2, "KI")
    assert (found[3].cost, found[3].audit) == (2, "IK")
    messages = sorted(map(tuple, apply_repairs(conversations, repairs).where("conv_id = 1").collect()))
    assert [m[1:] for m in messages] == [
        (1, "system", "Be kind.", "K"), (2, "user", "Hello there.", "K"), (3, "assistant", "", "I"),
        (4, "user", "Are you in?", "K"), (5, "assistant", "I am \n", "K")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_repairs(empty).collect() == []
    assert apply_repairs(empty, find_repairs(empty)).collect() == []
