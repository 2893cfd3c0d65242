import itertools
import random

import pytest

from gradeline.llm.turn_repair import least_audits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, letter int"


def every_repair(letters):
    """Cost and audit of each way to repair, by plain recursion. No cheapest repair inserts three turns in a row."""

    def go(i, last, cost, audit, inserted):
        due = "a" if last == "u" else "u"
        if i == len(letters) and last in ("", "a"):
            yield cost, audit
        if inserted < 2:
            yield from go(i, due, cost + 5, audit + "I", inserted + 1)
        if i < len(letters):
            yield from go(i + 1, last, cost + 2, audit + "D", 0)
            turn, cut_off = letters[i].lower(), 5 * letters[i].isupper()
            if turn != "d":
                yield from go(i + 1, due, cost + 1 + cut_off, audit + "R", 0)
                if turn == due or (turn == "s" and not last):
                    yield from go(i + 1, turn, cost + cut_off, audit + "K", 0)

    return go(0, "", 0, "", 0)


def test_audits_are_the_least_of_all_repairs():
    conversations = ["".join(turns) for n in range(4) for turns in itertools.product("dsuaoSUAO", repeat=n)]
    conversations += ["".join(random.Random(i).choices("dsuauaUA", k=6)) for i in range(60)]
    assert list(zip(*least_audits(conversations))) == [min(every_repair(letters)) for letters in conversations]


def test_long_conversation():
    turns = "ua" * 5_000
    assert least_audits(["s" + turns, turns[1:], "ua"]) == ([0, 2, 0], ["K" * 10_001, "D" + "K" * 9_998, "KK"])


@pytest.fixture(scope="module")
def repair(spark):
    # These chats are made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Where?"), (2, 0, "user", "Where?"), (2, 3, "assistant", " \n"), (2, 5, "user", "There."),
        (3, None, "user", "Why?"), (3, 1, None, "Because it"), (4, 7, "tool", None), (None, 0, "user", "Lost."),
        (5, 2, "user", "One."), (5, 1, "assistant", "Two."),
    ]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return repair_conversations(turns, spark.createDataFrame([(1,), (6,), (2,), (3,), (4,), (5,)], "conv_id long"))


def test_reports(repair):
    assert sorted(tuple(row) for row in repair.reports.collect()) == [
        # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 3, 1, 1, 0, 1, 5, "KDDR"),
        (3, 0, 0, 0, 1, 1, 4, "DD"),
        (4, 0, 1, 0, 0, 0, 2, "D"),
        (5, 0, 0, 0, 0, 0, 2, "RR"),
        (6, 0, 0, 0, 0, 0, 0, ""),
    ]


def test_repaired_turns(repair):
    assert sorted(tuple(row) for row in repair.turns.collect()) == [
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hi!", "K"), (1, 2, "assistant", "Hello.", "K"),
        (2, 0, "user", "Where?", "K"), (2, 1, "assistant", "There.", "R"),
        (5, 0, "user", "Two.", "R"), (5, 1, "assistant", "One.", "R"),
    ]


def test_long_texts_and_empty_tables(spark):
    turns = spark.createDataFrame(
        [(1, i, "user" if i % 2 else "assistant", f"Turn {i}." * 10_000, "x", 1) for i in range(1, 8)], SCHEMA)
    reports, repaired = repair_conversations(turns)
    row = reports.first()
    assert (row.cost, row.audit) == min(every_repair("uauauau"))
    assert repair_conversations(turns.limit(0)).reports.count() == 0
    assert repair_conversations(turns.limit(0)).turns.count() == 0
