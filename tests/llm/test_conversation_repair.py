"""Conversation repair against a search through all edits of short
conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from ledgerlens.llm.conversation_repair import Costs, Parse, repair_plans, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit string"


def best_by_search(turns: list[tuple[str, str]], costs: Costs) -> tuple[int, str, str]:
    """Least (cost, audit) over all edits with up to two insertions anywhere."""
    gaps = [""] + ["u", "a", "ua", "au"]
    found = []
    for inserted in product(gaps, repeat=len(turns) + 1):
        for edits in product(("D", "K", "Ru", "Ra"), repeat=len(turns)):
            cost = costs.insert * len("".join(inserted))
            audit, roles = "I" * len(inserted[0]), inserted[0]
            for (role, fault), edit, more in zip(turns, edits, inserted[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"D": costs.delete, "K": 0}.get(edit, costs.rerole) + (costs.unfinished if fault and edit != "D" else 0)
                audit += edit[0] + "I" * len(more)
                roles += {"D": "-", "K": role}.get(edit, edit[-1]) + more
            else:
                if re.fullmatch("(s?(ua)+)?", roles.replace("-", "")):
                    found.append((cost, audit, roles))
    return min(found)


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=2, delete=3, insert=1, unfinished=1), Costs(rerole=3, delete=6, insert=2, unfinished=0)])
def test_parse_equals_search(costs):
    rng = random.Random(5)
    for _ in range(60):
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 3))]
        parse = Parse(costs)
        for turn in turns:
            parse.read(*turn)
        assert parse.result() == best_by_search(turns, costs), turns


def test_long_conversation_takes_few_states():
    parse = Parse(Costs())
    for _ in range(100_000):
        parse.read("s", "")  # every turn must change, so two ways stay open
    assert parse.result() == (100_000, "DK" + "R" * 99_998, "-s" + "ua" * 49_999)


ROWS = [
    # a repeated answer, an unfinished last question
    (1, 1, "user", "How far is it?"), (1, 2, "assistant", "Two miles."), (1, 3, "assistant", "Two miles."), (1, 6, "user", "And by"),
    # nulls count as empty; a turn without number comes first
    (2, None, "system", "Be brief."), (2, 1, None, "Hello."), (2, 2, "assistant", None), (2, 3, "assistant", "Hi!"),
    (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    (4, 1, "user", " \n"),
]


def test_tables(spark):
    turns = spark.createDataFrame([(*row, "x", "y") for row in ROWS], SCHEMA)
    every = turns.select("conv_id", "text").union(spark.createDataFrame([(9, "x")], "conv_id long, text string"))
    rows = {r["conv_id"]: r for r in repair_report(turns, every).collect()}
    assert set(rows) == {1, 2, 4, 9, None}

    def told(conv):
        return tuple(rows[conv][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert told(1) == (2, 0, 1, 1, 1, 4, "KKDD")
    assert told(2) == (0, 1, 0, 0, 3, 3, "KRDK")
    assert told(4) == (0, 1, 0, 0, 0, 2, "D")
    assert told(9) == (0, 0, 0, 0, 0, 0, "")
    assert rows[1]["repaired_sha256"] == digest("user:How far is it?\nassistant:Two miles.")
    assert rows[2]["repaired_sha256"] == digest("system:Be brief.\nuser:Hello.\nassistant:Hi!")
    assert rows[4]["repaired_sha256"] == rows[9]["repaired_sha256"] == digest("")
    assert rows[None]["repaired_sha256"] == digest("user:Who?\nassistant:Me.")


def test_inserted_turns(spark):
    turns = spark.createDataFrame([(*row, "x", "y") for row in ROWS[:1]], SCHEMA)
    plans = repair_plans(turns, Costs(insert=1))
    assert [tuple(r) for r in repaired_turns(turns, plans).collect()] == [(1, 1, 1, "user", "How far is it?"), (1, 2, None, "assistant", "")]


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_report(turns, turns).collect() == []
    assert repaired_turns(turns, repair_plans(turns)).collect() == []
