"""Repairs of conversations against a search over all edits; every turn is made up for the tests."""

import hashlib
import heapq
import random

import pytest

from meteoframe.llm.repair import _code, _solve, find_edits, repair_conversations, summarise_repairs

ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(turns):
    """The cheapest edits by trying them all in order of cost, then of their letters."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, place, last = heapq.heappop(waiting)
        if place == len(turns) and last in ("", "a"):
            return cost, audit
        if (place, last) in done:
            continue
        done.add((place, last))
        for role in set(ALLOWED[last]) - {"s"}:
            heapq.heappush(waiting, (cost + 5, audit + "I", place, role))
        if place < len(turns):
            initial, fault = turns[place]
            heapq.heappush(waiting, (cost + 2, audit + "D", place + 1, last))
            if fault in (None, "truncated"):
                stay = 5 if fault else 0
                for role in ALLOWED[last]:
                    if role == initial:
                        heapq.heappush(waiting, (cost + stay, audit + "K", place + 1, role))
                    if role != "s":
                        heapq.heappush(waiting, (cost + stay + 1, audit + "R", place + 1, role))


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(7)
    for _ in range(3000):
        turns = [(draw.choice("suauax"), draw.choice((None, None, None, "truncated", "blank"))) for _ in range(draw.randrange(1, 12))]
        codes = bytes(_code(r, f) for r, f in turns)
        cost, audit = search(turns)
        found = "".join(find_edits(codes))
        assert found == audit, turns


def test_long_conversations_are_solved_in_halves():
    draw = random.Random(3)
    turns = [(draw.choice("uaua"), draw.choice((None, None, "truncated"))) for _ in range(700)]
    assert "".join(_solve(bytes(_code(r, f) for r, f in turns))) == search(turns)[1]


def test_faults_and_texts_of_a_repaired_conversation(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi there! "),
        (1, 6, "user", " \n"), (1, 7, "assistant", "One more."), (1, 8, "user", "cut off"),
        (2, None, None, None), (3, 5, "user", "A."), (3, 6, "user", "B."), (None, 1, "user", "Q?"), (None, 2, "assistant", "R."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    repaired = repair_conversations(turns)
    kept = [(r.role, r.text) for r in repaired.where("conv_id = 1 and edit <> 'D'").collect()]
    assert kept == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "One more.")]
    got = {r.conv_id: r for r in summarise_repairs(repaired).collect()}
    digest = hashlib.sha256("system:Be kind.\nuser:Hello?\nassistant:One more.".encode()).hexdigest()
    assert tuple(got[1])[1:] == (3, 1, 1, 1, 1, 8, "KKDDDKD", digest)
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 0, 2, "D") and got[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 1, 1, "KR")
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert summarise_repairs(repair_conversations(turns.where("false"))).count() == 0


@pytest.mark.parametrize("size", [5000])
def test_one_huge_conversation(spark, size):
    turns = spark.range(size).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Text ', id, repeat(' x', 500), '.') as text", "'taken' as edit")
    row = summarise_repairs(repair_conversations(turns)).first()
    assert row.audit == "K" * size and row.cost == 0
