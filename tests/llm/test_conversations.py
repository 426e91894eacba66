"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from quarry.llm.conversations import cheapest_edits, classified_turns, conversation_repairs, repair_report, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place string, id int"


def _cheapest(turns):
    """The cheapest edits by trying them all in the order of cost, then initials."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "u", "a", "ua", "uaua")):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if turns[at] != "-":
                cut = turns[at].isupper()
                heapq.heappush(queue, (cost + cut, audit + "K", at + 1, roles + turns[at].lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + cut + 2, audit + "R", at + 1, roles + role))


def test_cheapest_edits_equal_an_exhaustive_search():
    short = ["".join(t) for n in range(4) for t in itertools.product("suaxSUAX-", repeat=n)]
    rng = random.Random(5)
    longer = ["".join(rng.choice("suauauaxUA-") for _ in range(rng.randrange(4, 9))) for _ in range(80)]
    for turns in short + longer:
        assert cheapest_edits(turns) == _cheapest(turns), turns


def test_a_long_conversation_costs_the_sum_of_its_independent_parts():
    # A system turn starts each block but the first after a sound end, so it must go or become another role.
    turns = "ua" * 40 + ("ua" * 30 + "-" + "U" + "a") * 60
    cost, audit = cheapest_edits(turns)
    assert cost == 60 * (3 + 1)
    assert audit.count("D") == 60 and audit.count("K") == len(turns) - 60


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 3, "user", "  \n"), (2, 4, "assistant", "Two"), (2, None, "user", "One?"),
        (3, 5, None, None), (3, 5, "assistant", "Alone."), (4, None, "tool", "x."), (None, 1, "user", "No id."),
        (None, 2, "assistant", "None."), (5, 0, "user", "a " * 50_000 + "."), (5, 1, "assistant", "b."),
    ]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)


def _digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_report(spark, turns):
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    # conv_id: gaps, blank, duplicate, truncated, illegal, cost, audit, digest
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", _digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 3 + 3 + 1, "KDDK", _digest("user:One?", "assistant:Two")),
        3: (0, 1, 0, 0, 1, 3 + 2, "DIK", _digest("user:", "assistant:Alone.")),
        4: (0, 0, 0, 0, 0, 3, "D", _digest()),
        5: (0, 0, 0, 0, 0, 0, "KK", _digest("user:" + "a " * 50_000 + ".", "assistant:b.")),
        9: (0, 0, 0, 0, 0, 0, "", _digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", _digest("user:No id.", "assistant:None.")),
    }


def test_repaired_turns(turns):
    classified = classified_turns(turns.where("conv_id = 3"))
    rows = repaired_turns(classified, conversation_repairs(classified)).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(3, 0, "I", "user", ""), (3, 1, "K", "assistant", "Alone.")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty, empty).collect() == []
