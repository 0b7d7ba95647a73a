"""Repairs of conversations against a plain search over all edits."""

import hashlib
import random
import re
from functools import cache

import pytest

from aerostat.llm.repair import SIGNS, SuffixGraph, cheapest_repairs, repair_report, repaired_turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}
STAYS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    """Role, text and first fault of each turn, given as (role, text)."""
    seen, found = set(), []
    for role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated"
        found.append((role, text, fault))
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost, audit and repaired turns: the least of all ways to edit, compared as whole strings."""
    turns = faults(turns)

    @cache
    def best(at, last, inserted):
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        if inserted < 2:
            cost, audit, rest = best(at, NEXT[last], inserted + 1)
            ways.append((2 + cost, "I" + audit, ((ROLE[NEXT[last]], ""), *rest)))
        if at < len(turns):
            role, text, fault = turns[at]
            cost, audit, rest = best(at + 1, last, 0)
            ways.append((3 + cost, "D" + audit, rest))
            if fault in ("", "truncated"):
                cost, audit, rest = best(at + 1, NEXT[last], 0)
                ways.append((2 + bool(fault) + cost, "R" + audit, ((ROLE[NEXT[last]], text), *rest)))
                if role and role[0] in STAYS[last]:
                    cost, audit, rest = best(at + 1, role[0], 0)
                    ways.append((bool(fault) + cost, "K" + audit, ((role, text), *rest)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def made_up(count):
    """Conversations made up for the test: odd roles, blank, cut and repeated turns, missing turn numbers."""
    draw, rows = random.Random(3), []
    for conversation in range(count):
        turn = draw.randrange(3)
        for _ in range(draw.randrange(1, 9)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""])
            rows.append((conversation, turn, role, draw.choice(["Yes.", "No!", "Why?  ", "and so", "", " \n", "One.", "Two.", "x" * 100])))
            turn += draw.choice([1, 1, 1, 2])
    return rows


@pytest.fixture(scope="module")
def conversations(spark):
    rows = made_up(300)
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)


def test_repairs_are_those_of_a_plain_search(spark, conversations):
    rows, turns = conversations
    report = {r.conv_id: r for r in repair_report(turns, turns.select("conv_id").union(spark.range(999, 1000).toDF("conv_id"))).collect()}
    assert report.pop(999)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conversation, found in report.items():
        own = [(turn, role, text) for c, turn, role, text in rows if c == conversation]
        cost, audit, repaired = cheapest([(role, text) for _, role, text in own])
        assert (found.cost, found.audit) == (cost, audit)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        kinds = [fault for *_, fault in faults([(role, text) for _, role, text in own])]
        assert (found.blank, found.duplicate, found.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:], strict=False)]
        assert found.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert found.gaps == own[-1][0] - own[0][0] + 1 - len(own)
    assert len(report) == 300


def test_repaired_turns_follow_the_grammar(conversations):
    _, turns = conversations
    repaired = {}
    for row in sorted(repaired_turns(turns, cheapest_repairs(turns)).collect(), key=lambda r: (r.conv_id, r.place)):
        repaired[row.conv_id] = repaired.get(row.conv_id, "") + row.role[0]
    assert all(re.fullmatch(r"s?(ua)+", roles) for roles in repaired.values())


def test_conversations_that_end_alike_share_their_nodes():
    graph = SuffixGraph()
    ending = SIGNS[8] + SIGNS[12] + SIGNS[8] + SIGNS[12]
    graph.add(ending)
    nodes = len(graph.after)
    node = graph.add(SIGNS[4] + ending)
    assert len(graph.after) == nodes + 1
    assert graph.costs[node][0] == 0 and graph.audit(node, SIGNS[4] + ending) == "KKKKK"


def test_odd_rows_and_long_conversations(spark):
    rows = [(None, None, None, None, 1), (None, 2, "user", "Hi.", 1), (None, 2, "user", "Hi.", 1), (5, None, "user", "a.", 1), (5, None, "assistant", "b.", 1)]
    rows += [(6, turn, ("user", "assistant")[turn % 2], f"{turn}.", 1) for turn in range(10_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    found = {r.conv_id: r for r in repair_report(turns, turns).collect()}
    assert (found[None].blank, found[None].duplicate, found[None].gaps, found[None].cost, found[None].audit) == (1, 1, 0, 8, "DKDI")
    assert (found[5].gaps, found[5].cost, found[5].audit) == (0, 4, "IKKI")  # the assistant comes first, by name
    assert (found[6].cost, found[6].audit) == (2, "K" * 10_001 + "I")
    assert repair_report(turns.where("false"), turns.where("false")).count() == 0
