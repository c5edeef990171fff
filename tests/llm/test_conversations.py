"""Conversation repair against a search through all edits; all turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from bidlake.llm import conversations
from bidlake.llm.audits import Audits, Costs, best_route, cheapest_paths
from bidlake.llm.conversations import conversation_digests, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(roles, faults, costs=Costs()):
    """Cost and audit by trying every edit from every state."""
    @lru_cache(None)
    def rest(i, last, added):
        offers = [(0, "")] if i == len(roles) and last in ("", "a") else []
        def offer(cost, edit, then):
            offers.append((cost + then[0], edit + then[1]))
        if i < len(roles):
            offer(costs.delete, "D", rest(i + 1, last, 0))
            if faults[i] != "x":
                stays = costs.broken if faults[i] == "!" else 0
                if roles[i] in FOLLOWS[last]:
                    offer(stays, "K", rest(i + 1, roles[i], 0))
                for r in set("ua") & set(FOLLOWS[last]):
                    offer(stays + costs.rerole, "R", rest(i + 1, r, 0))
        if added < 3:
            for r in set("ua") & set(FOLLOWS[last]):
                offer(costs.insert, "I", rest(i, r, added + 1))
        return min(offers, default=(10 ** 9, ""))
    return rest(0, "", 0)


@pytest.mark.parametrize("costs", [Costs(), Costs(insert=1), Costs(rerole=2, delete=2, insert=2, broken=1), Costs(rerole=3, delete=4, insert=1)])
def test_audits_are_cheapest_however_turns_are_cut(costs):
    draw = random.Random(1)
    for _ in range(600):
        n = draw.randint(0, 12)
        roles, faults = "".join(draw.choices("suuaa-", k=n)), "".join(draw.choices("...!x", k=n))
        cuts = sorted({0, n, *(draw.randint(0, n) for _ in range(draw.randint(0, 3)))})
        parts = list(zip(cuts, cuts[1:])) or [(0, 0)]
        paths = [cheapest_paths(roles[a:b], faults[a:b], a == 0, b == n, costs) for a, b in parts]
        route = best_route(paths)
        taken = [next(p for p in ps if (p.entry, p.exit) == ends) for ps, ends in zip(paths, zip(route, route[1:]))]
        assert (sum(p.cost for p in taken), "".join(p.audit for p in taken)) == cheapest(roles, faults, costs), (roles, faults)


def test_equal_hashes_do_not_make_audits_equal():
    class Colliding(Audits):
        PRIME = 1
    audits = Colliding()
    def chain(text):
        at = 0
        for edit in text:
            at = audits.add(at, edit)
        return at
    texts = ["", "K", "KK", "KD", "DK", "KKKKKR", "KKKKKD", "KKKKKDR"]
    assert all(audits.less(chain(a), chain(b)) == (a < b) for a in texts for b in texts)


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 2, "tool", "Two."), (2, None, "assistant", "Zero."),
        (3, 0, "user", None), (3, 1, None, " \t"), (4, 5, "user", "cut of"), (4, 6, "assistant", "Yes?"),
        (None, 0, "user", "Null id."), (None, 1, "assistant", "Still one.")] + [
        (5, i, ("user", "assistant")[i % 2], f"Turn {i}." if i % 7 else "") for i in range(40)]


@pytest.mark.parametrize("chunk", [4096, 3])
def test_reports_and_repaired_turns(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", chunk)
    turns = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' as step", "1 as cost")
    repaired = repair_conversations(spark, turns.repartition(3))
    found = {r.conv_id: r for r in repaired.report.collect()}
    assert tuple(found[1])[1:] == (1, 0, 0, 0, 0, 0, "KKK")
    # the assistant's turn without a number comes first, the copy goes and the tool becomes the assistant
    assert tuple(found[2])[1:] == (1, 0, 1, 0, 2, 5, "DKDR") and found[3].audit == "DD"
    assert (found[4].truncated, found[4].cost, found[4].audit) == (1, 4, "DD")
    assert found[None].audit == "KK"
    roles = "".join("ua"[i % 2] for i in range(40))
    # of the empty turns only the first is not a copy of an earlier one
    assert (found[5].cost, found[5].audit) == cheapest(roles, "".join("." if i % 7 else "x" for i in range(40)))

    lines = {}
    for r in sorted(repaired.turns.collect(), key=lambda r: (r.chunk, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:One.", "assistant:Two."]
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired.turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(ls).encode()).hexdigest() for c, ls in lines.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    repaired = repair_conversations(spark, none)
    assert repaired.report.count() == 0 and conversation_digests(repaired.turns).count() == 0
