"""Cheapest edits that give a conversation a legal order of roles.

The edits chosen so far (an audit) are a chain of linked nodes, so candidates share
all they have in common.  Equally cheap audits are put in order by the first edit in
which they differ, which binary-lifting links and prefix hashes find in a logarithmic
number of steps.
"""

from __future__ import annotations

from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads: an optional system turn, then user and assistant in turns.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
SPEAKERS = {"u": "user", "a": "assistant"}

#: How a turn may be treated: as it is, at the price of a broken text, or not at all.
SOUND, BROKEN, SPOILT = ".", "!", "x"


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    broken: int = 5


class Path(NamedTuple):
    """The cheapest audit of some turns between two states, and its place among those from `entry`."""

    entry: int
    exit: int
    cost: int
    rank: int
    audit: str


class Audits:
    """Audits as nodes (edit, link to the audit before it), numbered from 0, the empty one."""

    BASE, PRIME = 0x2545F491, (1 << 61) - 1

    def __init__(self):
        self.edit, self.hash, self.length, self.up = [""], [0], [0], [()]

    def add(self, before: int, edit: str) -> int:
        """The audit `before` with one more edit."""
        up, k = [before], 0
        while k < len(self.up[up[k]]):
            up.append(self.up[up[k]][k])
            k += 1
        self.edit.append(edit)
        self.hash.append((self.hash[before] * self.BASE + ord(edit)) % self.PRIME)
        self.length.append(self.length[before] + 1)
        self.up.append(tuple(up))
        return len(self.edit) - 1

    def cut(self, a: int, length: int) -> int:
        """The first `length` edits of an audit."""
        drop, k = self.length[a] - length, 0
        while drop:
            if drop & 1:
                a = self.up[a][k]
            drop >>= 1
            k += 1
        return a

    def same(self, a: int, b: int) -> bool:
        """Whether two audits of one length are equal.  Equal hashes are checked edit by edit."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether `a` comes before `b` in ASCII order."""
        shorter = self.length[a] < self.length[b]
        length = min(self.length[a], self.length[b])
        a, b = self.cut(a, length), self.cut(b, length)
        if self.same(a, b):
            return shorter
        # climb to the first edit that differs: all before it is the longest common prefix
        for k in reversed(range(len(self.up[a]))):
            if k < len(self.up[a]) and not self.same(self.up[a][k], self.up[b][k]):
                a, b = self.up[a][k], self.up[b][k]
        return self.edit[a] < self.edit[b]

    def text(self, a: int) -> str:
        edits = []
        while a:
            edits.append(self.edit[a])
            a = self.up[a][0]
        return "".join(reversed(edits))


def _offer(audits: Audits, cells: dict, state: int, cost: int, before: int, edit: str) -> bool:
    """Keep an audit as that of `state` if it is cheaper than the one there, or as cheap and before it."""
    held = cells.get(state)
    if held and held[0] < cost:
        return False
    node = audits.add(before, edit)
    if held and held[0] == cost and not audits.less(node, held[1]):
        return False
    cells[state] = (cost, node)
    return True


def _with_inserts(audits: Audits, cells: dict, costs: Costs) -> dict:
    """Also reach states by adding turns; two in a row lead everywhere that more would."""
    cells = dict(cells)
    for _ in range(2):
        for state, (cost, node) in list(cells.items()):
            for role in SPEAKERS.keys() & NEXT[state].keys():
                _offer(audits, cells, NEXT[state][role], cost + costs.insert, node, "I")
    return cells


def cheapest_paths(roles: str, faults: str, first: bool, last: bool, costs: Costs = Costs()) -> list[Path]:
    """The cheapest audits of consecutive turns, for every state before and after them.

    `roles` has each turn's initial, `faults` how it may be treated.  Edits are K(eep),
    R(erole), D(elete) and I(nsert); I stands before the turn it is added ahead of, at the end only
    after the `last` turn.  The `first` turns begin in `START`, the last ones end complete.
    """
    if costs.insert <= 0:
        raise ValueError("an added turn must cost something")
    found = []
    for entry in (START,) if first else NEXT:
        audits = Audits()
        cells = {entry: (0, 0)}
        for role, fault in zip(roles, faults):
            after = {}
            for state, (cost, node) in _with_inserts(audits, cells, costs).items():
                _offer(audits, after, state, cost + costs.delete, node, "D")
                if fault != SPOILT:
                    cost += costs.broken if fault == BROKEN else 0
                    if role in NEXT[state]:
                        _offer(audits, after, NEXT[state][role], cost, node, "K")
                    for other in SPEAKERS.keys() & NEXT[state].keys():
                        _offer(audits, after, NEXT[state][other], cost + costs.rerole, node, "R")
            cells = after
        if last:
            cells = {s: c for s, c in _with_inserts(audits, cells, costs).items() if s in COMPLETE}
        rank = {s: sum(audits.less(other, node) for _, other in cells.values()) for s, (_, node) in cells.items()}
        found += [Path(entry, s, cost, rank[s], audits.text(node)) for s, (cost, node) in cells.items()]
    return found


def best_route(parts: list[list[Path]]) -> list[int]:
    """The state that each part of a conversation is entered in, on the cheapest way through all.

    Two audits of one part with different ends differ before either ends, so of
    equally cheap ways the one with the least rank in the earliest part comes first.
    """
    ahead, choices = {s: 0 for s in COMPLETE}, []
    for part in reversed(parts):
        best = {}
        for p in part:
            if p.exit in ahead:
                offer = (p.cost + ahead[p.exit], p.rank, p.exit)
                best[p.entry] = min(best.get(p.entry, offer), offer)
        ahead = {entry: cost for entry, (cost, _, _) in best.items()}
        choices.append({entry: leads for entry, (_, _, leads) in best.items()})
    route = [START]
    for choice in reversed(choices):
        route.append(choice[route[-1]])
    return route


def repaired_turns(roles: str, audit: str, entry: int) -> list[tuple[int | None, str, str | None]]:
    """What an audit leaves: (turn, edit, new role) for each remaining turn; added ones have no turn."""
    state, at, out = entry, 0, []
    for edit in audit:
        if edit == "K":
            out.append((at, edit, None))
            state = NEXT[state][roles[at]]
        elif edit != "D":
            role = "u" if "u" in NEXT[state] else "a"
            out.append((None if edit == "I" else at, edit, SPEAKERS[role]))
            state = NEXT[state][role]
        at += edit != "I"
    return out
