"""The cheapest edits that give a conversation a well-formed order of roles.

A conversation is well formed if it is empty, or if user and assistant take turns
from a user's message to an assistant's, after at most one system message. Every
message is kept (K), given the role that is due (R) or deleted (D), and empty ones
can be inserted (I) anywhere. The initials of all edits, in order, are the audit.

A dynamic program goes through the messages and keeps the best audit for each role
that can come last. Audits are nodes that share their beginnings. Where two cost the
same, the first letter in which they differ decides. It is found by binary lifting
over hashes of their beginnings.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added to a message that stays although its text is cut off.
TRUNCATED_COST = 5
#: Initials of the roles that can follow each one; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A message is one letter: its role among these, times four, plus its fault.
ROLES, FAULTS = "sua?", ("none", "blank", "duplicate", "truncated")
FIRST_MARK = 65
#: After so many messages, the beginning that all audits share is written out.
BLOCK = 1000
_FACTOR, _PRIME = 1_000_003, (1 << 61) - 1


def due(last: str) -> str:
    """Initial of the role that is due after ``last`` when a message is inserted or changes its role."""
    return "a" if last == "u" else "u"


class Audits:
    """Strings of edits as nodes. Each knows its ancestors 1, 2, 4, ... edits before and a hash of the whole string."""

    def __init__(self):
        self.edits, self.hashes, self.ancestors = [""], [0], [()]

    def extend(self, node: int, edits: str) -> int:
        for edit in edits:
            ups = [node]
            while len(self.ancestors[ups[-1]]) >= len(ups):
                ups.append(self.ancestors[ups[-1]][len(ups) - 1])
            self.edits.append(edit)
            self.hashes.append((self.hashes[node] * _FACTOR + ord(edit)) % _PRIME)
            self.ancestors.append(tuple(ups))
            node = len(self.edits) - 1
        return node

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.edits[node])
            node = self.ancestors[node][0]
        return "".join(reversed(out))

    def _length(self, node: int) -> int:
        n = 0
        while node:
            step = len(self.ancestors[node]) - 1
            node, n = self.ancestors[node][step], n + (1 << step)
        return n

    def _shortened(self, node: int, by: int) -> int:
        for k in range(by.bit_length()):
            if by >> k & 1:
                node = self.ancestors[node][k]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        n, m = self._length(a), self._length(b)
        x, y = self._shortened(a, max(0, n - m)), self._shortened(b, max(0, m - n))
        if self.hashes[x] == self.hashes[y]:
            return n < m if x == y else self.text(a) < self.text(b)
        for k in reversed(range(len(self.ancestors[x]))):
            if k < len(self.ancestors[x]):
                up, vp = self.ancestors[x][k], self.ancestors[y][k]
                if self.hashes[up] != self.hashes[vp]:
                    x, y = up, vp
        if self.ancestors[x][0] != self.ancestors[y][0]:  # equal hashes of strings that may differ
            return self.text(a) < self.text(b)
        return self.edits[x] < self.edits[y]


def _offer(audits: Audits, best: dict[str, tuple[int, int]], last: str, cost: int, node: int, edit: str) -> None:
    """Take an edit after ``node`` as the best way to end with ``last``, if it is."""
    if last in best and cost > best[last][0]:
        return
    new = audits.extend(node, edit)
    if last not in best or cost < best[last][0] or audits.precedes(new, best[last][1]):
        best[last] = cost, new


def _with_inserts(audits: Audits, best: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    for last in ("", "s", "a", "u"):  # two inserts in a row can only be user and assistant
        if last in best:
            _offer(audits, best, due(last), best[last][0] + COST[INSERT], best[last][1], INSERT)
    return best


def cheapest_audit(marks: str) -> tuple[int, str]:
    """Cost and edits for a conversation with one mark for each message; of equally cheap ones the first in ASCII order."""
    audits, done = Audits(), []
    best = _with_inserts(audits, {"": (0, 0)})
    for i, mark in enumerate(marks, 1):
        role, fault = ROLES[(ord(mark) - FIRST_MARK) // 4], FAULTS[(ord(mark) - FIRST_MARK) % 4]
        before, best = best, {}
        for last, (cost, node) in before.items():
            _offer(audits, best, last, cost + COST[DELETE], node, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
            if role in FOLLOWERS[last]:
                _offer(audits, best, role, stays + COST[KEEP], node, KEEP)
            _offer(audits, best, due(last), stays + COST[REROLE], node, REROLE)
        best = _with_inserts(audits, best)
        if i % BLOCK == 0:
            texts = {last: audits.text(node) for last, (_, node) in best.items()}
            shared, audits = commonprefix(list(texts.values())), Audits()
            done.append(shared)
            best = {last: (best[last][0], audits.extend(0, t[len(shared):])) for last, t in texts.items()}
    cost, rest = min((best[last][0], audits.text(best[last][1])) for last in ("", "a") if last in best)
    return cost, "".join(done) + rest


@lru_cache(1 << 16)
def _short_audit(marks: str) -> tuple[int, str]:
    return cheapest_audit(marks)


def audit_of(marks: str) -> tuple[int, str]:
    """``cheapest_audit``; short conversations are remembered, because most of them look like many others."""
    return _short_audit(marks) if len(marks) <= 64 else cheapest_audit(marks)


def faults_of(marks: str) -> tuple[int, int, int, int]:
    """Numbers of blank, duplicate and truncated messages, and of neighbours whose roles can't follow each other."""
    roles = "".join(ROLES[(ord(m) - FIRST_MARK) // 4] for m in marks)
    faults = [(ord(m) - FIRST_MARK) % 4 for m in marks]
    return (faults.count(1), faults.count(2), faults.count(3),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
