import re
from hashlib import sha256
from itertools import product

import pytest

from hitcount.llm import conversation_repair as cr
from hitcount.llm import edit_audits as ea

MESSAGES = "conv_id long, turn long, role string, text string"


def by_trying_all(marks):
    """Every string of edits with up to two inserts anywhere, checked against the pattern of roles."""
    found = []
    gaps = [g for g in product(("", "I", "II"), repeat=len(marks) + 1)]
    for edits in product("KRD", repeat=len(marks)):
        for gap in gaps:
            audit = gap[0] + "".join(e + g for e, g in zip(edits, gap[1:]))
            cost, roles, at = 0, "", 0
            for edit in audit:
                cost += ea.COST[edit]
                if edit == "I":
                    roles += ea.due(roles[-1:])
                    continue
                role, fault = ea.ROLES[(ord(marks[at]) - 65) // 4], (ord(marks[at]) - 65) % 4
                at += 1
                if edit == "D":
                    continue
                cost += 5 * (fault == 3) + 1000 * (fault in (1, 2))
                roles += role if edit == "K" else ea.due(roles[-1:])
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
    return min(found)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_audit_is_the_cheapest_and_first(length):
    letters = "AEIMDHL" + "B"
    for marks in product(letters, repeat=length):
        assert ea.cheapest_audit("".join(marks)) == by_trying_all(marks)


def test_long_conversations_are_audited_in_blocks(monkeypatch):
    import random
    rng = random.Random(1)
    marks = ["".join(rng.choice("AEIEIEIMDHLB") for _ in range(n)) for n in (50, 333, 700)]
    whole = [ea.cheapest_audit(m) for m in marks]
    monkeypatch.setattr(ea, "BLOCK", 7)
    assert [ea.cheapest_audit(m) for m in marks] == whole


def test_equal_hashes_are_verified(monkeypatch):
    marks = "EEIIEDHAEI" * 5
    expected = ea.cheapest_audit(marks)
    monkeypatch.setattr(ea, "_PRIME", 3)
    assert ea.cheapest_audit(marks) == expected


def brute_force(rows):
    """Faults, digest and repaired messages of one conversation, in plain Python."""
    seen, marks, texts = set(), "", []
    for role, text in rows:
        ink = text.strip(" \t\n\x0b\x0c\r")
        fault = 1 if not ink else 2 if (role, text) in seen else 3 if ink[-1] not in ".!?" else 0
        seen.add((role, text))
        marks += chr(65 + 4 * ("sua".find(role[:1]) if role[:1] and role[0] in "sua" else 3) + fault)
        texts.append((role, text))
    cost, audit = ea.cheapest_audit(marks)
    rewriter = cr.Rewriter(audit)
    return marks, cost, audit, [m for row in texts for m in rewriter.next(*row)]


def test_repaired_conversations(spark, monkeypatch):
    """The messages are made up for the test."""
    monkeypatch.setattr(cr, "PART_ROWS", 4)
    own = {1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!"), (4, "user", "Hi.")],
           2: [(None, "user", "cut off"), (0, "tool", "x."), (0, "tool", "x."), (9, None, None)],
           None: [(5, "", "no role."), (6, "assistant", "é ")],
           3: [(i // 3, ("user", "assistant")[i * i % 3 % 2], f"Turn {i % 11}.") for i in range(60)],
           4: [(1, "user", " \n")]}
    rows = [(c, *m) for c, ms in own.items() for m in ms]
    found = {r.conv_id: r for r in cr.repair_digests(spark.createDataFrame(rows, MESSAGES).repartition(5)).collect()}
    order = cr.ordered_messages(spark.createDataFrame(rows, MESSAGES)).orderBy("row").collect()
    messages = cr.repair_conversations(spark.createDataFrame(rows, MESSAGES)).collect()
    assert set(found) == set(own)
    for c in own:
        told = [(r.role, r.text) for r in order if r.conv_id == c]
        marks, cost, audit, repaired = brute_force(told)
        r = found[c]
        assert (r.blank, r.duplicate, r.truncated, r.illegal) == ea.faults_of(marks)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        assert [(m.role, m.text) for m in sorted(messages, key=lambda m: m.place) if m.conv_id == c] == repaired
        turns = {t for t, _, _ in own[c] if t is not None}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert found[1].gaps == 1 and found[1].duplicate == 1 and found[4].audit == "D"


def test_no_messages(spark):
    assert cr.repair_digests(spark.createDataFrame([], MESSAGES)).collect() == []
    assert cr.repair_conversations(spark.createDataFrame([], MESSAGES)).collect() == []
