"""Repaired conversations against a trial of all edits. All turns are made up for the test."""

import itertools
import random
import re
from collections import defaultdict

from contrail.llm.conversations import Repair, RoleParser, repair_conversations

ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, edits) of turns (initial, useless, cut off), by trying all edits
    with at most one inserted turn before each and two at the end."""
    found = []
    for edits in itertools.product("DKR", repeat=len(turns)):
        for inserted in itertools.product(range(2), repeat=len(turns)):
            for last in range(3):
                audit = "".join("I" * n + e for n, e in zip(inserted, edits)) + "I" * last
                cost = 3 * (sum(inserted) + last) + sum({"D": 4, "K": 0, "R": 3}[e] + 3 * (cut and e != "D") for e, (_, _, cut) in zip(edits, turns))
                kept = iter(zip(edits, turns))
                roles = [("." if e == "R" else t[0]) for e, t in ((("R", None) if c == "I" else next(kept)) for c in audit) if e != "D"]
                if any(t[1] and e != "D" for e, t in zip(edits, turns)):
                    continue
                n = len(roles)
                if any(n - s > 0 and (n - s) % 2 == 0 and all(r in (".", x) and (x != "s" or r == "s") for r, x in zip(roles, "s" * s + "ua" * n))
                       for s in (0, 1)) or not n:
                    found.append((cost, audit))
    return min(found)


def test_repairs_are_the_cheapest():
    chance, parser = random.Random(2), RoleParser()
    for _ in range(150):
        turns = [(chance.choice("uuaasx"), chance.random() < 0.15, chance.random() < 0.2) for _ in range(chance.randint(0, 4))]
        repair = Repair(parser)
        for turn in turns:
            repair.add(*turn)
        cost, audit, roles = repair.finish()
        assert (cost, audit) == cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "assistant", "So be it"),
            (2, None, None, None), (2, 3, "system", "Be kind."), (2, 4, "assistant", " \n"), (None, 0, "user", "Alone?")]
    rows += [(3, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(2_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    reports, repaired = repair_conversations(table)
    found = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    assert found[1] == (3, 0, 1, 1, 2, 4 + 4, "KKDD", "ua")
    assert found[2] == (0, 2, 0, 0, 2, 3 * 4, "DDD", "")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI", "ua")
    assert found[3] == (0, 0, 0, 0, 0, 0, "K" * 2_000, "ua" * 1_000)
    turns = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.at):
        turns[r.conv_id].append((r.role, r.text))
    assert turns == {1: [("user", "Hi."), ("assistant", "Yes.")], None: [("user", "Alone?"), ("assistant", "")],
                     3: [r[2:] for r in rows if r[0] == 3]}
    assert all(x.count() == 0 for x in repair_conversations(table.limit(0)))
