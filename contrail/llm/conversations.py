"""Conversations repaired so that their roles follow a grammar.

Turns get lost, repeated, cut off or given to the wrong speaker. A repair
deletes, re-labels and inserts turns until the roles make a sentence of the
grammar, at the lowest cost. It is found by generalised LR parsing: all
parses go on at once, each with a stack of parser states. Stacks share their
lower parts, and stacks that become equal merge into one, which keeps the
cheapest edits so far.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written

#: An optional system turn, then pairs of a user's and an assistant's turn, or nothing.
ROLE_GRAMMAR = (("talk", ()), ("talk", ("pairs",)), ("talk", ("s", "pairs")), ("pairs", ("u", "a")), ("pairs", ("pairs", "u", "a")))
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3
_FOLLOWS = {"su", "ua", "au"}
_SPACE = " \t\n\v\f\r"


class RoleParser:
    """The LR automaton of a grammar. A stack is its top state and the stack
    below; a state is a set of rules, each with the number of symbols read."""

    def __init__(self, rules=ROLE_GRAMMAR):
        self.rules = [("", (rules[0][0],)), *rules]
        self.bottom = (self._closed({(0, 0)}), None)
        self.after = lru_cache(10_000)(self._after)
        self.complete = lru_cache(10_000)(lambda stack: any((0, 1) in top[0] for top in self._reduced(stack)))

    def _closed(self, items: set[tuple[int, int]]) -> frozenset:
        todo = list(items)
        while todo:
            rule, read = todo.pop()
            wanted = self.rules[rule][1][read : read + 1]
            new = {(k, 0) for k, (head, _) in enumerate(self.rules) if (head,) == wanted} - items
            items |= new
            todo += new
        return frozenset(items)

    def _next(self, state: frozenset, symbol: str) -> frozenset:
        return self._closed({(rule, read + 1) for rule, read in state if self.rules[rule][1][read : read + 1] == (symbol,)})

    def _reduced(self, stack) -> set:
        """The stack and all that reductions make of it."""
        found, todo = {stack}, [stack]
        while todo:
            top = todo.pop()
            for rule, read in top[0]:
                head, body = self.rules[rule]
                if rule and read == len(body):
                    below = top
                    for _ in body:
                        below = below[1]
                    if (state := self._next(below[0], head)) and (state, below) not in found:
                        found.add((state, below))
                        todo.append((state, below))
        return found

    def _after(self, stack, symbol: str) -> tuple:
        """The stacks after one more symbol."""
        return tuple((state, top) for top in self._reduced(stack) if (state := self._next(top[0], symbol)))


class Repair:
    """The cheapest edits of one conversation, read turn by turn. Edits are
    K(eep), R(elabel), D(elete) and I(nsert); of equally cheap ones the first
    in alphabetical order are taken."""

    def __init__(self, parser: RoleParser):
        self.parser, self.tops, self.decided, self.initials = parser, {parser.bottom: (0, "")}, [], []

    @staticmethod
    def _offer(tops: dict, stack, way: tuple[int, str]) -> bool:
        if stack in tops and tops[stack] <= way:
            return False
        tops[stack] = way
        return True

    def _insert(self) -> None:
        todo = list(self.tops)
        while todo:
            stack = todo.pop(0)
            cost, edits = self.tops[stack]
            for role in ROLES:
                for new in self.parser.after(stack, role):
                    if self._offer(self.tops, new, (cost + INSERT, edits + "I")):
                        todo.append(new)

    def add(self, initial: str, useless: bool, cut_off: bool) -> None:
        """The next turn: its role's first letter, whether it has to go, and
        whether it ends too early."""
        self._insert()
        tops: dict = {}
        for stack, (cost, edits) in self.tops.items():
            self._offer(tops, stack, (cost + DELETE, edits + "D"))
            if not useless:
                cost += CUT_OFF * cut_off
                for new in self.parser.after(stack, initial):
                    self._offer(tops, new, (cost, edits + "K"))
                for role in ROLES:
                    for new in self.parser.after(stack, role):
                        self._offer(tops, new, (cost + RELABEL, edits + "R"))
        self.tops = tops
        self.initials.append(initial)
        if len(self.initials) % 500 == 0:  # what all have in common need not be carried on
            common = os.path.commonprefix([edits for _, edits in tops.values()])
            self.decided.append(common)
            self.tops = {stack: (cost, edits[len(common) :]) for stack, (cost, edits) in tops.items()}

    def finish(self) -> tuple[int, str, str]:
        """Cost, edits, and the first letters of the roles after them."""
        self._insert()
        cost, rest = min(way for stack, way in self.tops.items() if self.parser.complete(stack))
        edits, roles, turns = "".join([*self.decided, rest]), [], iter(self.initials)
        for edit in edits:
            initial = None if edit == "I" else next(turns)
            if edit == "K":
                roles.append(initial)
            elif edit != "D":
                roles.append("a" if roles and roles[-1] == "u" else "u")
        return cost, edits, "".join(roles)


_REPORT = pa.struct([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                    + [("audit", pa.string()), ("roles", pa.string())])
_EXAMINED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("report", _REPORT)])


class _Conversation:
    """What is remembered of a conversation while its turns pass by."""

    def __init__(self, conv_id, parser: RoleParser):
        self.conv_id, self.repair, self.seen, self.numbers = conv_id, Repair(parser), set(), []
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn, role: str, text: str) -> int:
        """Count the turn's first fault; returns the turn's place."""
        said, key = text.rstrip(_SPACE), hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        place = len(self.repair.initials)
        if place and self.repair.initials[-1] + role[:1] not in _FOLLOWS:
            self.counts["illegal"] += 1
        if turn is not None:  # turns come in order: the first, the last and how many differ
            first, last, n = self.numbers or (turn, None, 0)
            self.numbers = first, turn, n + (turn != last)
        self.repair.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
        return place

    def report(self) -> dict:
        if self.numbers:
            first, last, n = self.numbers
            self.counts["gaps"] = last - first + 1 - n
        cost, audit, roles = self.repair.finish()
        return {"conv_id": self.conv_id, "report": self.counts | {"cost": cost, "audit": audit, "roles": roles}}


def _examined(batches):
    parser, current = RoleParser(), None
    for batch in batches:
        for first in range(0, len(batch), 500):
            out = []
            for row in batch.slice(first, 500).to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    if current:
                        out.append(current.report())
                    current = _Conversation(row["conv_id"], parser)
                place = current.add(row["turn"], row["role"], row["text"])
                out.append({"conv_id": row["conv_id"], "place": place, "role": row["role"], "text": row["text"]})
            yield pa.RecordBatch.from_pylist(out, schema=_EXAMINED)
    if current:
        yield pa.RecordBatch.from_pylist([current.report()], schema=_EXAMINED)


def _edits(batches):
    for batch in batches:
        for row in batch.to_pylist():
            audit, place, at = row["audit"], 0, 0
            for first in range(0, len(audit), 10_000):
                out = []
                for edit in audit[first : first + 10_000]:
                    if edit != "D":
                        out.append({"conv_id": row["conv_id"], "at": at, "place": None if edit == "I" else place,
                                    "new_role": None if edit == "K" else ROLES[row["roles"][at]]})
                        at += 1
                    place += edit != "I"
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("place", pa.int64()),
                                                                        ("new_role", pa.string())]))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of rows (conv_id, turn, role, text).

    Returns a report and the repaired turns. The report has one row per
    conversation: gaps in the turn numbers; turns that are blank, duplicate
    or truncated (each counts by the first of these); illegal neighbours;
    the cost of the repair, its edits (audit) and the roles after it. Blank
    and duplicate turns are always deleted. The repaired turns are conv_id, at
    (0, 1, ...), role and text; inserted ones have an empty text.

    Turns are taken in the order of turn, role and text, nulls first. Null
    roles and texts are empty; rows without conv_id form one conversation;
    other columns are ignored. Of a conversation a task keeps a few bytes per
    turn, never its texts.
    """
    ordered = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    report = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles string"
    examined = written(ordered.mapInArrow(_examined, f"conv_id long, place long, role string, text string, report struct<{report.replace(' ', ':').replace(',:', ', ')}>"),
                       "examined-turns")
    reports = examined.where("report IS NOT NULL").select("conv_id", "report.*")
    edits = reports.select("conv_id", "audit", "roles").mapInArrow(_edits, "conv_id long, at long, place long, new_role string")
    turns = examined.where("place IS NOT NULL").select(F.col("conv_id").alias("id"), F.col("place").alias("from"), "role", "text")
    repaired = edits.join(turns, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("from")), "left")
    return reports, repaired.select("conv_id", "at", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
