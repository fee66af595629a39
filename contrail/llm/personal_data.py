"""Personal data in texts, disguised forms included.

Identifiers are found in the text as it stands, and again in a plain form of
it. Two transducers make the plain form: one maps look-alike characters to
ASCII one for one, the other rewrites spelled digits and at/dot disguises.
Every rewrite remembers the source characters it stands for, so that what is
found in the plain form is reported where it stands in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Where in a run of its first characters a match can start at all: a search from a later one reaches the same end. So a
# long run is read once, not once for each of its characters.
_RUN_START = {"email": re.compile(r"(?<![A-Za-z0-9._%+-])" + _PATTERNS["email"].pattern),
              "ip": re.compile(r"(?<![0-9])" + _PATTERNS["ip"].pattern)}
_DIGIT = re.compile("[0-9]")

# Look-alikes of Latin letters, each above its letter, and of signs.
_ALIKE = "авеікмнорстухѕјԁАВЕІКМНОРСТУХЅЈαικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LATIN = "abeikmhopctyxsjdABEIKMHOPCTYXSJaiknopuxABEZHIKMNOPTYX"
_SIGNS = {"﹫": "@", "․": ".", "。": ".", "·": ".", "‐": "-", "‑": "-", "–": "-", "−": "-", "\xa0": " "}
_PLAIN = str.maketrans(_ALIKE, _LATIN) | str.maketrans(_SIGNS) | {0xFEE0 + c: c for c in range(0x21, 0x7F)}
_DISGUISED = re.compile("[" + re.escape("".join(map(chr, _PLAIN))) + "]")

# Names of the digits 0 to 9 in English, German, French and Spanish.
_NAMES = """
zero one two three four five six seven eight nine
null eins zwei drei vier fünf sechs sieben acht neun
zéro un deux trois quatre cinq six sept huit neuf
cero uno dos tres cuatro cinco seis siete ocho nueve
"""
_SPELLED = {name: str(k) for line in _NAMES.split("\n") for k, name in enumerate(line.split())}
_NAME = "|".join(sorted(_SPELLED, key=len, reverse=True))
# Domain endings that make "at .. dot .." an address and not prose.
_ENDINGS = "com|org|net|edu|gov|info|io|co|eu|us|uk|de|fr|es|example|test"
_AT = r"(?:(?<!\s)\s+)?[(\[{<]\s*at\s*[)\]}>]\s*"
_DOT = r"(?:(?<!\s)\s+)?[(\[{<]\s*(?:dot|punkt|point|punto)\s*[)\]}>]\s*|(?<!\s)\s+dot\s+"
_REWRITES = re.compile(
    rf"""(?P<at>{_AT}|(?<!\s)\s+at\s+(?=[a-z0-9-]+(?:(?:{_DOT}|\.)[a-z0-9-]+)*(?:{_DOT})(?:{_ENDINGS})\b))
       | (?P<dot>(?:{_DOT})(?=[a-z0-9]))
       | (?P<digits>\b(?:plus\s+)?(?:{_NAME})(?:[\s,-]+(?:{_NAME}|[0-9]+)\b)+)
       | (?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)""", re.VERBOSE | re.IGNORECASE)
_HINT = re.compile(rf"[(\[{{<]\s*(?:at|dot|punkt|point|punto)\s*[)\]}}>]|\sdot\s|[\u00ad\u200b-\u200d\u2060\ufeff]|\b(?:{_NAME})[\s,-]+(?:{_NAME}|[0-9]+)\b", re.IGNORECASE)


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = [int(x) for x in _DIGIT.findall(found)]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    doubled = [sum(divmod(2 * x, 10)) for x in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """The leftmost matches that don't overlap, in time that grows with the text."""
    anywhere, run_start, at = _PATTERNS[kind], _RUN_START.get(kind), 0
    if not run_start:
        yield from anywhere.finditer(text)
        return
    # After a match the rest of its run may start another one.
    while match := anywhere.match(text, at) or run_start.search(text, at):
        yield match
        at = match.end()


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of each identifier as written, by kind, then place."""
    for kind in KINDS:
        if _NEEDED[kind] in text:
            for match in _matches(kind, text):
                if _valid(kind, match[0]):
                    yield kind, *match.span()


def _written(match: re.Match) -> str:
    """What a disguise stands for."""
    if match["at"]:
        return "@"
    if match["dot"]:
        return "."
    if match["hidden"]:
        return ""
    words = re.findall(r"[^\W\d_]+|[0-9]+", match["digits"].lower())
    return "".join("+" if word == "plus" else _SPELLED.get(word, word) for word in words)


class PlainText:
    """The plain form of a text, and the way back from it to the text."""

    def __init__(self, text: str):
        folded = text.translate(_PLAIN) if _DISGUISED.search(text) else text
        self.changed = folded is not text
        parts, self.starts, self.sources, self.kept, at, length = [], [0], [(0, 0)], [True], 0, 0
        for match in _REWRITES.finditer(folded) if _HINT.search(folded) else ():
            new, (start, end) = _written(match), match.span()
            parts += folded[at:start], new
            length += start - at
            self.starts += length, length + len(new)
            self.sources += (start, end), (end, end)
            self.kept += False, True
            at, length, self.changed = end, length + len(new), True
        self.text = "".join(parts) + folded[at:]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that a span of the plain form stands for."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        begin = self.sources[first][0] + (start - self.starts[first] if self.kept[first] else 0)
        stop = self.sources[last][0] + end - self.starts[last] if self.kept[last] else self.sources[last][1]
        return begin, stop


def disguised_identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Identifiers that only the plain form shows, where they stand in the
    text; none that lies within a known one."""
    plain = PlainText(text)
    if plain.changed:
        spans = sorted((start, end) for _, start, end in known)
        starts, reach = [start for start, _ in spans], [0, *accumulate((end for _, end in spans), max)]
        for kind, a, b in identifiers(plain.text):
            start, end = plain.source(a, b)
            if end > reach[bisect_right(starts, start)]:
                yield kind, start, end


_SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, written and disguised for every row of docs (doc_id, text):
    the identifiers found as they stand and those found in disguise, by kind
    and place, as character offsets with the end left out. Null and empty texts
    have none; repeated rows are searched each; other columns are ignored. Long
    texts are searched whole, in time that grows with their length."""

    def found(batches):
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                written = list(identifiers(text or ""))
                rows.append((written, list(disguised_identifiers(text or "", written))))
            named = [[[dict(zip(("kind", "start", "end"), x, strict=True)) for x in row[k]] for row in rows] for k in (0, 1)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "written": pa.array(named[0], spans),
                                              "disguised": pa.array(named[1], spans)})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(found, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, written {_SPANS}, disguised {_SPANS}")
