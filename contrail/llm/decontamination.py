"""Benchmark decontamination with a generalised suffix automaton.

All test items go into one automaton over words. A document's words are fed
through it once; at every word it knows the longest run ending there that
some item also holds, and so which passages were taken from the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written
from contrail.llm.words import ALPHANUMERIC, row_blocks, split_words, text_bytes

WINDOW_WORDS = 13


class ItemAutomaton:
    """A generalised suffix automaton of items, each a sequence of word hashes."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int = WINDOW_WORDS):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.empty(0, np.uint64)
        self.shortest = min((min(len(w), window) for _, w in items), default=window)
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.holders: list[list[str]] = [[] for _ in self.link]  # items that hold a state's strings
        self.endings: list[list[tuple[int, str]]] = [[] for _ in self.link]  # short items that end a state's strings
        seen = [-1] * len(self.link)
        whole: dict[int, list[tuple[int, str]]] = {}
        for k, (name, codes) in enumerate(coded):
            state = 0
            for code in codes:
                state = at = self.moves[state][code]
                while at > 0 and seen[at] != k:
                    seen[at] = k
                    self.holders[at].append(name)
                    at = self.link[at]
            if len(codes) < window:
                whole.setdefault(state, []).append((len(codes), name))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.endings[state] = self.endings[self.link[state]] + whole.get(state, [])

    def _state(self, moves: dict[int, int], link: int, length: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, code: int) -> int:
        """The state for the longest string of state followed by code, cut out
        of the state it shares with longer strings if need be."""
        after = self.moves[state][code]
        if self.length[after] == self.length[state] + 1:
            return after
        twin = self._state(dict(self.moves[after]), self.link[after], self.length[state] + 1)
        self.link[after] = twin
        while state >= 0 and self.moves[state].get(code) == after:
            self.moves[state][code] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, code: int) -> int:
        if code in self.moves[last]:
            return self._split(last, code)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and code not in self.moves[last]:
            self.moves[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code)
        return new

    def occurrences(self, codes: list[int]) -> Iterable[tuple[int, int, list[str]]]:
        """Every window of an item in a run of known words: first word, end
        and the items that it belongs to."""
        state = length = 0
        for at, code in enumerate(codes, 1):
            while state and code not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.moves[state]:
                state, length = self.moves[state][code], length + 1
            if length >= self.window:
                holder = state
                while self.length[self.link[holder]] >= self.window:
                    holder = self.link[holder]
                yield at - self.window, at, self.holders[holder]
            for size, name in self.endings[state]:
                if size <= length:
                    yield at - size, at, [name]

    def matches(self, texts: pa.Array) -> Iterable[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text its number of words, the word spans (first, end) that
        windows cover, apart and in order, and the items they belong to."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        bounds = words.bounds
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        if len(words.starts) and len(self.vocabulary):
            hashes = words.hashes()
            codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            known = self.vocabulary[codes] == hashes
            # Windows lie in runs of known words; a run ends with its text.
            fresh = np.zeros(len(known) + 1, dtype=bool)
            fresh[bounds] = fresh[0] = True
            before = np.concatenate([[False], known[:-1]])
            starts = np.flatnonzero(known & (~before | fresh[:-1]))
            ends = np.flatnonzero(known & (np.concatenate([~known[1:], [True]]) | fresh[1:])) + 1
            long = ends - starts >= self.shortest
            owners = np.searchsorted(bounds, starts[long], side="right") - 1
            for owner, start, end in zip(owners.tolist(), starts[long].tolist(), ends[long].tolist(), strict=True):
                for first, stop, names in self.occurrences(codes[start:end].tolist()):
                    spans, items = found.setdefault(owner, ([], set()))
                    spans.append((first + start - int(bounds[owner]), stop + start - int(bounds[owner])))
                    items.update(names)
        for k, count in enumerate(words.counts.tolist()):
            spans, items = found.get(k, ((), set()))
            yield count, merged(spans), items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((first, end))
    return out


_SPANS = "array<struct<first:long,end:long>>"


def _items(benchmark: DataFrame, part: int, parts: int) -> list[tuple[str, np.ndarray]]:
    rows = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("item_id").cast("string").alias("item_id"), "text")
            .where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow())
    words = split_words(rows.column("text"), ALPHANUMERIC, lower=True)
    hashes = words.hashes()
    return [(name, hashes[a:b]) for name, a, b in
            zip(rows.column("item_id").to_pylist(), words.bounds, words.bounds[1:], strict=False)]


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, part_bytes: int = 4_000_000) -> DataFrame:
    """doc_id, text_key, n_words, spans and items for every row of docs.

    A window is 13 consecutive words of an item of benchmark (item_id, text),
    or the whole item if it is shorter; letters A-Z count as small and words
    are runs of letters and digits. spans are the word ranges that occurring
    windows cover, items the sorted ids they belong to. text_key tells rows
    that repeat a doc_id apart. Null texts have no words; items with null id
    or text are ignored, and so are other columns. A benchmark of more than
    part_bytes is matched in parts; the automaton of one takes about a hundred
    times its text, which a worker holds.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return _marked(rows, benchmark, part_bytes).drop("text")


def _marked(rows: DataFrame, benchmark: DataFrame, part_bytes: int = 4_000_000) -> DataFrame:
    """rows, which have a text, with n_words, spans and items."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    marked = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(_SPANS).alias("spans"),
                         F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        shared = rows.sparkSession.sparkContext.broadcast(_items(benchmark, part, parts))
        marked = marked.mapInArrow(_marking(shared), marked.schema)
        marked = marked if part == parts - 1 else written(marked, "benchmark-part")
    return marked


def _marking(shared):
    def mark(batches):
        automaton = ItemAutomaton(shared.value)
        for batch in batches:
            for first, last in row_blocks(batch.column("text")):
                rows = batch.slice(first, last - first)
                counts, spans, items = [], [], []
                earlier = zip(rows.column("spans").to_pylist(), rows.column("items").to_pylist(), strict=True)
                for (count, new, names), (old, before) in zip(automaton.matches(rows.column("text")), earlier, strict=True):
                    counts.append(count)
                    spans.append([{"first": a, "end": b} for a, b in merged([*new, *((x["first"], x["end"]) for x in old)])])
                    items.append(sorted({*names, *before}))
                fields = {"n_words": counts, "spans": spans, "items": items}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fields[f.name], f.type) if f.name in fields else rows.column(f.name) for f in batch.schema],
                    schema=batch.schema)

    return mark


def _judged(marked: DataFrame, share: int) -> DataFrame:
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["first"])
    return (marked.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))


def contamination(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """benchmark_spans with n_hit, the words in spans, and contaminated: words
    were hit, and at least one in share of all."""
    return _judged(benchmark_spans(docs, benchmark), share)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """docs without its contaminated rows, and the other rows without the
    passages that the benchmark holds too.

    A passage is cut out from its first word to its last; all else in the text
    and all other columns stay as they were. Where a cut brings the words of
    another passage together, that one is cut out as well.
    """
    others = F.struct(*[docs[name] for name in docs.columns if name != "text"]).alias("others")
    judged = _judged(_marked(docs.select(others, "text"), benchmark), share).where("NOT contaminated")
    found = written(judged.select("others", "text", "spans"), "decontaminated")
    clean = found.where("size(spans) = 0")
    while not (held := found.where("size(spans) > 0")).isEmpty():
        cut = held.mapInArrow(_cut, held.schema).select("others", "text")
        found = written(_marked(cut, benchmark).select("others", "text", "spans"), "cut")
        clean = clean.unionByName(found.where("size(spans) = 0"))
    return clean.select(*[F.col("text") if name == "text" else F.col("others")[name].alias(name) for name in docs.columns])


def _cut(batches):
    """Takes the words of spans out of each text, with what stands between them."""
    for batch in batches:
        for first, last in row_blocks(batch.column("text")):
            rows = batch.slice(first, last - first)
            words = split_words(rows.column("text"), ALPHANUMERIC, lower=True)
            data, bounds = text_bytes(rows.column("text"))
            keep = np.ones(len(data), dtype=bool)
            for start, spans in zip(words.bounds.tolist(), rows.column("spans").to_pylist(), strict=False):
                for span in spans:
                    keep[words.starts[start + span["first"]] : words.ends[start + span["end"] - 1]] = False
            texts = [data[a:b][keep[a:b]].tobytes().decode() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, f.type) if f.name == "text" else rows.column(f.name) for f in batch.schema], schema=batch.schema)
