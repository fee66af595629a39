"""Mixing sources to target weights by iterative proportional fitting.

A corpus has one share of tokens for each source, language and topic; training
wants others. Raking scales the cells of the source x language x topic table
until all three margins have their target shares. Each document is then drawn
with a probability in proportion to its cell's factor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written
from contrail.llm.topics import learn_topics, nearest, profile_rows, read_profiles, word_profiles
from contrail.llm.words import mixed, row_blocks

MARGINS = ("source", "lang", "topic")


def rake(cells: Mapping[tuple, float], targets: Sequence[Mapping], keep: float = 0.6,
         tolerance: float = 1e-9, rounds: int = 1_000) -> dict[tuple, float]:
    """The share of each cell to take, so that keep of all tokens are taken and
    every margin has its target shares among them.

    cells maps one value per margin to tokens; targets has a share for each
    value of each margin, scaled to sum to 1 over the values that have tokens.
    No cell gives more than it has. Where targets ask for more, or don't fit
    each other, the cell is taken whole and the margins come as near as the
    last round brought them. Cells without tokens are taken whole.
    """
    keys = [key for key, tokens in cells.items() if tokens > 0]
    tokens = np.array([cells[key] for key in keys], dtype=float)
    weights = keep * tokens
    sides = []
    for margin, target in enumerate(targets):
        values = sorted({key[margin] for key in keys}, key=str)
        place = {value: k for k, value in enumerate(values)}
        wanted = np.array([target.get(value, 0.0) for value in values], dtype=float)
        sides.append((np.array([place[key[margin]] for key in keys], dtype=int),
                      wanted * weights.sum() / max(wanted.sum(), 1e-300)))
    for _ in range(rounds if keys else 0):
        before = weights
        for place, wanted in sides:
            have = np.bincount(place, weights, len(wanted))
            weights = np.minimum(weights * (wanted / np.maximum(have, 1e-300))[place], tokens)
        if np.abs(weights - before).max() < tolerance * tokens.sum():
            break
    return dict.fromkeys(cells, 1.0) | dict(zip(keys, (weights / np.maximum(tokens, 1.0)).tolist(), strict=True))


def tempered(tokens: Mapping, power: float) -> dict:
    """Target shares between the present ones (power 1) and equal ones (0)."""
    raised = {value: n**power for value, n in tokens.items() if n > 0}
    return {value: n / sum(raised.values()) for value, n in raised.items()}


def completed(target: Mapping, tokens: Mapping) -> dict:
    """Target shares for all values of tokens: those that target leaves out
    keep their present share, and target divides the rest."""
    total = max(sum(tokens.values()), 1)
    left_out = {value: n / total for value, n in tokens.items() if value not in target}
    asked = sum(share for value, share in target.items() if tokens.get(value))
    rest = (1 - sum(left_out.values())) / asked if asked else 0.0
    return left_out | {value: share * rest for value, share in target.items()}


@dataclass(frozen=True)
class Mixture:
    """The probability of each (source, language, topic) cell, and what names
    a document's cell: the sources and languages that stand for themselves and
    the centres of the topics."""

    probabilities: dict[tuple, float]
    named: tuple[frozenset, frozenset]
    centres: np.ndarray
    seed: int = 0

    def draw(self, ids: pa.Array, texts: pa.Array, sources: pa.Array, langs: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, topic, probability and whether it is kept, for each document."""
        tokens, profiles = word_profiles(texts)
        topics = nearest(profiles, self.centres)
        chance = np.array([self.probabilities.get((_named(s, self.named[0]), _named(lang, self.named[1]), int(t)), 1.0)
                           for s, lang, t in zip(sources.to_pylist(), langs.to_pylist(), topics, strict=True)])
        return tokens, topics, chance, _uniform(ids, texts, self.seed) < chance


def _named(value, named: frozenset):
    return value if value in named else None


def _uniform(ids: pa.Array, texts: pa.Array, seed: int) -> np.ndarray:
    """A number from 0 to 1 for each document that only depends on its id, its
    text and the seed, so that copies of a text are drawn apart."""
    import xxhash

    drawn = np.array([xxhash.xxh3_64_intdigest(str(name), xxhash.xxh3_64_intdigest(x or "", seed))
                      for name, x in zip(ids.to_pylist(), texts.to_pylist(), strict=True)], dtype=np.uint64)
    return mixed(drawn) / 2.0**64


def fit_mixture(docs: DataFrame, targets: Mapping[str, Mapping] | None = None, keep: float = 0.6, power: float = 0.7,
                topics: int = 8, least_share: float = 0.001, seed: int = 0) -> Mixture:
    """The sampling probabilities that rake docs to targets.

    docs has text, source and lang. targets has shares by value for source,
    lang or topic; a margin without them gets its present token shares
    tempered by power. Values that a margin's targets leave out keep their
    present share, and the targets divide the rest. Sources and languages that
    targets don't name and that have less than least_share of the tokens, and
    null ones, are pooled under the value None, which bounds the table of
    cells. Tokens are counted over all documents, as words; keep is
    the share of them to draw.
    """
    profiles = written(profile_rows(docs), "profiles")
    centres = learn_topics(profiles, topics)
    targets = targets or {}
    total = profiles.agg(F.sum("n_tokens")).first()[0] or 0
    named = tuple(frozenset(r[0] for r in profiles.where(F.col(margin).isNotNull()).groupBy(margin).agg(F.sum("n_tokens").alias("n"))
                            .where((F.col("n") > 0) & (F.col("n") >= least_share * total)).collect())
                  | (frozenset(targets.get(margin) or ()) - {None}) for margin in ("source", "lang"))

    def counted(batches):
        cells: dict[tuple, int] = {}
        for batch in batches:
            sources, langs, tokens, vectors = batch.columns
            for s, lang, topic, n in zip(sources.to_pylist(), langs.to_pylist(), nearest(read_profiles(vectors), centres).tolist(),
                                         tokens.to_pylist(), strict=True):
                key = _named(s, named[0]), _named(lang, named[1]), topic
                cells[key] = cells.get(key, 0) + n
        yield pa.RecordBatch.from_pylist([dict(zip((*MARGINS, "tokens"), (*key, n), strict=True)) for key, n in cells.items()],
                                         schema=pa.schema([("source", pa.string()), ("lang", pa.string()),
                                                           ("topic", pa.int32()), ("tokens", pa.int64())]))

    table = (profiles.mapInArrow(counted, "source string, lang string, topic int, tokens long")
             .groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).collect())
    cells = {tuple(r)[:3]: r["tokens"] for r in table}
    shares = []
    for margin, name in enumerate(MARGINS):
        tokens: dict = {}
        for key, n in cells.items():
            tokens[key[margin]] = tokens.get(key[margin], 0) + n
        shares.append(completed(targets[name], tokens) if targets.get(name) else tempered(tokens, power))
    return Mixture(rake(cells, shares, keep), named, centres, seed)


def sampling_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """For every row of docs (doc_id, text, source, lang): its topic, n_tokens,
    probability, and kept, the draw. Copies of a text are drawn each; only rows
    that also repeat the doc_id in one cell are drawn alike. Texts without words take no share and have probability 1, or
    that of their cell if others in it have words."""

    def planned(batches):
        for batch in batches:
            for first, last in row_blocks(batch.column(1)):
                ids, texts, sources, langs = (batch.column(k).slice(first, last - first) for k in range(4))
                tokens, topics, chance, kept = mixture.draw(ids, texts, sources, langs)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "topic": pa.array(topics, pa.int32()), "n_tokens": pa.array(tokens, pa.int64()),
                    "probability": pa.array(chance, pa.float64()), "kept": pa.array(kept, pa.bool_())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string"), F.col("lang").cast("string"))
            .mapInArrow(planned, "doc_id long, topic int, n_tokens long, probability double, kept boolean"))


def sampled(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of docs that are drawn, all columns as they were."""
    places = [docs.columns.index(name) for name in ("doc_id", "text", "source", "lang")]

    def kept(batches):
        for batch in batches:
            for first, last in row_blocks(batch.column(places[1])):
                rows = batch.slice(first, last - first)
                yield rows.filter(pa.array(mixture.draw(*(rows.column(k) for k in places))[3], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
