"""Toxicity of texts by a weighted lexicon, matched with Aho-Corasick.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word. The lexicon holds word beginnings with weights
learned from labelled texts; exception phrases cancel the matches they cover.
A text's weights are normalised by its length.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.near_duplicates import near_duplicate_components
from contrail.llm.tables import written

# Characters written in place of a Latin letter, each above the letter it stands for.
_DISGUISED = "0134578@$" + "абвеікмнорстухѕјԁ" + "αβεικνορτυχ"
_PLAIN     = "oleastbas" + "abbeikmhopctyxsjd" + "abeiknoptux"
# Fullwidth letters and digits stand for themselves.
_WIDE = "".join(map(chr, [*range(0xFF21, 0xFF3B), *range(0xFF41, 0xFF5B)]))
_NARROW = "abcdefghijklmnopqrstuvwxyz" * 2
# The word and the gap before a match, and the rest of its word with the gap and the word after it.
_BEFORE, _AFTER = re.compile(r"\w+ +$"), re.compile(r"(\w*)( +\w+)?")
_FOLD = str.maketrans(_DISGUISED + _WIDE, _PLAIN + _NARROW)


def fold(text: str) -> str:
    """The text in lower case with disguised letters made plain, length kept."""
    lower = text.lower()
    if len(lower) != len(text):  # a few capitals have longer small forms
        lower = "".join(c if len(low := c.lower()) != 1 else low for c in text)
    return lower.translate(_FOLD)


def _folded(column: str):
    """fold() as a column expression."""
    return F.translate(F.lower(F.translate(F.coalesce(F.col(column), F.lit("")), _WIDE, _NARROW)), _DISGUISED, _PLAIN)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with their weights, phrases in which they are harmless,
    and the normalised weight at which a text is as likely toxic as not."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 1.0
    _built: dict = field(default_factory=dict, compare=False, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "threshold": self.threshold, "_built": {}}

    def __setstate__(self, state):
        for name, value in state.items():
            object.__setattr__(self, name, value)

    def _automaton(self):
        if "all" not in self._built:
            import ahocorasick

            found = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                if word:
                    found.add_word(word, (len(word), weight))
            for phrase in self.exceptions:
                if folded := fold(phrase):
                    found.add_word(folded, (len(folded), None))
            found.make_automaton()
            self._built["all"] = found if len(found) else None
        return self._built["all"]

    def _matches(self, folded: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of all matches at word beginnings outside
        exception phrases."""
        matches, harmless = [], []
        for end, (length, weight) in self._automaton().iter(folded):
            start = end - length + 1
            if weight is None:
                harmless.append((start, end))
            elif start == 0 or not folded[start - 1].isalnum():
                matches.append((start, end, weight))
        if harmless:
            harmless.sort()
            starts = [a for a, _ in harmless]
            reach = []
            for _, b in harmless:
                reach.append(max(b, reach[-1]) if reach else b)
            matches = [m for m in matches if not (k := bisect.bisect_right(starts, m[0])) or reach[k - 1] < m[1]]
        return matches

    def phrases(self, text: str) -> set[str]:
        """What stands around the matches: each one's word with the word
        before it, and with the word after it."""
        if self._automaton() is None:
            return set()
        folded, found = fold(text), set()
        for start, end, _ in self._matches(folded):
            before, after = _BEFORE.search(folded, max(0, start - 60), start), _AFTER.match(folded, end + 1)
            if before:
                found.add(before[0] + folded[start : after.end(1)])
            if after[2]:
                found.add(folded[start : after.end()])
        return found

    def strength(self, text: str) -> float:
        """Weights of the matches per thousand characters; short texts count
        as a thousand characters in part, so one word in a long text still
        shows."""
        if self._automaton() is None or not text:
            return 0.0
        return sum(m[2] for m in self._matches(fold(text))) / (1 + len(text) / 1000)

    def score(self, text: str) -> float:
        """0 to 1; 0.5 at the threshold."""
        strength = self.strength(text)
        return strength / (strength + self.threshold) if strength else 0.0


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, exceptions: tuple[str, ...] = (),
                  min_length: int = 3, max_length: int = 12, min_weight: float = 3.0,
                  min_texts: int = 5) -> Lexicon:
    """A lexicon learned from docs (doc_id, text) and labels (doc_id, toxic).

    At most about sample_rows labelled texts are used, drawn by text hash.
    Equal texts are one, toxic if any of them is. In near copies with the same
    label a word counts as in one text, so that many copies cannot make their
    rare words look toxic, while words that only some of them hold still count.
    A word beginning's weight is the log
    of how much more often it is used in toxic texts than in others. It enters
    the lexicon from min_weight on, if at least min_texts toxic texts hold it,
    however many there are in other languages; a longer beginning stands in for a shorter one when it has nearly
    all of its toxic uses. Phrases with a neighbouring word that min_texts clean
    texts hold and no toxic one become exceptions, next to those given. Rows with null text or label are ignored. Without
    toxic texts the lexicon is empty and every score is 0.
    """
    known = (docs.select("doc_id", "text").where("text IS NOT NULL")
             .join(labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
             .select("text", (F.col("toxic") > 0).cast("int").alias("toxic")))
    share = sample_rows / max(1, labels.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = written(known.select(_folded("text").alias("text"), "toxic").groupBy("text").agg(F.max("toxic").alias("toxic"))
                    .select(F.xxhash64("text").alias("doc_id"), "text", "toxic"), "labelled")
    families = near_duplicate_components(texts).select("doc_id", F.col("component_id").alias("family"))
    folded = texts.join(families, "doc_id").select("family", "text", "toxic").persist()
    try:
        total = {row["toxic"]: row["n"] for row in folded.groupBy("toxic").agg(F.countDistinct("family").alias("n")).collect()}
        n_toxic, n_clean = total.get(1, 0), total.get(0, 0)
        if not n_toxic:
            return Lexicon({}, exceptions)
        # A word counts at most five times in one text, and in a family as in the text that has it most.
        uses = (folded.select("family", F.xxhash64("text").alias("id"), "toxic", F.explode(F.split("text", r"[^\p{L}\p{N}]+")).alias("word"))
                .where(F.length("word") >= min_length).groupBy("family", "id", "toxic", "word").agg(F.least(F.count("*"), F.lit(5)).alias("n"))
                .groupBy("family", "toxic", "word").agg(F.max("n").alias("n"))
                .groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("toxic").alias("texts"),
                                     F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
        beginnings = (uses.select("bad", "texts", "good", F.explode(F.transform(
            F.sequence(F.lit(min_length), F.least(F.length("word"), F.lit(max_length))),
            lambda k: F.substring(uses.word, F.lit(1), k))).alias("start"))
            .groupBy("start").agg(*[F.sum(c).alias(c) for c in ("bad", "texts", "good")])
            .withColumn("weight", F.log((F.col("bad") + 0.5) / (n_toxic + 1)) - F.log((F.col("good") + 0.5) / (n_clean + 1)))
            .where((F.col("texts") >= min_texts) & (F.col("weight") >= min_weight)))
        weights = _choose({row["start"]: (row["bad"], row["weight"]) for row in beginnings.collect()})
        lexicon = Lexicon(weights, (*exceptions, *_harmless_phrases(folded, Lexicon(weights, exceptions), min_texts)))
        return Lexicon(weights, lexicon.exceptions, _threshold(folded, lexicon))
    finally:
        folded.unpersist()


def _harmless_phrases(folded: DataFrame, lexicon: Lexicon, min_texts: int) -> list[str]:
    """Phrases of a lexicon word and the word before or after it that stand in
    at least min_texts families of clean texts and in no toxic text."""

    def phrases(batches):
        for batch in batches:
            for family, text, toxic in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = sorted(lexicon.phrases(text))
                yield pa.RecordBatch.from_pydict({"family": pa.array([family] * len(found), pa.int64()), "phrase": pa.array(found, pa.string()),
                                                  "toxic": pa.array([toxic] * len(found), pa.int32())})

    used = folded.select("family", "text", "toxic").mapInArrow(phrases, "family long, phrase string, toxic int")
    counted = used.groupBy("phrase").agg(F.max("toxic").alias("toxic"), F.countDistinct("family").alias("n"))
    return sorted(r["phrase"] for r in counted.where((F.col("toxic") == 0) & (F.col("n") >= min_texts)).collect())


def _choose(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    most = defaultdict(int)  # the most toxic uses that one more letter leaves
    for start, (bad, _) in found.items():
        most[start[:-1]] = max(most[start[:-1]], bad)
    chosen: dict[str, float] = {}
    for start in sorted(found, key=len):
        bad, weight = found[start]
        if most[start] < 0.9 * bad and not any(start[:k] in chosen for k in range(1, len(start))):
            chosen[start] = weight
    return chosen


def _threshold(folded: DataFrame, lexicon: Lexicon) -> float:
    """The strength that best parts the labelled texts: between the two
    neighbouring strengths where the fewest texts fall on the wrong side."""

    def strengths(batches):
        for batch in batches:
            values = [lexicon.strength(x) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"strength": pa.array(values, pa.float64()), "toxic": batch.column(1)})

    rows = sorted(tuple(r) for r in folded.select("text", "toxic").mapInArrow(strengths, "strength double, toxic int").collect())
    wrong = best = sum(1 for _, toxic in rows if not toxic)
    at = 0
    for k, (value, toxic) in enumerate(rows):
        wrong += 1 if toxic else -1
        if wrong < best and (k + 1 == len(rows) or rows[k + 1][0] > value):
            best, at = wrong, k + 1
    below = rows[at - 1][0] if at else 0.0
    above = rows[at][0] if at < len(rows) else below * 2
    return max((below + above) / 2, 1e-6)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score of every row of docs (doc_id, text), whole texts. Null
    and empty texts score 0; repeated rows are scored each; other columns are
    ignored."""

    def scored(batches):
        for batch in batches:
            values = [lexicon.score(x or "") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": pa.array(values, pa.float64())})

    ids = docs.select("doc_id", "text")
    return ids.mapInArrow(scored, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of docs that score below 0.5, all columns as they were."""
    at = docs.columns.index("text")

    def kept(batches):
        for batch in batches:
            yield batch.filter(pa.array([lexicon.score(x or "") < 0.5 for x in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
