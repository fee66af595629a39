"""Words grouped with their spelling variants, by an index of variable grams.

Two words are near when one inserted, deleted or replaced character turns one
into the other. To find such pairs without comparing all words, each word is
cut into overlapping grams. A gram is as long as it takes to be rare, so that
no list of words with a gram is long: short grams that many words hold are
left out of the dictionary in favour of longer ones.

An edit changes only the grams that cover it. If it can reach at most k grams
of a word, then the word's near words hold one of its k + 1 rarest grams at
the same place, counted from the side that the edit is not on. Only these lists
are merged, and the pairs found are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written

#: Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 2, 3
#: In words longer than the longest gram, every edit leaves some gram alone.
SHORTEST_WORD = 5
#: A gram is frequent if more than this share of the words hold it.
FREQUENT_SHARE = 0.002
#: Places in the table of gram counts.
_PLACES = 1 << 19
#: Distinct words that a task counts before it passes them on.
_HELD_WORDS = 300_000
_END = "\n"
_SMALL = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


def small_letters(text: str) -> str:
    """text with A-Z in lower case and all other characters as they are. Bytes
    are translated much faster than the characters of accented texts."""
    return text.encode().translate(_SMALL).decode()


def count_words(docs: DataFrame) -> DataFrame:
    """word and n, how often it stands in the texts of docs: runs of Latin
    letters with A-Z in lower case. Null and empty texts have none."""

    def counted(batches):
        found, runs = Counter(), re.compile(LETTERS)
        for batch in batches:
            for text in batch.column(0):
                found.update(runs.findall(small_letters(text.as_py() or "")))
                if len(found) > _HELD_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})


@dataclass(frozen=True)
class GramDictionary:
    """How many words hold each gram, in a table of fixed size: grams with
    equal checksums share a place and count together."""

    counts: np.ndarray
    limit: float

    def count(self, gram: str) -> int:
        return int(self.counts[zlib.crc32(gram.encode()) % len(self.counts)])

    def cut(self, word: str) -> list[str]:
        """The gram that begins at each character: the shortest that is not
        frequent, or the longest there may be. The word's end counts as one
        more character."""
        ended, grams = word + _END, []
        for start in range(len(word)):
            size = SHORTEST_GRAM
            while size < LONGEST_GRAM and start + size < len(ended) and self.count(ended[start : start + size]) > self.limit:
                size += 1
            grams.append(ended[start : start + size])
        return grams


def gram_dictionary(words: DataFrame) -> GramDictionary:
    """The dictionary of the grams in words (word)."""
    ended = words.select(F.concat("word", F.lit(_END)).alias("word")).where(F.length("word") >= LONGEST_GRAM)

    def places(size: int):
        starts = F.sequence(F.lit(1), F.length("word") - size + 1)
        return F.transform(starts, lambda k: F.crc32(F.substring(F.col("word"), k, F.lit(size))) % _PLACES)

    grams = F.concat(*map(places, range(SHORTEST_GRAM, LONGEST_GRAM + 1)))
    counts = np.zeros(_PLACES, dtype=np.int64)
    for row in ended.select(F.explode(F.array_distinct(grams)).alias("place")).groupBy("place").count().collect():
        counts[row["place"]] = row["count"]
    return GramDictionary(counts, FREQUENT_SHARE * words.count())


def most_affected(grams: list[str]) -> int:
    """How many of a word's grams one edit can change at most."""
    return max(sum(start + len(grams[start]) > at for start in range(max(0, at - LONGEST_GRAM + 1), at + 1)) for at in range(len(grams)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of the distinct words (word) of at least five
    characters that differ by one inserted, deleted or replaced character,
    each pair in both orders. Shorter words and nulls are left out."""
    words = written(words.select("word").where(F.length("word") >= SHORTEST_WORD).distinct(), "words")
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def listed(batches):
        for batch in batches:
            rows = []
            for word in batch.column(0).to_pylist():
                grams = dictionary.value.cut(word)
                rarest = sorted(range(len(grams)), key=lambda k: (dictionary.value.count(grams[k]), grams[k], k))
                rows += [{"word": word, "gram": grams[k], "place": k, "size": len(word)} for k in rarest[: most_affected(grams) + 1]]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("word", pa.string()), ("gram", pa.string()),
                                                                     ("place", pa.int32()), ("size", pa.int32())]))

    lists = written(words.mapInArrow(listed, "word string, gram string, place int, size int"), "grams")
    same = lists.withColumnRenamed("word", "near")
    # A word that is one character longer has the gram at the same place, or one place on.
    longer = same.select("near", "gram", F.explode(F.array("place", F.col("place") - 1)).alias("place"), (F.col("size") - 1).alias("size"))
    keys, close = ["gram", "place", "size"], F.levenshtein("word", "near", 1) == 1
    found = (lists.join(same, keys).where((F.col("word") < F.col("near")) & close).select("word", "near")
             .union(lists.join(longer, keys).where(close).select("word", "near"))).distinct()
    return found.union(found.select("near", "word"))


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """word, n, n_near, form, form_n and root of every row of counts (word, n)
    of at least five characters; words and counts may not be null, nor may a
    word be repeated.

    n_near is the number of near words. A word's form is the most frequent of
    them, the first in code-point order among equals, if it is at least times
    as frequent as the word, else null. The root is what forms lead to in the
    end, the word itself if it has none. Other columns are ignored.
    """
    counts = written(counts.select("word", "n").where(F.length("word") >= SHORTEST_WORD), "word-counts")
    best = (near_words(counts).join(counts.withColumnRenamed("word", "near"), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")))
    formed = (counts.join(best, "word", "left").withColumn("taken", -F.col("best.less") >= times * F.col("n"))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                      F.when(F.col("taken"), F.col("best.near")).alias("form"), F.when(F.col("taken"), -F.col("best.less")).alias("form_n"),
                      F.when(F.col("taken"), F.col("best.near")).otherwise(F.col("word")).alias("root")))
    while True:  # each round doubles the way to the root, and forms are ever more frequent, so few rounds do
        formed = written(formed, "spelling")
        roots = formed.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("further"))
        if formed.join(roots, "root", "left_semi").isEmpty():
            return formed
        formed = formed.join(roots, "root", "left").withColumn("root", F.coalesce("further", "root")).select(*formed.columns)
