"""Quality of texts by how a public tokenizer takes them.

Clean text of a language falls into rather long, varied, known tokens. Junk
gives itself away: many bytes that the vocabulary doesn't know, very short or
very long tokens, or a few tokens over and over. Each measure has a band per
language, set from the whole corpus; texts outside a band are rejected.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written
from contrail.llm.words import row_blocks, split_words

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_REPEAT_WORDS = 5
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_REMEMBERED = 400_000


class WordTokens:
    """Token ids of single words, each distinct one encoded once."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(k) for k in range(self.model.vocab_size())])
        self.known: dict[bytes, np.ndarray] = {}

    def __call__(self, words: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        ids = self.model.encode([word.decode("utf-8", "replace") for word in new], num_threads=1)
        self.known.update(zip(new, (np.array(x, dtype=np.int32) for x in ids), strict=True))
        return [self.known[word] for word in words]


@cache
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _repeated_words(words, hashes: np.ndarray) -> np.ndarray:
    """How many words of each text lie in five-word windows that it has twice."""
    windows = words.runs(hashes, _REPEAT_WORDS)
    owners = np.repeat(np.arange(len(words.counts)), words.counts)
    places = np.flatnonzero(words.whole(_REPEAT_WORDS))
    order = places[np.lexsort((windows[places], owners[places]))]
    same = (windows[order[1:]] == windows[order[:-1]]) & (owners[order[1:]] == owners[order[:-1]])
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(_REPEAT_WORDS):
        covered[twice + k] = True
    return np.bincount(owners[covered], minlength=len(words.counts))


def _repeated_lines(text: str) -> int:
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    return repeated


def _measures(words, hashes: np.ndarray, letters: np.ndarray, tokens_of: WordTokens) -> dict[str, np.ndarray]:
    """Tokens of each text, characters per token, share of byte tokens, and
    the entropy of its tokens in bits."""
    texts = len(words.counts)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    distinct = tokens_of([data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)])
    sizes = np.array([len(x) for x in distinct], dtype=np.int64)
    flat = np.concatenate([*distinct, np.empty(0, np.int32)]).astype(np.int64)
    begin = (np.cumsum(sizes) - sizes)[which] if len(which) else np.empty(0, np.int64)
    size = sizes[which] if len(which) else np.empty(0, np.int64)
    ids = flat[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]
    owners = np.repeat(np.repeat(np.arange(texts), words.counts), size)
    tokens = np.bincount(owners, minlength=texts)
    pairs, counts = np.unique(owners * len(tokens_of.is_byte) + ids, return_counts=True)
    total = np.maximum(tokens, 1)
    surprise = np.bincount(pairs // len(tokens_of.is_byte), counts * np.log2(counts), minlength=texts)
    return {"n_tokens": tokens, "chars_per_token": letters / total,
            "byte_share": np.bincount(owners, tokens_of.is_byte[ids], minlength=texts) / total,
            "token_entropy": np.log2(total) - surprise / total}


def text_measures(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Counts and token measures of every row of docs (doc_id, text, lang).

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that repeat
    an earlier line) and n_repeat_words (words in five-word windows found
    twice) are counted over the whole text; tokens are those of its words.
    Null and empty texts have zeros. Other columns are ignored."""
    fields = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
              "n_tokens": "long", **dict.fromkeys(MEASURES, "double")}

    def measured(batches):
        for batch in batches:
            for first, last in row_blocks(batch.column(2)):
                rows = batch.slice(first, last - first)
                texts = rows.column(2).fill_null("")
                words = split_words(texts)
                hashes = words.hashes()
                # Characters before each byte; bytes 10xxxxxx continue one.
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                owners = np.repeat(np.arange(len(texts)), words.counts)
                letters = np.bincount(owners, characters[words.ends] - characters[words.starts], minlength=len(texts))
                symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[words.data])])
                bounds = np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
                columns = {"n_words": words.counts, "word_chars": letters, "n_symbols": np.diff(symbols[bounds]),
                           "n_dup_lines": np.array([_repeated_lines(x) for x in texts.to_pylist()]),
                           "n_repeat_words": _repeated_words(words, hashes),
                           **_measures(words, hashes, letters, _word_tokens(tokenizer))}
                types = {"long": pa.int64(), "double": pa.float64()}
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), *(pa.array(columns[k].astype(types[t].to_pandas_dtype()), types[t]) for k, t in fields.items())],
                    names=["doc_id", "lang", *fields])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
            .mapInArrow(measured, "doc_id long, lang string, " + ", ".join(f"{k} {t}" for k, t in fields.items())))


def quality_verdicts(docs: DataFrame, tokenizer: str, reach: float = 4.0, least_tokens: int = 100) -> DataFrame:
    """text_measures with outside, the number of bands that a text leaves.

    A band reaches from the quartiles of a language's texts, reach times as
    far as the quartiles are apart, or a tenth of the median if that is more.
    Texts under least_tokens tokens scatter by chance, and a single number or
    address weighs much in them. They don't set bands and are judged by wider
    ones: the reach grows with the square root of what they lack to the median
    length of their language, and their entropy may be lower by as many bits as
    they have fewer tokens to choose. A text without tokens, or of a language
    without longer texts, leaves no band. Null languages form one of their own.
    """
    measured = written(text_measures(docs, tokenizer), "measures")
    quartiles = (measured.where(F.col("n_tokens") >= least_tokens).groupBy(F.col("lang").alias("of"))
                 .agg(*[F.percentile_approx(m, [0.25, 0.5, 0.75], 1_000).alias(f"{m}_at") for m in MEASURES],
                      F.percentile_approx("n_tokens", 0.5, 1_000).alias("usual_tokens")))
    lack = F.when(F.col("n_tokens").between(1, least_tokens - 1), F.col("usual_tokens") / F.col("n_tokens")).otherwise(1.0)
    outside = F.lit(0)
    for measure in MEASURES:
        at = F.col(f"{measure}_at")
        spread = F.greatest(reach * (at[2] - at[0]), at[1] / 10, F.lit(0.02)) * F.sqrt(lack)
        fewer_bits = F.log2(lack) if measure == "token_entropy" else F.lit(0.0)
        outside += F.coalesce((~F.col(measure).between(at[0] - spread - fewer_bits, at[2] + spread)).cast("int"), F.lit(0))
    return (measured.join(quartiles, F.col("lang").eqNullSafe(F.col("of")), "left")
            .withColumn("outside", F.when(F.col("n_tokens") > 0, outside).otherwise(0))
            .select(*measured.columns, "outside"))
