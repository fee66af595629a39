"""Topics of texts: clusters of their word profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.words import ALPHANUMERIC, mixed, row_blocks, split_words

_BUCKETS = 512
_LENGTH = 20_000


def word_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and its words hashed into buckets as
    a vector of about one length; texts without words have a zero vector. The
    vectors hold whole numbers, so that their sums don't depend on the order."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    owners = np.repeat(np.arange(len(texts)), words.counts)
    cells = owners * _BUCKETS + (words.hashes() % np.uint64(_BUCKETS)).astype(np.int64)
    profile = np.sqrt(np.bincount(cells, minlength=len(texts) * _BUCKETS).reshape(len(texts), _BUCKETS))
    profile *= _LENGTH / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
    return words.counts, np.rint(profile).astype(np.int16)


def nearest(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre each profile is closest to by angle, the first of equals."""
    return (profiles.astype(np.float32) @ centres.T).argmax(axis=1)


def profile_rows(docs: DataFrame) -> DataFrame:
    """source, lang, n_tokens and profile of every row of docs (text, source, lang)."""

    def profiled(batches):
        for batch in batches:
            for first, last in row_blocks(batch.column(2)):
                rows = batch.slice(first, last - first)
                tokens, profiles = word_profiles(rows.column(2))
                yield pa.RecordBatch.from_pydict({
                    "source": rows.column(0), "lang": rows.column(1), "n_tokens": pa.array(tokens, pa.int64()),
                    "profile": pa.array([x.tobytes() for x in profiles], pa.binary())})

    return (docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text")
            .mapInArrow(profiled, "source string, lang string, n_tokens long, profile binary"))


def read_profiles(column: pa.Array) -> np.ndarray:
    """The vectors of a column of profiles, one a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int16).reshape(-1, _BUCKETS)


def learn_topics(profiles: DataFrame, topics: int = 8, rounds: int = 15) -> np.ndarray:
    """Topic centres from spherical k-means over all rows of profiles
    (n_tokens, profile) that have words. Fewer different profiles than topics
    give fewer topics, none give one. The same rows give the same topics."""
    worded = profiles.where("n_tokens > 0").select("profile")
    centres = np.zeros((0, _BUCKETS), np.float32)
    while len(centres) < topics and (first := _distant(worded, centres)) is not None:
        centres = np.vstack([centres, _directions(first)])
    for _ in range(rounds if len(centres) > 1 else 0):
        before, centres = centres, _moved(worded, centres)
        if np.array_equal(before, centres):
            break
    return centres if len(centres) else np.zeros((1, _BUCKETS), np.float32)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _distant(worded: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A profile drawn from all different ones with a chance in proportion to
    its distance from the nearest centre; None if all are centres. Copies
    share one draw, so many of them are no likelier than one."""

    def drawn(batches):
        import xxhash

        best = None
        for batch in batches:
            if not len(batch):
                continue
            vectors = _directions(read_profiles(batch.column(0)))
            far = 1 - (vectors @ centres.T).max(axis=1) if len(centres) else np.ones(len(vectors))
            names = np.array([xxhash.xxh3_64_intdigest(x, len(centres)) for x in batch.column(0).to_pylist()], dtype=np.uint64)
            # The smallest of exponential waiting times belongs to each profile with a chance in proportion to its rate.
            wait = -np.log((mixed(names) / 2.0**64).clip(1e-18, 1 - 1e-12)) / np.maximum(far, 1e-9)
            wait[far < 1e-5] = np.inf
            at = int(wait.argmin())
            if np.isfinite(wait[at]) and (best is None or wait[at] < best[0]):
                best = float(wait[at]), batch.column(0)[at].as_py()
        if best:
            yield pa.RecordBatch.from_pydict({"wait": pa.array([best[0]]), "profile": pa.array([best[1]], pa.binary())})

    first = worded.mapInArrow(drawn, "wait double, profile binary").agg(F.min(F.struct("wait", "profile")).alias("first")).first()[0]
    return None if first is None else np.frombuffer(first["profile"], dtype=np.int16).reshape(1, -1)


def _moved(worded: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centres moved to the middle of the profiles nearest to them."""

    def summed(batches):
        sums = np.zeros(centres.shape, dtype=np.int64)
        for batch in batches:
            vectors = read_profiles(batch.column(0))
            own = nearest(vectors, centres)
            for k in range(len(centres)):
                sums[k] += vectors[own == k].sum(axis=0, dtype=np.int64)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int64()), "total": pa.array(sums.ravel()[cells], pa.int64())})

    sums = np.zeros(centres.size)
    for cell, total in worded.mapInArrow(summed, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    sums = sums.reshape(centres.shape)
    return np.where(sums.any(axis=1, keepdims=True), _directions(sums), centres)
