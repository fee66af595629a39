"""Near duplicates by min-max hashing of word shingles.

Every permutation of the shingles gives two signature values, its minimum and
its maximum, so half as many hash evaluations give a signature of the same
length. Bands of the signature bring likely neighbours together; the texts
that meet are then compared on their full shingle sets. Texts with equal sets
are one class from the start and are never compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.tables import written
from contrail.llm.words import mixed, row_blocks, split_words

SHINGLE_WORDS = 5
#: Sets as alike as the default threshold (0.85) miss each other in every band
#: with a probability of 1.2e-5, likelier pairs far less often.
BANDS, BAND_VALUES = 24, 6
_FACTORS = np.random.default_rng(7_919).integers(1, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(texts: pa.Array):
    """The distinct shingles of each text as one array and its bounds."""
    words = split_words(texts, lower=True)
    hashes, bounds = words.hashes(), words.bounds
    whole = words.whole(SHINGLE_WORDS)
    shingles = words.runs(hashes, SHINGLE_WORDS)[whole]
    owners = np.repeat(np.arange(len(texts)), words.counts)
    owner = owners[: len(whole)][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):  # the whole sequence is the one shingle; its length keeps it apart from others
        single = [words.runs(hashes[bounds[i] : bounds[i + 1]], int(words.counts[i]))[0] ^ np.uint64(words.counts[i]) for i in short]
        shingles, owner = np.concatenate([shingles, np.array(single, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of band keys for each set that begins at starts."""
    values = np.empty((len(starts), 2 * len(_FACTORS)), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        permuted = shingles * factor
        permuted ^= permuted >> np.uint64(32)
        values[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = mixed(keys + values[:, k::BAND_VALUES][:, :BANDS])
    return mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signed(batches):
    for batch in batches:
        for first, last in row_blocks(batch.column(1)):
            shingles, bounds = _shingle_sets(batch.column(1).slice(first, last - first))
            sizes = np.diff(bounds)
            full = sizes > 0
            starts = bounds[:-1][full]
            marks = np.zeros((2, len(sizes)), dtype=np.uint64)
            bands = np.zeros((len(sizes), BANDS), dtype=np.int64)
            if len(starts):
                marks[0, full] = np.add.reduceat(mixed(shingles), starts)
                marks[1, full] = np.add.reduceat(mixed(shingles ^ _FACTORS[0]), starts)
                bands[full] = _signatures(shingles, starts)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))]), pa.int32()),
                                             pa.array(bands[full].ravel()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(first, last - first), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array(marks[0].view(np.int64)), "set_b": pa.array(marks[1].view(np.int64)), "bands": lists})


def _with_sets(batches):
    for batch in batches:
        for first, last in row_blocks(batch.column(2)):
            shingles, bounds = _shingle_sets(batch.column(2).slice(first, last - first))
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({
                "family": batch.column(0).slice(first, last - first), "doc_id": batch.column(1).slice(first, last - first),
                "shingles": pa.array(sets, pa.binary())})


def _linked(similarity: int):
    """Compares the sets of a group; returns links that connect what the exact
    rule connects, one for each set that some earlier one reaches."""

    def links(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
        sets = [sets[k] for k in order]
        sizes = np.array([len(x) for x in sets])
        _, names = np.unique(np.concatenate(sets), return_inverse=True)
        names = np.split(names, np.cumsum(sizes)[:-1])
        # Sets that hold a shingle, in order, so that one count gives the overlap of a set with all others.
        flat, owner = np.concatenate(names), np.repeat(np.arange(len(sets)), sizes)
        by_name = np.argsort(flat, kind="stable")
        holders, cuts = owner[by_name], np.concatenate([[0], np.cumsum(np.bincount(flat))])
        root = np.arange(len(sets))
        for k, own in enumerate(names):
            spans = [holders[cuts[name] : cuts[name + 1]] for name in own]
            common = np.bincount(np.concatenate(spans), minlength=len(sets))[:k]
            near = np.flatnonzero(100 * common >= similarity * (sizes[:k] + sizes[k] - common))
            if len(near):
                roots = np.unique(root[near])
                root[np.isin(root, roots)] = roots[0]
                root[k] = roots[0]
        linked = root != np.arange(len(sets))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[root[linked]], pa.int64())})

    return links


def near_duplicate_components(docs: DataFrame, similarity: int = 85, block_rows: int = 2_000) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs (doc_id, text).

    Two texts are linked when their distinct five-word shingles, A-Z in lower
    case, have a Jaccard similarity of at least similarity percent; a component
    is everything that links connect, named by its smallest doc_id. A text of
    one to four words is one shingle; null, empty and blank texts have none
    and stand alone. Rows that repeat a doc_id are returned each, and share
    its component. Other columns are ignored.

    Families of likely neighbours are compared whole. One of more than
    block_rows different texts is dealt into blocks and every two blocks meet
    in a task of their own, so no task holds more than two blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(docs.mapInArrow(_signed, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"),
                     "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")
    keys = firsts.select("doc_id", F.explode("bands").alias("band"))
    meeting = keys.groupBy("band").agg(F.min("doc_id").alias("low")).select("band", "low")
    met = keys.join(meeting, "band").where("doc_id <> low").select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    families = written(connected_components(met), "families")
    crowds = families.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = (families.join(crowds, "component")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .select(F.struct("component", "blocks", "block").alias("family"), F.col("id").alias("doc_id")))
    # Families grow with the corpus, so texts and families are always sorted and merged, never broadcast.
    sets = (docs.join(placed.hint("merge"), "doc_id").select("family", "doc_id", "text").dropDuplicates(["doc_id"])
            .mapInArrow(_with_sets, "family struct<component:long,blocks:int,block:int>, doc_id long, shingles binary"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("family.blocks") - 1, F.lit(0))))
    grouped = (sets.select("family", "doc_id", "shingles", other.alias("other"))
               .select(F.col("family.component").alias("component"), F.least("family.block", "other").alias("x"),
                       F.greatest("family.block", "other").alias("y"), "doc_id", "shingles"))
    links = grouped.groupBy("component", "x", "y").applyInArrow(_linked(similarity), "a long, b long")
    components = connected_components(links)
    named = (classes.join(components, F.col("first_id") == F.col("id"), "left")
             .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    return (signed.drop("bands").join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, similarity: int = 85) -> DataFrame:
    """docs without the near duplicates of a smaller doc_id, all columns as
    they were. Rows with a null doc_id stay."""
    spare = written(near_duplicate_components(docs, similarity).where("doc_id <> component_id").select("doc_id").distinct(), "spare")
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
