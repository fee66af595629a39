"""Token ids of a corpus in a compact binary store.

The store is a Parquet table of blocks, so it lives on any storage Spark can
write to and a lost task leaves no half-written block. Documents are in
ascending id order. Each document's ids, closed by an end id, are one
zstandard frame, compressed with a dictionary that all documents share;
without it a short document would hardly shrink. A block holds

* shard, block: its place in the store,
* first_id: how many ids of its shard come before it,
* dictionary: SHA-256 of the dictionary its frames need,
* doc_ids, lengths: id and number of token ids of each document,
* offsets: where each frame starts in frames, and its end, so that one short
  document is read by slicing and decompressing one frame alone,
* frames: the frames, one after the other.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.encoding import text_encoder
from contrail.llm.tables import hashed_sample
from contrail.llm.words import row_blocks

BLOCK_SCHEMA = ("shard int, block int, first_id long, dictionary string, doc_ids array<long>, "
                "lengths array<long>, offsets array<long>, frames binary")


@dataclass(frozen=True)
class TokenStore:
    """Where a store lies and the dictionary that its frames need."""

    path: str
    dictionary: bytes


def _codec(dictionary: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def train_dictionary(docs: DataFrame, tokenizer: str, sample_rows: int = 500, size: int = 65_536) -> bytes:
    """A zstandard dictionary trained on the serialized ids of at most
    sample_rows different texts, those with the smallest hashes. It only
    affects the size of the store. Too few or too short texts to train on give
    an empty dictionary, and the frames then stand alone."""
    sample = docs.sparkSession.createDataFrame([(x,) for x in hashed_sample(docs, "text", sample_rows)], "text string").coalesce(1)

    def train(batches):
        import zstandard

        ids = [x for batch in batches for x in text_encoder(tokenizer).encode(batch.column(0).to_pylist())]
        try:
            trained = zstandard.train_dictionary(size, [x for x in ids if x]).as_bytes()
        except zstandard.ZstdError:
            trained = b""
        yield pa.RecordBatch.from_pydict({"dictionary": pa.array([trained], pa.binary())})

    return bytes(sample.mapInArrow(train, "dictionary binary").first()[0])


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> TokenStore:
    """Encode every whole text of docs (doc_id, text) and write the store.

    Null texts are empty: they hold the end id alone. Rows that repeat a
    doc_id are all kept, in the order of their text hashes; null ids come
    first. An empty table gives an empty store. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        compressor, _ = _codec(dictionary)
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).fill_null("")
            for first, last in row_blocks(texts):
                arrays = [x + end for x in text_encoder(tokenizer).encode(texts.slice(first, last - first).to_pylist())]
                frames = [compressor.compress(x) for x in arrays]
                lengths = [len(x) // 4 for x in arrays]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                    "first_id": pa.array([before], pa.int64()), "dictionary": [name],
                    "doc_ids": pa.array([ids.slice(first, last - first).to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "offsets": pa.array([np.cumsum([0, *map(len, frames)])], pa.list_(pa.int64())),
                    "frames": pa.array([b"".join(frames)], pa.binary())})
                block, before = block + 1, before + sum(lengths)

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))
    return TokenStore(path, dictionary)


def read_token_store(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before
    it), n_tokens, ids_crc32 and ids, its token ids as little-endian unsigned
    32-bit integers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(store.path)
    # One row per shard, so the running total over shards is a small table.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = totals.select("shard", F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shard_start"))
    dictionary = store.dictionary

    def decode(batches):
        _, decompressor = _codec(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                starts = row["shard_start"] + row["first_id"] + np.cumsum([0, *row["lengths"]])[:-1]
                cuts, frames = row["offsets"], memoryview(row["frames"])
                ids = [decompressor.decompress(frames[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})

    return (blocks.join(F.broadcast(before), "shard")
            .select("shard_start", "first_id", "doc_ids", "lengths", "offsets", "frames")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))


def read_document(spark: SparkSession, store: TokenStore, doc_id: int) -> np.ndarray | None:
    """The ids of one document: one block is fetched and one frame decompressed."""
    place = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    cut, end = F.element_at("offsets", place).cast("int"), F.element_at("offsets", place + 1).cast("int")
    found = (spark.read.schema(BLOCK_SCHEMA).parquet(store.path).where(place > 0)
             .select(F.substring("frames", cut + 1, end - cut)).first())
    return np.frombuffer(_codec(store.dictionary)[1].decompress(bytes(found[0])), dtype="<u4") if found else None
