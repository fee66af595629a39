"""From raw documents to token ids: drop toxic texts, near duplicates and
benchmark passages, mix what is left to target shares, and write it as ids.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontamination import without_contaminated
from contrail.llm.mixing import fit_mixture, sampled
from contrail.llm.near_duplicates import without_near_duplicates
from contrail.llm.queries import tokenizer_file
from contrail.llm.tables import small_batches, written
from contrail.llm.token_store import read_token_store, write_token_store
from contrail.llm.toxicity import learn_lexicon, without_toxic
from contrail.session import fresh_dir, read_table


def stage(work):
    """A stage whose Python workers get whole texts in small batches."""

    @wraps(work)
    def bounded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        small_batches(spark)
        return work(spark, docs, tables_dir)

    return bounded


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that a lexicon learned from the labels doesn't reject."""
    return without_toxic(docs, learn_lexicon(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose texts are four fifths alike or more."""
    return without_near_duplicates(docs, similarity=80)


@stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents of which the benchmark holds a twentieth or more, and
    cut shorter benchmark passages out of the others."""
    left = without_contaminated(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample the documents to the target shares of sources, languages and topics."""
    return sampled(docs, fit_mixture(docs))


@stage
def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token ids; one row per document of the store."""
    store = write_token_store(docs, fresh_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return read_token_store(spark, store).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, work in STAGES:
        docs = written(work(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
