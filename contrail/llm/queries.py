"""The text jobs over the tables documents, pages, benchmark, labels and
conversations: each applies one operator to a whole table and reduces its
output to one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    decontamination,
    fertility,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    pieces,
    repeats,
    token_store,
    toxicity,
)
from contrail.llm.tables import small_batches
from contrail.session import fresh_dir, read_table


def tokenizer_file(name: str) -> str:
    """A public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_texts(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Columns of a table of whole texts, for work in Python."""
    small_batches(spark)
    return read_table(spark, tables_dir, name, columns)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's labels are kept for testing: one in five."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids and read the store back: where each
    document starts, its number of ids and their checksum."""
    docs = read_texts(spark, tables_dir, "documents", ["doc_id", "text"])
    store = token_store.write_token_store(docs, fresh_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, store).drop("ids")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a lexicon learned from the labels
    that are not held out."""
    docs = read_texts(spark, tables_dir, "documents", ["doc_id", "text"])
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out()))
    return toxicity.toxicity_scores(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of one with a smaller id."""
    docs = read_texts(spark, tables_dir, "documents", ["doc_id", "text"])
    return near_duplicates.near_duplicate_components(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark, and in which items."""
    docs = read_texts(spark, tables_dir, "documents", ["doc_id", "text"])
    found = decontamination.contamination(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their target shares of tokens."""
    docs = read_texts(spark, tables_dir, "documents", ["doc_id", "text", "source", "lang"])
    return mixing.sampling_plan(docs, mixing.fit_mixture(docs))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in every document: counts and a digest of those written
    plainly, and the places of all, disguised ones included."""
    found = personal_data.find_personal_data(read_texts(spark, tables_dir, "documents", ["doc_id", "text"]))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans):
        placed = F.array_sort(F.transform(spans, lambda x: F.struct(F.array_position(kinds, x["kind"]), x["start"], x["end"], x["kind"])))
        return F.array_join(F.transform(placed, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def counted(kind):
        return F.size(F.filter("written", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(listed(F.col("written")), 256).alias("base_sha256"),
                        listed(F.concat("written", "disguised")).alias("spans"), F.size("disguised").cast("long").alias("n_disguised"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document the passages that one with a smaller id also has."""
    kept = repeats.without_repeats(read_texts(spark, tables_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_texts(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return (main_text.extract_main_text(pages, main_text.learn_main_text(pages))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept: enough words,
    little repetition, and tokens as the language's other texts have them."""
    docs = read_texts(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    judged = fertility.quality_verdicts(docs, tokenizer_file("piece_bpe_32k.model"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("outside") == 0)).alias("kept"), *fertility.MEASURES)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary and decode them
    again, as digests of the ids and of the decoded texts."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_documents(read_texts(spark, tables_dir, "documents", ["doc_id", "text"]), model)
    return pieces.decode_documents(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
