"""The jobs over a folder of corpus tables: each function takes the session and the folder,
applies one operator with its production settings to a whole table and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.byte_pairs import encode_decode
from orderloom.llm.id_store import read_id_store, write_id_store
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.line_frequency import apply_quality_rules
from orderloom.llm.near_duplicates import group_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.page_text import extract_page_text
from orderloom.llm.rows import held_out, new_folder
from orderloom.llm.text_quality import fit_quality, score_quality
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.llm.vector_search import search_vectors
from orderloom.llm.vocabulary import vocabulary_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, fitted on labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels), score="score", keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, fitted on labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id"))
    scored = score_quality(documents, fit_quality(documents, labels), score="score", keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the multilingual byte-level ranks and decoded again, as digests."""
    return encode_decode(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_multi_50k.tiktoken"),
                         keep=["doc_id"], digests=True)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, with its source as host."""
    judged = apply_quality_rules(read_table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_removed_words")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_page_text(read_table(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the word-level vocabulary, and whether they exceed a window."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"), keep=["doc_id"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"), keep=["doc_id"])
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens that mix the sources evenly."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return search_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_id_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a store and read them back through its index."""
    path = new_folder(spark, "document-ids")
    write_id_store(read_table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"), path)
    return read_id_store(spark.read.parquet(path)).withColumnRenamed("key", "doc_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
