"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the folder with the corpus tables; all but the last return documents with
the columns they came with. ``run`` applies them, writing each step's result to the shared
checkpoint folder, so a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.jobs import read_table
from orderloom.llm.line_frequency import apply_quality_rules
from orderloom.llm.near_duplicates import group_near_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.rows import held_out, staged
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.llm.vocabulary import vocabulary_path


READ = ("doc_id", "text", "source")


def set_aside(name: str) -> str:
    """Name of a document's column while an operator runs: those that no operator reads are
    carried under names that none writes."""
    return name if name in READ else f"__own_{name}"


def carried(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.col(f"`{c}`").alias(set_aside(c)) for c in docs.columns])


def original_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*[F.col(f"`{set_aside(c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not score above one half, which is also
    its score for everything where no labels tell what is toxic."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(carried(docs), fit_toxicity(docs, labels), score="__toxicity")
    return original_columns(scored.where(F.col("__toxicity") <= 0.5), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their source."""
    kept = original_columns(apply_quality_rules(carried(docs), remove_lines=True).where("kept"), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return original_columns(group_near_duplicates(carried(docs), shingle_words=3, max_bits=3).where("is_first"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in windows of 2048 that mix the sources evenly."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
