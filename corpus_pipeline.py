"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept and returns those it keeps, with the same
columns; the last returns the packing plan. Between stages the documents are written as Parquet and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.benchmark_overlap import find_benchmark_overlaps
from tablesync.llm.document_quality import fit_quality, score_quality
from tablesync.llm.personal_data import find_personal_data, redact
from tablesync.llm.queries import KEEP_SCORE, read, vocabulary_file
from tablesync.llm.sequence_packing import pack_sequences
from tablesync.llm.similar_documents import similar_documents
from tablesync.llm.token_counts import token_lengths
from tablesync.session import new_run_folder


def beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
    """Run a step that adds columns of these names; the documents' own ones of the same name are kept."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in names}
    done = step(docs.withColumnsRenamed(aside))
    return done.withColumnsRenamed({own: c for c, own in aside.items()}).select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score marks them as junk.

    Null and empty texts are scored like any other text. Repeated rows have one score, so all of them stay or go.
    """
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))

    def step(rows: DataFrame) -> DataFrame:
        scored = score_quality(rows, fit_quality(rows, labels))
        return scored.where(F.col("quality_score") >= KEEP_SCORE).drop("quality_score")
    return beside(docs, step, "quality_score")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates of each other, keep the one with the smallest id.

    Rows that repeat a doc_id count as copies, so one of them stays. Rows without doc_id, and null and empty texts, are
    compared with nothing and stay.
    """
    others = similar_documents(docs).where("class_id < doc_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item. Null and empty texts stay, and so do repeated rows."""
    def step(rows: DataFrame) -> DataFrame:
        found = find_benchmark_overlaps(rows, read(spark, sf_dir, "benchmark"))
        return found.where(F.size("benchmark_overlaps") == 0).drop("benchmark_overlaps")
    return beside(docs, step, "benchmark_overlaps")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the text's characters anew. Every row stays; null texts stay null."""
    redacted = beside(docs, lambda rows: redact(find_personal_data(rows)), "base_spans", "all_spans")
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of permitted lengths, in tokens."""
    return pack_sequences(token_lengths(docs, vocabulary_file()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", redact_personal_data),
    ("best-fit packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the tables in between stay in a folder of this run."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
