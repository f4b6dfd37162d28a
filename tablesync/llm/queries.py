"""The operators applied to whole tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.benchmark_overlap import find_benchmark_overlaps
from tablesync.llm.document_quality import fit_quality, score_quality
from tablesync.llm.license_scan import scan_licenses
from tablesync.llm.page_texts import extract_main_texts
from tablesync.llm.personal_data import KINDS, find_personal_data, of_kind, spans_text
from tablesync.llm.repeated_passages import remove_repeated_passages
from tablesync.llm.sequence_packing import pack_sequences
from tablesync.llm.similar_documents import similar_documents
from tablesync.llm.token_counts import count_tokens, token_lengths
from tablesync.llm.vector_duplicates import near_duplicate_vectors
from tablesync.llm.vector_search import nearest_vectors as find_nearest

#: Documents that score less are taken for junk.
KEEP_SCORE = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 20 words that start earlier, and the rest's digest."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 5 = 0")
    model = fit_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, with its length."""
    return extract_main_texts(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links to others of its label with a cosine of 0.93 or more, and its group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), least_cosine=0.93)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licenses(read(spark, data_dir, "documents"))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is linked to."""
    return similar_documents(read(spark, data_dir, "documents"))


def section_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document and of its lines; the vocabulary is found in TOKENIZER_DIR if no path is given."""
    return count_tokens(read(spark, data_dir, "documents"), vocabulary_path or vocabulary_file())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind of personal data in each document, a digest of the checked spans, and all spans."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base_spans", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text("base_spans"), 256).alias("base_sha256"),
                        spans_text("all_spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024, 2,048 or 4,096 tokens; the vocabulary as for section_token_counts."""
    return pack_sequences(token_lengths(read(spark, data_dir, "documents"), vocabulary_path or vocabulary_file()))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share of its words that they cover."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_overlaps(docs, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_overlaps"))
