"""The operators applied to the whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.alignment import aligned_tokens
from parcelstar.llm.contamination import find_leaks
from parcelstar.llm.license_rules import license_scan
from parcelstar.llm.near_duplicates import near_duplicate_groups
from parcelstar.llm.page_text import extract_pages
from parcelstar.llm.private_terms import personal_spans
from parcelstar.llm.source_mix import mix_sources
from parcelstar.llm.storage import table_path
from parcelstar.llm.token_counts import token_counts
from parcelstar.llm.token_files import token_index, write_token_files
from parcelstar.llm.toxicity import fit_severity, graded
from parcelstar.llm.vantage_trees import nearest_by_cosine
from parcelstar.llm.vector_search import nearest_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: 0 for clean texts, 1 for toxic ones, 2 for toxic ones of no use otherwise."""
    return labels.select("doc_id", (F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))).alias("grade"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_pages(table(spark, folder, "pages"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of each document, learned from the labelled ones."""
    documents = table(spark, folder, "documents")
    model = fit_severity(documents, severity_grades(table(spark, folder, "labels")))
    return graded(documents.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document and the words that give it away."""
    found = personal_spans(table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and tell from the files where each document lies."""
    return documents_to_token_files(spark, table(spark, folder, "documents"))


def documents_to_token_files(spark: SparkSession, documents: DataFrame) -> DataFrame:
    path = table_path(documents, "token-files")
    write_token_files(documents, tokenizer_file("word_bpe_49k.json"), path)
    return token_index(spark, path)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in each document."""
    return aligned_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          tokenizer_file("piece_bpe_32k.model"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors found, by cosine, for every vector whose id is divisible by 50."""
    return nearest_by_cosine(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
