"""From raw documents to token files, in five stages.

``run`` removes toxic documents, keeps one document of each group of near
duplicates, removes documents that hold benchmark items, mixes the sources to
their target weights, and writes token ids. Each stage gets what the one before
it kept, written as Parquet and read again; all but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstar.llm import queries
from parcelstar.llm.contamination import without_leaks
from parcelstar.llm.near_duplicates import without_near_duplicates
from parcelstar.llm.source_mix import mixed_documents
from parcelstar.llm.storage import table_path
from parcelstar.llm.toxicity import fit_severity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labelled ones, doesn't reject."""
    model = fit_severity(docs, queries.severity_grades(queries.table(spark, sf_dir, "labels")))
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that the sources' weights ask for; some come several times."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where each document lies in them."""
    return queries.documents_to_token_files(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = table_path(docs, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
