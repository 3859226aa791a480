"""Streaming reads of raw tables and idempotent per-batch sinks.

A raw table arrives as files or folders named ``<table>*.parquet``; the
stream reads them in arrival order with the declared staging schema, so a
new file never changes the types. Micro-batch results are written into a
``_batch=<id>`` partition of their table with dynamic partition overwrite:
a batch replayed after a restart replaces its own earlier output instead of
adding to it, which makes the sink exactly-once together with the query
checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.sources.schemas import STAGING_SCHEMAS

BATCH_COLUMN = "_batch"


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<folder>/<table>*.parquet``, files or folders of part files, with the declared schema."""
    reader = spark.readStream.schema(STAGING_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``_batch=batch_id``, replacing a replay."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(table_dir))


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All batches written to ``table_dir``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(table_dir)
    except Exception as exc:  # the folder appears with the first batch
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the newest batch for each key (update-mode results)."""
    values = [c for c in df.columns if c not in set(keys) | {BATCH_COLUMN}]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return df.groupBy(*keys).agg(newest.alias("_row")).select(*keys, "_row.*")


def run_available(query_builder, checkpoint_dir: str) -> None:
    """Start a stream over all data available now and wait until it has been processed."""
    query = query_builder.option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
