"""Table sinks: plain overwrite, the fact's query layout, and run publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.session import join_path

POINTER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("published_at", T.TimestampNTZType(), False),
])

COMPLETE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("state", T.StringType(), False),
    T.StructField("published", T.BooleanType(), False),
    T.StructField("completed_at", T.TimestampNTZType(), False),
])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` (Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_fact_layout(fact: DataFrame, path: str) -> str:
    """Write the fact partitioned by purchase month, sorted by month, late flag, seller.

    Range partitioning on the same columns keeps each task's rows to a few
    months (few files per task) and splits a busy month over many tasks.
    Month pruning needs the filter to name ``purchase_month``; within files,
    row-group statistics on the late flag and seller skip the rest.
    """
    layout_keys = ["purchase_month", "is_late", "seller_sk"]
    laid_out = (
        fact.withColumn("purchase_month", F.floor(F.col("purchase_date_sk") / 100).cast("int"))
        .repartitionByRange(*layout_keys, "order_nk")
        .sortWithinPartitions(*layout_keys)
    )
    # Static: months that the new fact lacks must go too.
    (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("purchase_month").parquet(path))
    return path


def _append_row(spark: SparkSession, path: str, row: tuple, schema: T.StructType) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(*row, now)], schema).coalesce(1).write.mode("append").parquet(path)


def _newest_row(spark: SparkSession, path: str, schema: T.StructType, where: Column) -> Row | None:
    try:
        rows = spark.read.schema(schema).parquet(path).where(where)
        return rows.orderBy(F.desc(schema.names[-1]), F.desc("run_id")).first()
    except Exception as exc:  # a missing folder means that nothing was noted yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def publish_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Append a pointer naming ``run_id`` as the published warehouse under ``root``."""
    _append_row(spark, join_path(root, "published"), (run_id,), POINTER_SCHEMA)


def latest_published_run(spark: SparkSession, root: str) -> str | None:
    """The run id of the newest pointer, or None when nothing was published."""
    newest = _newest_row(spark, join_path(root, "published"), POINTER_SCHEMA, F.lit(True))
    return newest["run_id"] if newest else None


def note_complete_run(spark: SparkSession, root: str, run_id: str, state: str, published: bool) -> None:
    """Note that all tables of a run are written and validated, and from what ``state`` of the input."""
    _append_row(spark, join_path(root, "complete"), (run_id, state, published), COMPLETE_SCHEMA)


def newest_complete_run(spark: SparkSession, root: str, state: str) -> tuple[str, bool] | None:
    """(run id, published) of the newest complete run made from ``state`` of the input."""
    newest = _newest_row(spark, join_path(root, "complete"), COMPLETE_SCHEMA, F.col("state") == state)
    return (newest["run_id"], newest["published"]) if newest else None


def save_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path`` as table ``table`` bucketed by ``key``; return the table.

    Reading it back as a table keeps the bucketing, so aggregations and joins
    on ``key`` (alone or with other columns) reuse it instead of shuffling,
    and Parquet gives column pruning and filter pushdown to every reader.
    """
    (df.write.mode("overwrite").bucketBy(buckets, key).format("parquet")
     .option("compression", "zstd").option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
