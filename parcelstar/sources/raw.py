"""Typed reads of the raw marketplace tables.

A raw table arrives as Parquet or CSV with columns in any order. ``conform``
binds columns by name to the declared staging schema: a declared column is
converted with ``try_cast`` so a value that cannot be represented becomes NULL
while its row is kept; an undeclared column is kept as a string; a declared
column missing from the file is added as NULL. Nothing is trimmed, re-cased,
merged or de-duplicated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.session import join_path
from parcelstar.sources.schemas import RAW_TABLES, STAGING_SCHEMAS

#: How CSV files are read: quoted fields keep line breaks and blanks, and quoted empty text isn't NULL.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\ue000", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class Tables(dict):
    """Named DataFrames with attribute access (``tables.order_lines``)."""

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns by name to ``schema``; extra columns become strings."""
    exact = {f.name: f for f in df.schema.fields}
    folded = {f.name.lower(): f for f in df.schema.fields}
    declared = set()
    columns: list[Column] = []
    for field in schema.fields:
        source = exact.get(field.name) or folded.get(field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        declared.add(source.name)
        value = _quoted(source.name)
        if source.dataType != field.dataType:
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    for f in df.schema.fields:
        if f.name not in declared:
            value = _quoted(f.name)
            if not isinstance(f.dataType, T.StringType):
                value = value.cast(T.StringType())
            columns.append(value.alias(f.name))
    return df.select(*columns)


def read_raw_table(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``<raw_dir>/<name>.<fmt>`` and conform it."""
    schema = STAGING_SCHEMAS[name]
    path = join_path(raw_dir, f"{name}.{fmt}")
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Every CSV column is read as text and typed by name afterwards:
        # a schema handed to the CSV reader would bind by position.
        df = spark.read.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    return conform(df, schema)


def stage_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw CSV export ``<path>/<table>.csv``, typed by the table's declared schema."""
    return read_raw_table(spark, path, table, fmt="csv")


def read_source(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table exactly as stored (no typing), for steps that copy source columns."""
    path = join_path(raw_dir, f"{name}.{fmt}")
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.options(**CSV_OPTIONS).csv(path)


def read_staging(spark: SparkSession, raw_dir: str, fmt: str = "parquet",
                 names: tuple[str, ...] = RAW_TABLES) -> Tables:
    """All (or the named) raw tables of ``raw_dir``, typed by their declared schema.

    Listing files and reading footers happens while the DataFrames are
    defined, so the tables are opened from a few threads at once.
    """
    with ThreadPoolExecutor(max_workers=min(4, max(1, len(names)))) as pool:
        frames = pool.map(lambda name: read_raw_table(spark, raw_dir, name, fmt), names)
        return Tables(zip(names, frames))
