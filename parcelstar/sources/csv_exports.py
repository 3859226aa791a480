"""Raw tables as CSV exports: writing them, and importing them with a profile.

An export is a folder or file ``<table>.csv``: UTF-8, a header line in each file,
commas, quotes doubled inside quoted fields. Quoted fields keep line breaks and
outer blanks. A field that is empty and not quoted is NULL; a quoted one is empty text.

Since a line break may stand inside quotes anywhere, a file is parsed by one
task, so large tables are best exported as many files. Each file is parsed once,
into a table of records that later steps read in parallel. Columns are bound by
name, for each file by its own header, so files may order their columns differently.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelstar.operators.joins import broadcast_if_small
from parcelstar.session import ensure_checkpoint_dir, join_path
from parcelstar.sources.raw import conform
from parcelstar.sources.schemas import RAW_TABLES, STAGING_SCHEMAS
from parcelstar.sources.sinks import write_table

#: Stands for NULL while fields are parsed; a private character, so that no text equals it.
_NULL = "\ue000"
_FORMAT = {"encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_exports(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table as an export ``<folder>/<table>.csv``."""
    for name, df in tables.items():
        text = df.select(*(F.col(f"`{c}`").cast("string").alias(c) for c in df.columns))
        text.write.options(**_FORMAT).option("header", True).csv(join_path(folder, f"{name}.csv"))


def read_csv_export(spark: SparkSession, path: str, records_path: str) -> DataFrame:
    """The records of an export as text, with the columns that its headers name.

    They are parsed into a new table at ``records_path``, which the result reads.
    """
    parsed = spark.read.options(**_FORMAT).options(multiLine=True, nullValue=_NULL, emptyValue="").csv(path)
    fields = F.array(*(F.col(f"`{c}`") for c in parsed.columns))
    (parsed.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"), fields.alias("fields"))
     .write.parquet(records_path))
    records = spark.read.parquet(records_path)
    # A file is read from its start, so its header has the lowest place.
    ensure_checkpoint_dir(spark)
    headers = records.groupBy("file").agg(F.min("place").alias("top"), F.min_by("fields", "place").alias("names")).checkpoint(eager=True)
    names = headers.select(F.explode("names").alias("name")).where("name is not null").distinct().orderBy("name").collect()

    def field(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int")
        return F.when(place > 0, F.get("fields", place - 1)).alias(name)

    bound = records.join(broadcast_if_small(headers), "file").where("place > top")
    return bound.select(*(field(r["name"]) for r in names))


def profile(table: str, text: DataFrame, schema: T.StructType) -> DataFrame:
    """A row for each column of ``text`` once it has the types of ``schema``: ``table_name``,
    ``column_name``, ``row_count``, ``null_count``, ``unfit_count`` (NULLs made of values that
    don't fit the type) and ``max_length`` (characters of the longest text; NULL for other types)."""
    given = {c.lower(): F.col(f"`{c}`") for c in text.columns}
    staged = conform(text, schema)
    measures, rows = [F.count(F.lit(1)).alias("row_count")], []
    for i, column in enumerate(staged.schema.fields):
        raw = given.get(column.name.lower(), F.lit(None).cast("string"))
        typed = raw if isinstance(column.dataType, T.StringType) else raw.try_cast(column.dataType)
        length = F.max(F.char_length(raw)) if isinstance(column.dataType, T.StringType) else F.lit(None).cast("int")
        measures += [F.count_if(typed.isNull()).alias(f"null_{i}"), F.count_if(typed.isNull() & raw.isNotNull()).alias(f"unfit_{i}"),
                     length.alias(f"length_{i}")]
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(column.name).alias("column_name"), F.col("row_count"),
                             F.col(f"null_{i}").alias("null_count"), F.col(f"unfit_{i}").alias("unfit_count"),
                             F.col(f"length_{i}").cast("int").alias("max_length")))
    return text.agg(*measures).select(F.inline(F.array(*rows)))


def import_csv_exports(spark: SparkSession, folder: str, staging: str, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Import exports into typed staging tables ``<staging>/<table>``, from which a warehouse can be built.

    ``staging`` is a new folder. Returns the profiles of all columns, which are kept
    as ``<staging>/_profile``. A value that doesn't fit its type becomes NULL;
    texts come back unchanged.
    """
    profiles = []
    for name in tables:
        text = read_csv_export(spark, join_path(folder, f"{name}.csv"), join_path(staging, "_records", name))
        write_table(conform(text, STAGING_SCHEMAS[name]), join_path(staging, name))
        profiles.append(profile(name, text, STAGING_SCHEMAS[name]))
    write_table(reduce(DataFrame.union, profiles).coalesce(1), join_path(staging, "_profile"))
    return spark.read.parquet(join_path(staging, "_profile"))
