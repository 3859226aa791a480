"""Mix documents of several sources so that each supplies its share of words.

Every document gets a random key, the hash of its id. Inside a source the
documents stand in the order of their keys, and a running total of their sizes
says which of them fit the source's budget: as many whole passes over the
source as the budget holds, then the documents from the start of the order up
to the exact word where the budget ends.

The running total is distributed. Keys are uniform, so their leading bits split
each source, however large, into ranges of about equal size. Range totals are a
small table; each task then only sorts and sums the rows of single ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.llm.storage import settled, sized

_RANGE_ROWS = 2048  # documents in a range of keys, on average
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    words = F.regexp_count(text, F.lit(_WORD))
    return F.coalesce(words, F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Adds ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in the order of their names, null last, take the ``weights`` in turn
    and share the total of all sizes by them. None gets more than ``most`` times
    its own size; what is cut off goes to the others by weight. This is one
    common level: a source gets its weight times the level, or its limit if that
    is less. Sorted by the level at which they reach their limit, the sources
    before the last full one never pass it, so the level is the largest of those
    that each prefix of limited sources would leave to the rest.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(everything) - 1) % len(weights)
    limited = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))
               .withColumn("limit", most * F.col("source_size")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (limited.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(whole))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, keep: Sequence[str] = (), weights: Sequence[int] = (5, 2, 1),
                most: int = 3, seed: int = 20) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs ``doc_id``, ``text`` and ``source``. Returns one row per
    input row: ``doc_id``, ``size`` (its words), ``source_size`` (those of its
    source), ``target`` (the words that its source is to supply), ``taken`` (the
    words taken from it, each repeat counted: at most ``most`` times ``size``)
    and, in a struct ``row``, the columns named in ``keep``. Null sources are one
    source. A null or empty text has size 0 and gives nothing. Rows that share an
    id are told apart by their sizes. The result is the same on every run.
    """
    rows = documents.select(
        F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("key"),
        *([F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")] if keep else []))
    bits = max(0, math.ceil(math.log2(max(1, documents.count()) / _RANGE_ROWS)))
    part = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    rows = rows.withColumn("part", part)

    parts = settled(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = settled(
        parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "from").join(targets, F.col("from").eqNullSafe(F.col("source")))
        .select("from", F.col("part").alias("from_part"), "part_start", "source_size", "target"))

    inside = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(sized(starts), F.col("source").eqNullSafe(F.col("from")) & (F.col("part") == F.col("from_part"))))
    budget = F.least(F.round("target").cast("long"), most * F.col("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    partly = F.least(F.col("size"), F.greatest(F.lit(0), rest - F.col("part_start") - F.col("before")))
    return placed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + partly).cast("long").alias("taken"), *(["row"] if keep else []))


def mixed_documents(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The documents of the mix, with the columns of ``documents``: each as often as
    it is taken, and the one where a source's budget ends cut after its last word."""
    mixed = mix_sources(documents, documents.columns, weights, most).where("taken > 0")
    passes = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = F.col("taken") - passes * F.col("size")
    lengths = F.concat(F.array_repeat("size", passes), F.filter(F.array(rest), lambda n: n > 0))
    text = F.col("row").getField("text")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + _WORD), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("length").cast("int")), "")
    columns = {c: F.col("row").getField(c) for c in documents.columns}
    columns["text"] = F.when(F.col("length") == F.col("size"), text).otherwise(cut)
    return (mixed.withColumn("length", F.explode(lengths))
            .select(*(value.alias(name) for name, value in columns.items())))
