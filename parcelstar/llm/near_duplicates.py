"""Near-duplicate documents: an exact Jaccard join on word n-grams, filtered
under several global token orders.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. If it does, and the shingles of both are sorted
by one and the same order, then they share a shingle within a short prefix of
each. This holds for every order, so a pair is compared in full only if it
passes the filter of each of them:

1. *Rarest first.* Frequent passages sort last and so hardly ever bring two
   documents together. A document whose whole prefix no other document has can
   link with nothing; nine tenths of a corpus usually end here.
2. *By hash, ascending*, and 3. *by hash, descending*: two random orders.

Copies of one set are one node. A large family of near copies is not joined
pair by pair: each prefix shingle first links its documents to a single hub
(the one with the fewest shingles of its own), and only documents that are not
connected to the hub then meet the others. Every pair that could link is thus
either compared or already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.llm.batches import parts, release_memory
from parcelstar.llm.components import components, star_labels
from parcelstar.llm.storage import settled, sized
from parcelstar.llm.words import mix, shingle_sets

#: Share of all hashes whose shingles are counted to find documents that can't link.
#: A document has to show more than a quarter of its set as its own, so somewhat more is looked at.
_COUNTED = 0.35
#: Bits of a shingle's hash by which it is counted. Shingles that then look alike seem shared, and their sets stay.
_COUNTED_BITS = 48


def _set_id(shingles: np.ndarray) -> int:
    """One hash for a whole set; never 0 unless the set is empty."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))[0]) if len(shingles) else 0


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)),
                })
        release_memory()
    return run


def _low_shingles(width: int):
    """Rows (shingle, set_id) for the shingles with the lowest hashes."""
    bound, mask = np.uint64(int(_COUNTED * 2**64)), np.uint64(2**64 - 2**(64 - _COUNTED_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                low = [s[:np.searchsorted(s, bound)] for s in sets]
                owners = np.repeat(np.array([_set_id(s) for s in sets], np.uint64), [len(s) for s in low])
                yield pa.record_batch({"shingle": pa.array((np.concatenate(low) & mask).view(np.int64)),
                                       "set_id": pa.array(owners.view(np.int64))})
        release_memory()
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.record_batch({
                    "set_id": pa.array(np.array([_set_id(s) for s in sets], np.uint64).view(np.int64)),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "shingles": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64))),
                })
        release_memory()
    return run


def _prefix(n: Column, percent: int) -> Column:
    """Length of the prefix in which a set of ``n`` shares a shingle with each partner."""
    return n - F.ceil(n * percent / 100) + 1


def _enough(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether ``shared`` common shingles reach the threshold, in whole numbers."""
    return (100 + percent) * shared >= percent * (n_a + n_b)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that link: filtered under two more orders, then compared."""
    of = {end: sets.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"),
                           F.col("shingles").alias(f"set_{end}")) for end in "ab"}
    both = pairs.join(of["a"], "a").join(of["b"], "b")
    size = {end: _prefix(F.col(f"n_{end}"), percent).cast("int") for end in "ab"}
    ascending = F.arrays_overlap(*(F.slice(f"set_{end}", F.lit(1), size[end]) for end in "ab"))
    descending = F.arrays_overlap(*(F.slice(f"set_{end}", -size[end], size[end]) for end in "ab"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (both.where(ascending & descending)
            .where(_enough(shared, F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shared shingles in each set's prefix, rarest first, with their places in that order."""
    entries = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").count().where("count > 1")
    own = Window.partitionBy("set_id")
    ranked = entries.join(shared, "shingle").select(
        "shingle", "set_id", "n", (F.col("n") - F.count("*").over(own)).alias("alone"),
        F.row_number().over(own.orderBy("count", "shingle")).alias("rank"))
    return (ranked.withColumn("place", F.col("alone") + F.col("rank") - 1)
            .where(F.col("place") < _prefix(F.col("n"), percent)).drop("rank"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which similarity connects."""
    entries = settled(_rare_prefixes(sets, percent))
    hubs = settled(entries.groupBy("shingle").agg(F.min(F.struct(
        (F.col("alone") / F.col("n")).alias("own"), "set_id", "n", "place")).alias("hub"))
        .select("shingle", F.col("hub.set_id").alias("hub"), F.col("hub.n").alias("hub_n"),
                F.col("hub.place").alias("hub_place")))

    def possible(n_a, place_a, n_b, place_b) -> Column:
        """Whether enough can be shared from here on, this being the first common shingle."""
        left = F.least(F.col(n_a) - F.col(place_a), F.col(n_b) - F.col(place_b))
        return _enough(left, F.col(n_a), F.col(n_b), percent)

    to_hub = (entries.join(hubs, "shingle")
              .where((F.col("set_id") != F.col("hub")) & possible("n", "place", "hub_n", "hub_place"))
              .select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct())
    first = settled(_linked(to_hub, sets, percent))

    labels = settled(star_labels(first))
    entries = settled(entries.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
                      .withColumn("label", F.coalesce("label", "set_id")))
    hub_labels = hubs.select("shingle", F.col("hub").alias("set_id")).join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "shingle", F.coalesce("label", "set_id").alias("hub_label"))
    apart = entries.join(hub_labels, "shingle").where("label <> hub_label").select(
        "shingle", *(F.col(c).alias(f"{c}_2") for c in ("set_id", "n", "place", "label")))
    across = (entries.join(apart, "shingle")
              .where((F.col("label") != F.col("label_2")) & possible("n", "place", "n_2", "place_2"))
              .select(F.least("set_id", "set_id_2").alias("a"), F.greatest("set_id", "set_id_2").alias("b")).distinct())
    return first.union(_linked(across, sets, percent))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Each row's group of near duplicates: (doc_id, n_shingles, component_id).

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are
    ignored. Words are runs of characters other than ASCII white space, with A-Z
    as a-z. Two rows link when at least ``percent`` in a hundred of the distinct
    shingles of either are shared. ``component_id`` is the smallest ``doc_id``
    that a chain of links reaches, the row's own included. A text with fewer than
    ``width`` words has one shingle, its whole sequence; a null text or one
    without words has none and links with nothing. Repeated rows link with each
    other. A row without ``doc_id`` takes part, but names no group. An empty
    table gives an empty result. Sets are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = settled(texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id long"))
    nodes = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n"))

    alone = (texts.mapInArrow(_low_shingles(width), "shingle long, set_id long")
             .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
             .where("set_id = other").groupBy("set_id").agg(F.count("*").alias("alone")))
    may_link = settled(nodes.join(alone, "set_id", "left")
                       .where(F.coalesce("alone", F.lit(0)) < _prefix(F.col("n"), percent))
                       .select(F.col("first_doc").alias("wanted")).distinct())
    sets = settled(texts.join(sized(may_link), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
                   .mapInArrow(_sets(width), "set_id long, n long, shingles array<long>")
                   .where("n > 0").dropDuplicates(["set_id"]))

    groups = components(_links(sets, percent)).select(F.col("node").alias("set_id"), "label")
    named = settled(nodes.join(groups, "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("label", "set_id").alias("label")))
    # Sets that link with nothing need no look-up, so a large group's rows don't meet in one task.
    lowest = settled(named.groupBy("label").agg(F.min("first_doc").alias("component_id"), F.count("*").alias("sets")).where("sets > 1"))
    found = settled(named.join(sized(lowest), "label", "left").select("set_id", F.coalesce("component_id", "first_doc").alias("component_id")))
    return (described.join(sized(found.where("set_id is not null")), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that with the smallest ``doc_id``.

    Of rows that repeat this id one stays. Rows without an id stay.
    """
    groups = settled(near_duplicate_groups(documents).where("doc_id is not null"))
    rows = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    other = settled(rows.where("component_id <> doc_id").select(F.col("doc_id").alias("_left_out")))
    repeated = settled(rows.where("component_id = doc_id and rows > 1").select(F.col("doc_id").alias("_repeated")))
    kept = documents.join(sized(other), F.col("doc_id") == F.col("_left_out"), "left_anti")
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id") == F.col("_repeated")
    once = kept.join(sized(repeated), same, "left_semi").dropDuplicates(["doc_id"])
    return kept.join(sized(repeated), same, "left_anti").union(once)
