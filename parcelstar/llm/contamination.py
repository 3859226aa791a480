"""Find passages of test items in documents.

Test items are the indexed side, by an inverted index with BM25 impacts; each
passage of a document is a query against it. Impacts are shares of what an item
scores against itself, so one threshold serves short and long items.

Most passages meet no item, and the index says so early. Items lie in blocks,
and each word has its largest impact in a block. Common words together can't
lift any item over the threshold, so only the others are looked up; a block is
scored only where its largest impacts would reach the threshold. What is left is
scored in full and then verified: enough of the item's three-word runs must
stand in the passage, for its question and for its
answer, the last sentence, alike. Words are compared without punctuation, since
other text may be glued to either end of a copied item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.storage import sized, settled
from parcelstar.llm.words import chains, distinct, word_hashes

_K1, _B = 1.2, 0.75
_BLOCK = 16  # items in a block
_RUN = 3  # words in a run for verifying
_LEAST = 4  # runs by which a question or an answer is judged; shorter ones take in some of the other
_SHARD = 20_000  # items in an index; more items make several


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    return chains(hashes, width)[:max(0, len(hashes) - width + 1)]


def _answer(text: str) -> str:
    """The last sentence, or all of a text that has only one."""
    return re.split(r"(?<=[.?!])\s+", text.strip())[-1]


@dataclass
class ItemIndex:
    """An inverted index of test items (ids and texts)."""

    ids: list
    texts: list[str]
    threshold: float = 0.5
    overlap: float = 0.5
    parts: list[tuple[np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self):
        words, first = word_hashes(pa.array(self.texts, pa.string()), plain=True)
        lengths = np.diff(first)
        answers = np.diff(word_hashes(pa.array(map(_answer, self.texts), pa.string()), plain=True)[1])
        self.widths = np.minimum(_RUN, lengths)
        # Runs that begin in the question, and runs that end in the answer.
        runs = [_runs(words[a:b], w) for a, b, w in zip(first[:-1], first[1:], self.widths)]
        self.parts = [(r[:max(n - a, _LEAST)] if a < n else r, r[max(0, len(r) - max(a, _LEAST)):])
                      for r, n, a in zip(runs, lengths, answers)]
        self.longest = int(lengths.max())
        item = np.repeat(np.arange(len(self.texts)), lengths)
        self.words, place = np.unique(words, return_inverse=True)
        pairs, times = np.unique(place * len(self.texts) + item, return_counts=True)
        term, item = pairs // len(self.texts), pairs % len(self.texts)
        holders = np.bincount(term)
        rarity = np.log(1 + (len(self.texts) - holders + 0.5) / (holders + 0.5))
        impact = rarity[term] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * lengths[item] / lengths.mean()))
        impact /= np.bincount(item, impact, len(self.texts))[item]
        # Postings by word: where they begin, their items and impacts.
        self.first, self.item, self.impact = np.concatenate([[0], np.cumsum(holders)]), item, impact
        # The same for blocks, with the largest impact in each.
        blocks, at = np.unique(term * len(self.texts) + item // _BLOCK, return_inverse=True)
        largest = np.zeros(len(blocks))
        np.maximum.at(largest, at, impact)
        self.block_first = np.searchsorted(blocks // len(self.texts), np.arange(len(self.words) + 1))
        self.block, self.largest = blocks % len(self.texts), largest
        # Common words, the most frequent first, as long as they stay under half the threshold in every item.
        order = np.argsort(-holders, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        by_rank = np.lexsort((rank[term], item))
        running = np.cumsum(impact[by_rank])
        before = np.concatenate([[0], np.cumsum(np.bincount(item, impact, len(self.texts)))])[item[by_rank]]
        over = running - before > self.threshold / 2
        self.common = rank < (rank[term[by_rank]][over].min() if over.any() else len(order))
        # A quick test for words that are in no item.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words >> np.uint64(44)] = True

    def _expand(self, first: np.ndarray, owner: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each owner once for every posting of its term, and the postings' places."""
        n = first[terms + 1] - first[terms]
        return np.repeat(owner, n), np.arange(n.sum()) + np.repeat(first[terms] - np.cumsum(n) + n, n)

    def search(self, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of all passages that hold an item;
        the best passage counts."""
        hashes, first = word_hashes(texts, plain=True)
        if not len(hashes):
            return []
        near = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        term = np.minimum(np.searchsorted(self.words, hashes[near]), len(self.words) - 1)
        hit = self.words[term] == hashes[near]
        at, term = near[hit], term[hit]
        # Passages overlap by half, so each run of words as long as the longest item lies in one.
        text = np.searchsorted(first, at, side="right") - 1
        step = self.longest
        row = first[text] // step + 2 * text + (at - first[text]) // step  # of a half; no passage spans two texts
        half = np.concatenate([row, row - 1])
        terms, places = np.concatenate([term, term]), np.concatenate([at, at])
        rare = ~self.common[terms]
        keys = distinct(half[rare] * len(self.words) + terms[rare])
        owner, posting = self._expand(self.block_first, keys // len(self.words), keys % len(self.words))
        found, where = np.unique(owner * len(self.texts) + self.block[posting], return_inverse=True)
        bound = np.bincount(where, self.largest[posting], len(found)) if len(found) else np.empty(0)
        found = found[bound >= self.threshold / 2]
        if not len(found):
            return []
        passages = distinct(found // len(self.texts))
        inside = np.isin(half, passages)
        half, terms, places = half[inside], terms[inside], places[inside]
        keys = distinct(half * len(self.words) + terms)
        owner, posting = self._expand(self.first, keys // len(self.words), keys % len(self.words))
        live = np.isin(owner * len(self.texts) + self.item[posting] // _BLOCK, found)
        owner, posting = owner[live], posting[live]
        pairs, where = np.unique(owner * len(self.texts) + self.item[posting], return_inverse=True)
        score = np.bincount(where, self.impact[posting], len(pairs)) if len(pairs) else np.empty(0)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for pair, s in zip(pairs[score >= self.threshold], score[score >= self.threshold]):
            passage, item = divmod(int(pair), len(self.texts))
            some = places[half == passage][0]
            t = int(np.searchsorted(first, some, side="right") - 1)
            begin = first[t] + (passage - first[t] // step - 2 * t) * step
            runs = _runs(hashes[max(first[t], begin):min(first[t + 1], begin + 2 * step)], self.widths[item])
            shares = [np.isin(p, runs).mean() for p in self.parts[item]]
            if min(shares) >= self.overlap:
                best[t, item] = max(best.get((t, item), (0.0,)), (float(s), *map(float, shares)))
        return [(t, item, *values) for (t, item), values in best.items()]


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``score`` (BM25 as a share of the
    item's score against itself), ``question_overlap`` and ``answer_overlap``.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Null texts and those without words, punctuation alone too, match nothing. Repeated documents
    and items each get their rows. Items are indexed some thousands at a time, and each index is
    held against all documents, so any number of items will do.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    named = settled(items.where(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).select(F.col("item_id").cast("long"), "text"))
    shards = max(1, -(-named.count() // _SHARD))

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    part = batch.slice(start, 1000)
                    found = [(part.column("doc_id")[t].as_py(), index.ids[i], *values)
                             for t, i, *values in index.search(part.column("text"))]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema=arrow)
        return run

    arrow = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                       ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
    names = arrow.names
    found = documents.sparkSession.createDataFrame([], schema)
    for shard in range(shards):
        own = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        if own:
            index = ItemIndex([r["item_id"] for r in own], [r["text"] for r in own], threshold, overlap)
            found = found.union(rows.mapInArrow(search(index), schema))
    return found


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a test item."""
    leaking = settled(find_leaks(documents, items).select(F.col("doc_id").alias("_leaking")).distinct())
    return documents.join(sized(leaking), F.col("doc_id") == F.col("_leaking"), "left_anti")
