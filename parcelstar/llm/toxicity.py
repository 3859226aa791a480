"""Grade the toxicity of texts by ordinal regression.

Grades are ordered: 0 is clean, higher is worse. For each threshold between two
grades the model gives the probability that a text lies above it, by a logistic
link. All thresholds share one set of word weights and differ only in where
they stand, so a few severe examples suffice to place the upper ones. The sum
of these probabilities is the expected grade.

Features are the words that a text holds, however often. Only words that are
clearly tied to the grades get a weight: a long text has many other words, and
they must not add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import parts, release_memory
from parcelstar.llm.storage import settled
from parcelstar.llm.words import distinct, word_hashes

_SIGNIFICANT = 4.5  # standard errors between a word's shares in clean and in toxic texts
_RIDGE = 0.1
_ROWS = 1000  # texts hashed at once


def _word_sets(texts: pa.Array) -> list[np.ndarray]:
    sets = []
    for at in range(0, len(texts), _ROWS):
        hashes, first = word_hashes(texts.slice(at, _ROWS), letters=True)
        sets += [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    return sets


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in _word_sets(batch.column("text"))]
        yield pa.record_batch({"grade": batch.column("grade"), "words": pa.array(sets, pa.list_(pa.int64()))})


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SeverityModel:
    """``words``: sorted hashes; ``weights``: theirs; ``offsets``: of the thresholds, the lowest first."""

    words: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to lie above each threshold."""
        margins = np.zeros(len(texts))
        if len(self.words):
            hashes, first = word_hashes(texts, letters=True)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hits = np.flatnonzero(self.words[place] == hashes)
            owner = np.searchsorted(first, hits, side="right") - 1
            pairs = distinct((owner * len(self.words) + place[hits]).astype(np.int64))
            margins = np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], len(texts))
        return _logistic(margins[:, None] + self.offsets)


def _telling_words(rows: DataFrame, clean: int, toxic: int) -> np.ndarray:
    """The words whose shares in clean and in toxic texts clearly differ, as sorted hashes."""
    held = rows.select((F.col("grade") > 0).alias("bad"), F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("in_toxic"), F.count("*").alias("held")).where("held >= 3")
    pooled = F.col("held") / (clean + toxic)
    error = F.sqrt(pooled * (1 - pooled) * (1 / max(clean, 1) + 1 / max(toxic, 1))) + 1e-9
    apart = F.abs(F.col("in_toxic") / max(toxic, 1) - (F.col("held") - F.col("in_toxic")) / max(clean, 1)) / error
    telling = held.where(apart > _SIGNIFICANT).select("word").toArrow()["word"]
    return np.sort(telling.to_numpy().astype(np.int64).view(np.uint64))


def _places(telling: np.ndarray):
    """Which of the ``telling`` words each row has, by their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.flatnonzero(np.isin(telling, np.array(words, np.int64).view(np.uint64))) for words in batch.column("words").to_pylist()]
            yield pa.record_batch({"grade": batch.column("grade"), "places": pa.array(held, pa.list_(pa.int64()))})
    return run


def _solve(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int = 200) -> np.ndarray:
    """x for which ``product(x)`` is ``wanted``, by conjugate gradients."""
    x = np.zeros(len(wanted))
    left, toward = wanted, wanted
    size = left @ left
    for _ in range(steps):
        if size < 1e-16:
            break
        applied = product(toward)
        x = x + toward * (size / (toward @ applied))
        left = left - applied * (size / (toward @ applied))
        before, size = size, left @ left
        toward = left + toward * (size / before)
    return x


def _fit(grade: np.ndarray, owner: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets for texts given by their (owner, word) pairs: Newton's method, which a ridge keeps convex."""
    above = grade[:, None] > np.arange(grade.max())

    def margins(x: np.ndarray) -> np.ndarray:
        return np.bincount(owner, x[word], len(grade))[:, None] + x[n_words:]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(word, values.sum(1)[owner], n_words), values.sum(0)])

    solution = np.zeros(n_words + above.shape[1])
    for _ in range(40):
        p = _logistic(margins(solution))
        step = _solve(lambda x: sums(p * (1 - p) * margins(x)) + _RIDGE * x, sums(above - p) - _RIDGE * solution)
        solution = solution + step
        if np.abs(step).max() < 1e-6:
            break
    return solution[:n_words], solution[n_words:]


def fit_severity(documents: DataFrame, grades: DataFrame, most_rows: int = 20_000) -> SeverityModel:
    """Learn from ``grades`` (``doc_id``, ``grade`` 0, 1, ...) and the texts of ``documents``.

    At most ``most_rows`` graded rows are used, chosen by the hashes of their ids, so that
    the model fits the driver. Each word that clearly tells gets a weight. Rows without id, grade or text are left out. If all grades are alike, every text gets that grade.
    """
    sample = settled(grades.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
                     .distinct().orderBy(F.xxhash64("doc_id"), "grade").limit(most_rows))
    rows = settled(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
                   .select("grade", "text").mapInArrow(_training_rows, "grade int, words array<bigint>"))
    low, top, clean, toxic = rows.agg(F.min("grade"), F.max("grade"), F.count_if(F.col("grade") <= 0),
                                      F.count_if(F.col("grade") > 0)).first()
    if low is None or low == top:
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([20.0] * (low or 0) or [-20.0]))

    words = _telling_words(rows, clean, toxic)
    held = rows.mapInArrow(_places(words), "grade int, places array<bigint>").toArrow()
    places = held["places"].combine_chunks()
    owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    weights, offsets = _fit(held["grade"].to_numpy(), owner, places.flatten().to_numpy(), len(words))
    return SeverityModel(words, weights, np.minimum.accumulate(offsets))


def grade(text: Column, model: SeverityModel) -> Column:
    """``severity``, the expected grade of a text, and ``toxic``, whether a grade above 0 is
    more likely than 0, as a struct. Only the texts go to Python, and only this comes back.

    A null or empty text is graded as one without any telling word.
    """
    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def grades(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = pa.record_batch({"text": batch})
            above = np.concatenate([model.above(part.column("text")) for part in parts(rows, "text")] or [np.empty((0, 1))])
            yield pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, 0] >= 0.5)], names=["severity", "toxic"])
        release_memory()

    return grades(text.cast("string"))


def graded(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` with the columns ``severity`` and ``toxic`` of ``grade``.

    ``documents`` needs ``text``; columns of the new names are replaced. Repeated
    rows get the same grade, and an empty table gives an empty result.
    """
    kept = documents.drop("severity", "toxic")
    return kept.withColumn("grade_", grade(F.col("text"), model)).select(*kept.columns, "grade_.severity", "grade_.toxic")


def without_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """``documents`` without those that ``grade`` calls toxic, all columns unchanged."""
    return documents.where(~grade(F.col("text"), model)["toxic"])
