"""Personal data, and the words that give it away.

E-mail, IP, card and phone numbers are found by their form. Taking them out
isn't enough if other words still tell whose they were. How much a word
reveals is estimated from the whole corpus: among all documents with the word,
the share in which it stands in one sentence with the same protected value. A word
that does so several times, and in most of its documents, points to that value. Such
words are marked wherever they occur, also in documents without the value,
and ``redacted`` replaces each span by its kind.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelstar.llm import personal_data
from parcelstar.llm.storage import settled, sized
from parcelstar.llm.words import distinct, word_hashes

#: Words as ``word_hashes`` divides them without punctuation.
_WORD = re.compile("[0-9A-Za-z\u00c0-\u1fff\u2080-\u2fff\u3040-\ufeff\uff10-\uff19\uff21-\U0010ffff]+")
#: Telling words are looked for by the first bits of their hashes, the others aside.
_START_BITS = 20
_REST = np.uint64(64 - _START_BITS)
_SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n\s*\n")


def _text_key(text: str | None) -> int:
    return int.from_bytes(hashlib.blake2b((text or "").encode(), digest_size=8).digest(), "little", signed=True)


def _sentences(text: str, spans: list[tuple[int, int]]) -> dict[tuple[int, int], set[int]]:
    """The sentences around protected values, with the values in each."""
    ends = [m.start() for m in _SENTENCE_END.finditer(text)]
    found: dict[tuple[int, int], set[int]] = {}
    for start, end in spans:
        before, after = bisect_right(ends, start), bisect_left(ends, end)
        around = ends[before - 1] if before else 0, ends[after] if after < len(ends) else len(text)
        found.setdefault(around, set()).add(_text_key(text[start:end]))
    return found


def _companions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of a document that share their sentences, and the distinct words there."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = []
            for text in batch.column("text").slice(at, 1000).to_pylist():
                spans = [s for found in personal_data.find(text or "").values() for s in found]
                if not spans:
                    continue
                sentences = _sentences(text, spans)
                hashes, first = word_hashes(pa.array([text[a:b] for a, b in sentences], pa.string()), plain=True)
                places: dict[int, list[int]] = {}
                for i, values in enumerate(sentences.values()):
                    for value in values:
                        places.setdefault(value, []).append(i)
                together: dict[tuple[int, ...], list[int]] = {}
                for value, where in places.items():
                    together.setdefault(tuple(where), []).append(value)
                for where, values in together.items():
                    words = distinct(np.concatenate([hashes[first[i]:first[i + 1]] for i in where]))
                    rows.append({"values": values, "words": words.view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=_COMPANIONS)


_COMPANIONS = pa.schema([("values", pa.list_(pa.int64())), ("words", pa.list_(pa.int64()))])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each word occurs."""
    for batch in batches:
        for at in range(0, len(batch), 5000):
            hashes, first = word_hashes(batch.column("text").slice(at, 5000), plain=True)
            once = [distinct(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
            words, counts = np.unique(np.concatenate(once), return_counts=True)
            yield pa.record_batch({"word": pa.array(words.view(np.int64)), "held": pa.array(counts.astype(np.int64))})


def _starting(starts: np.ndarray) -> np.ndarray:
    """A quick test for words that aren't telling: which starts of hashes occur."""
    maybe = np.zeros(1 << _START_BITS, bool)
    maybe[starts] = True
    return maybe


def _likely_words(starts: np.ndarray):
    """The distinct words of each text whose hashes start like that of a telling word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = _starting(starts)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                hashes, first = word_hashes(part.column("text"), plain=True)
                likely = [distinct(h[maybe[h >> _REST]]) for h in np.split(hashes, first[1:-1])]
                owners = pa.array(np.repeat(np.arange(len(part)), [len(w) for w in likely]))
                yield pa.record_batch({"text_key": part.column("text_key").take(owners), "word": pa.array(np.concatenate(likely).view(np.int64))})
    return run


def _mark(telling: np.ndarray | None):
    """Spans by form and those of telling words (hashes), for each row. Without ``telling``,
    each row brings the telling words of its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = None if telling is None else _starting(telling >> _REST)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                hashes, first = word_hashes(part.column("text"), plain=True)
                if telling is None:
                    own = [np.array(words or [], np.int64).view(np.uint64) for words in part.column("telling").to_pylist()]
                    hits = np.flatnonzero(np.concatenate([np.isin(h, words) for h, words in zip(np.split(hashes, first[1:-1]), own)]))
                else:
                    hits = np.flatnonzero(maybe[hashes >> _REST])
                    hits = hits[np.isin(hashes[hits], telling)]
                cuts = np.searchsorted(hits, first)
                rows = []
                for i, (doc_id, text) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())):
                    found = personal_data.find(text or "")
                    base = [f"{kind}:{a}:{b}" for kind in personal_data.KINDS for a, b in found[kind]]
                    terms = []
                    if cuts[i] < cuts[i + 1]:
                        words = [m.span() for m in _WORD.finditer(text)]
                        inside = bytearray(len(text))
                        for a, b in (s for spans in found.values() for s in spans):
                            inside[a:b] = b"\1" * (b - a)
                        terms = [f"term:{a}:{b}" for a, b in (words[k] for k in hits[cuts[i]:cuts[i + 1]] - first[i])
                                 if not any(inside[a:b])]
                    rows.append({"doc_id": doc_id, **{f"n_{kind}": len(found[kind]) for kind in personal_data.KINDS},
                                 "base": ",".join(base), "spans": ",".join(base + terms)})
                yield pa.RecordBatch.from_pylist(rows, schema=_MARKED)
    return run


_MARKED = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in personal_data.KINDS),
                     ("base", pa.string()), ("spans", pa.string())])


def personal_spans(documents: DataFrame, share: float = 0.5, support: int = 2, held_words: int = 1_000_000) -> DataFrame:
    """One row per input row: ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``;
    ``base``, the spans found by form; and ``spans``, those and every occurrence of
    telling words outside them (kind ``term``). Spans read ``kind:start:end`` in code points, end
    exclusive, joined by commas in the order of kinds, then of places.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A word is
    telling if it stands in a sentence with the same value in at least ``support`` documents
    and in at least ``share`` of all that hold it. A null or empty text has no spans.
    Repeated rows each get their result and count as so many documents. An
    empty table gives an empty result. Up to ``held_words`` telling words are held by each
    task, at 8 bytes each; more of them are joined with the words of the texts instead, with the same result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    companions = settled(rows.select("text").mapInArrow(_companions, "values array<long>, words array<long>"))
    values = companions.select(F.explode("values").alias("value"), "words")
    repeated = settled(values.groupBy("value").count().where(F.col("count") >= support).select("value"))
    candidates = settled(values.join(sized(repeated), "value", "left_semi").select("value", F.explode("words").alias("word"))
                         .groupBy("word", "value").agg(F.count("*").alias("together")).where(F.col("together") >= support)
                         .groupBy("word").agg(F.max("together").alias("together")))
    held = (rows.mapInArrow(_document_counts, "word long, held long").join(sized(candidates.select("word")), "word", "left_semi")
            .groupBy("word").agg(F.sum("held").alias("held")))
    telling = settled(candidates.join(held, "word").where(F.col("together") >= share * F.col("held")).select("word"))
    marked = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"
    if telling.count() <= held_words:
        words = telling.toArrow().column("word").to_numpy().astype(np.int64).view(np.uint64)
        return rows.mapInArrow(_mark(np.sort(words)), marked)
    starts = telling.select(F.shiftrightunsigned("word", int(_REST)).alias("start")).distinct().toArrow().column("start").to_numpy()
    keyed = rows.withColumn("text_key", F.sha2("text", 256))
    own = (keyed.mapInArrow(_likely_words(starts), "text_key string, word long").join(telling, "word", "left_semi")
           .groupBy("text_key").agg(F.collect_set("word").alias("telling")))
    return keyed.join(own, "text_key", "left").select("doc_id", "text", "telling").mapInArrow(_mark(None), marked)


@F.pandas_udf(StringType())
def redacted(text, spans):
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first stands."""
    def one(text: str | None, spans: str | None) -> str | None:
        if not text or not spans:
            return text
        parts, at = [], 0
        for start, end, kind in sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(","))):
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
                at = end
        return "".join([*parts, text[at:]])
    return text.combine(spans, one)
