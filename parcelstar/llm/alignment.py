"""Align the tokens of two tokenizers on the same text.

Two sparse matrices say which bytes of a text each token covers, one for either
tokenizer. Their product A·Bᵀ links the tokens that overlap. Where a link shares
neither of its tokens with the one before, both tokenizers end a token at the same
byte, and a group of tokens ends. Two more matrices say which tokens lie in
which group, and their product links all tokens that share a group. Matrices
are in compressed sparse rows, and a product is built row by row: each entry of a
row on the left adds the row that it names on the right.

Both tokenizers begin a token before a blank between two visible characters, so a
text's matrices fall into blocks there, one for each word. Words
repeat, and each distinct block is encoded and multiplied once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import parts, release_memory
from parcelstar.llm.storage import settled, sized, table_path

#: A blank at either end or beside other white space; such texts are split with more care.
_SPACED = r"\A | \z| [\s\x0B\x1C-\x1F\x{85}\p{Z}]"
_CUT = re.compile(r"(?<=\S) (?=\S)")
_PRODUCTS = 4_000_000  # entries of a product that are expanded at once


@dataclass
class Rows:
    """A matrix of ones in compressed sparse rows: row i has its columns at ``columns[first[i]:first[i + 1]]``."""

    first: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of(cls, row: np.ndarray, columns: np.ndarray, height: int, width: int) -> Rows:
        """From the (row, column) of each entry."""
        order = np.argsort(row, kind="stable")
        return cls(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=height))]), columns[order], width)

    def transposed(self) -> Rows:
        height = len(self.first) - 1
        return Rows.of(self.columns, np.repeat(np.arange(height), np.diff(self.first)), self.width, height)


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of left·right in order, some rows at a time."""
    sizes = np.diff(right.first)[left.columns]
    done = np.concatenate([[0], np.cumsum(sizes)])[left.first]
    start = 0
    while start < len(done) - 1:
        end = max(start + 1, int(np.searchsorted(done, done[start] + _PRODUCTS, side="right")) - 1)
        inside = slice(left.first[start], left.first[end])
        n, named = sizes[inside], left.columns[inside]
        row = np.repeat(np.repeat(np.arange(start, end), np.diff(left.first[start:end + 1])), n)
        place = np.arange(n.sum()) + np.repeat(right.first[named] - np.cumsum(n) + n, n)
        keys, values = np.unique(row * right.width + right.columns[place], return_counts=True)
        yield keys // right.width, keys % right.width, values
        start = end


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the bytes at which the tokens of either side end."""
    n = int(ends_a[-1]) if len(ends_a) else 0
    a, b = (Rows(np.concatenate([[0], ends]), np.arange(n), n) for ends in (ends_a, ends_b))
    of_a, of_b, last = np.zeros(len(ends_a), np.int64), np.zeros(len(ends_b), np.int64), (-1, -1, -1)
    for row, column, _ in product(a, b.transposed()):
        apart = (np.diff(row, prepend=last[0]) > 0) & (np.diff(column, prepend=last[1]) > 0)
        group = last[2] + np.cumsum(apart)
        of_a[row], of_b[column] = group, group
        last = row[-1], column[-1], group[-1]
    return of_a, of_b


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself where visible, else the next from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Blocks:
    """Words of texts as both tokenizers see them, each distinct one aligned once.

    ``keep`` bounds the words that are remembered; beyond it the table starts anew.
    """

    def __init__(self, byte_level: str, pieces: str, keep: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=pieces)
        letters = _byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.lengths_a, self.lengths_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        self.digits = [*map(str, range(max(len(self.bytes_a), len(self.bytes_b))))]
        self.keep = keep
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.names: list[bytes] = []  # the groups of each word, written out
        self.sizes = np.empty((0, 4), np.int64)  # its tokens on either side, groups and links
        self.first = np.zeros(1, np.int64)  # where its links begin in the next two
        self.pairs = np.empty(0, np.int64)
        self.times = np.empty(0, np.int64)

    def _add(self, words: list[str]) -> None:
        """Encode and align new words, each with a blank before it."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        self._drop_changed(words, a, b)
        n_a, n_b = np.array([*map(len, a)], np.int64), np.array([*map(len, b)], np.int64)
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        ends = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        group_a, group_b = groups(*ends)
        word_a = np.repeat(np.arange(len(words)), n_a)
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
        word_of = np.zeros(n_groups, np.int64)
        word_of[group_a] = word_a

        # Links of all tokens that share a group, counted by word and ids.
        in_a = Rows(np.arange(len(ids_a) + 1), group_a, n_groups)
        in_b = Rows(np.arange(len(ids_b) + 1), group_b, n_groups)
        pairs_each = len(self.bytes_a) * len(self.bytes_b)
        found = [np.unique(word_a[row] * pairs_each + ids_a[row] * len(self.bytes_b) + ids_b[column], return_counts=True)
                 for row, column, _ in product(in_a, in_b.transposed())]
        owner, pairs = np.divmod(np.concatenate([np.empty(0, np.int64), *(keys for keys, _ in found)]), pairs_each)
        times = np.concatenate([np.empty(0, np.int64), *(often for _, often in found)])

        pairs = pairs // len(self.bytes_b) << 32 | pairs % len(self.bytes_b)
        links = np.bincount(owner, times, len(words)).astype(np.int64)
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, np.bincount(word_of, minlength=len(words)), links], 1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.bincount(owner, minlength=len(words)))])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.names += self._written(n_a > 0, word_a, ids_a, ids_b, group_a, group_b)

    def _drop_changed(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> None:
        """Take the tokens from words that don't come back from them."""
        spelt = [b"".join(map(spelling.__getitem__, chain.from_iterable(ids)))
                 for spelling, ids in ((self.bytes_a, a), (self.bytes_b, b))]
        if spelt[0] == spelt[1] == (" " + " ".join(words)).encode():
            return
        for i, word in enumerate(words):
            whole = b" " + word.encode()
            if any(b"".join(map(spelling.__getitem__, ids[i])) != whole for spelling, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                a[i] = b[i] = []

    def _written(self, kept: np.ndarray, word_a: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray,
                 group_a: np.ndarray, group_b: np.ndarray) -> list[bytes]:
        """The groups of each word as ``a1,a2|b1;a3|b2``."""
        # Before a token: 0 if its group goes on, 1 at a new group, 2 at a new word, 3 where the other side begins.
        before_a = (np.diff(group_a, prepend=-1) > 0).astype(np.int64) + (np.diff(word_a, prepend=-1) > 0)
        before_b = 3 * (np.diff(group_b, prepend=-1) > 0)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marks = map((",", ";", "\n", "|").__getitem__, np.concatenate([before_a, before_b])[order].tolist())
        ids = map(self.digits.__getitem__, np.concatenate([ids_a, ids_b])[order].tolist())
        written = iter("".join(chain.from_iterable(zip(marks, ids))).encode().split(b"\n")[1:])
        return [next(written) if k else b"" for k in kept.tolist()]

    def _split(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The words of all texts in turn, and where each text's begin (one more at the end)."""
        spaced = pc.match_substring_regex(texts, _SPACED).to_numpy(zero_copy_only=False)
        if not spaced.any():
            split = pc.split_pattern(texts, " ")
            return split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
        words = [_CUT.split(t) if s else t.split(" ") for t, s in zip(texts.to_pylist(), spaced)]
        return pa.array(chain.from_iterable(words), pa.string()), np.concatenate([[0], np.cumsum([*map(len, words)])])

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
        """For each text: tokens on either side, groups and links; the SHA-256 of its written
        groups; the distinct pairs of linked ids (``a << 32 | b``); and how often each is linked."""
        if len(self.names) > self.keep:
            self.forget()
        words, first = self._split(texts)
        coded = words.dictionary_encode()
        names = coded.dictionary.to_pylist()
        places = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.names) + np.arange(len(new))
            self._add([names[i] for i in new])
            self.known.update((names[i], int(places[i])) for i in new)
        places = places[coded.indices.to_numpy()]

        n = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[places], 0)])
        sizes = n[first[1:]] - n[first[:-1]]
        lost = np.concatenate([[0], np.cumsum(self.sizes[places, 0] == 0)])
        sound = (lost[first[1:]] == lost[first[:-1]]) & (pc.binary_length(texts).to_numpy() > 0)
        sizes[~sound] = 0
        digests, pairs, times = [], [], []
        for a, b, good in zip(first[:-1], first[1:], sound):
            here = places[a:b] if good else places[:0]
            digests.append(hashlib.sha256(b";".join(map(self.names.__getitem__, here.tolist()))).hexdigest() if good else "")
            once, often = np.unique(here, return_counts=True)
            length = self.first[once + 1] - self.first[once]
            at = np.arange(length.sum()) + np.repeat(self.first[once] - np.cumsum(length) + length, length)
            found, where = np.unique(self.pairs[at], return_inverse=True)
            pairs.append(found)
            times.append(np.bincount(where, self.times[at] * np.repeat(often, length), len(found)).astype(np.int64))
        return sizes, digests, pairs, times


#: Those of this Python process, by the files of their tokenizers.
_blocks: dict[tuple[str, str], Blocks] = {}


def _align(byte_level: str, pieces: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (byte_level, pieces) not in _blocks:
            _blocks[byte_level, pieces] = Blocks(byte_level, pieces)
        blocks = _blocks[byte_level, pieces]
        for batch in batches:
            for rows in parts(batch, "text"):
                sizes, digests, pairs, times = blocks.align(rows.column("text").cast(pa.string()).fill_null(""))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *map(pa.array, sizes.T), pa.array(digests, pa.string()),
                     pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
        release_memory()
    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch hold each pair."""
    for batch in batches:
        pairs, documents = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
        yield pa.record_batch({"pair": pa.array(pairs), "documents": pa.array(documents.astype(np.int64))})


def aligned_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers match in each text, and in the corpus.

    ``byte_level`` is a file of the tokenizers library (A), ``pieces`` one of
    sentencepiece (B). ``documents`` needs ``doc_id`` and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b``, its tokens;
    ``n_groups``, the shortest parts at whose ends both tokenizers end a token;
    ``n_links``, the pairs of an A and a B token in one group; ``n_best``, the links
    whose pair of ids is found in most documents among all pairs of that A id, ties
    included; ``count_sum``, over all links the number of documents with their pair;
    and ``groups_sha256``, of the groups written as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that either tokenizer can't give back
    unchanged, has no tokens: zeros and an empty string. Repeated rows each get
    their result and count as so many documents. An empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = table_path(documents, "aligned-tokens")
    (texts.mapInArrow(_align(byte_level, pieces), "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                      "groups_sha256 string, pairs array<long>, times array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = documents.sparkSession.read.parquet(path)

    held = settled(rows.select("pairs").mapInArrow(_holders, "pair long, documents long")
                   .groupBy("pair").agg(F.sum("documents").alias("documents")))
    a = F.shiftright("pair", 32)
    most = held.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))  # no more rows than A has tokens
    ranked = settled(held.join(F.broadcast(most), a == F.col("a"))
                     .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(sized(ranked), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
