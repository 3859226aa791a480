"""Encode many texts with a public tokenizer, each distinct piece once.

Byte-pair tokenizers split a text into pre-tokens and merge inside them only. A
blank that a visible character follows always begins a pre-token, so a text may
be cut before each such blank, and the ids of the pieces in turn are those of
the text. Words repeat, so most pieces come from a table in memory.
"""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A text with a blank before other white space, with combining marks or with the
#: start of a special string is encoded whole.
_WHOLE = r" [\s\x0B\x1C-\x1F\x{85}\p{Z}]|<\||\p{M}"


class PieceEncoder:
    """Ids of texts as ``Tokenizer.encode`` gives them without added special tokens.

    ``keep`` bounds the pieces that are remembered; beyond it the table starts anew.
    """

    def __init__(self, path: str, keep: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        #: Pieces after a blank, and those that begin a text.
        self.inner: dict[str, int] = {}
        self.outer: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.int32)
        self.bounds = np.zeros(1, np.int64)

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Ids by the tokenizer itself, some at a time: its results take much more room than the ids."""
        return [e.ids for at in range(0, len(texts), 5000)
                for e in self.tokenizer.encode_batch_fast(texts[at:at + 5000], add_special_tokens=False)]

    def _places(self, pieces: pa.Array, known: dict[str, int], before: str) -> np.ndarray:
        """Where each piece stands in the table; new ones are encoded and added."""
        coded = pieces.dictionary_encode()
        names = coded.dictionary.to_pylist()
        places = np.fromiter(map(known.get, names, repeat(-1)), np.int64, len(names))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [names[i] for i in missing]
            found = self.encode_whole([before + p for p in new] if before else new)
            places[missing] = np.arange(len(new)) + len(self.bounds) - 1
            known.update(zip(new, places[missing].tolist()))
            end = self.bounds[-1]
            self.bounds = np.append(self.bounds, end + np.cumsum([len(ids) for ids in found]))
            while self.bounds[-1] > len(self.ids):
                self.ids = np.append(self.ids, np.empty_like(self.ids))
            self.ids[end:self.bounds[-1]] = np.fromiter(chain.from_iterable(found), np.int32)
        return places[coded.indices.to_numpy()] if len(names) else places

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pieces in turn, and where each text's begin (one more at the end)."""
        if len(self.bounds) > self.keep:
            self._forget()
        split = pc.split_pattern(pc.ascii_lower(texts) if self.lower else texts, " ")
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        pieces = split.flatten()
        places = self._places(pieces, self.inner, " ")
        places[first[:-1]] = self._places(pieces.take(pa.array(first[:-1])), self.outer, "")
        return places, first

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = texts.cast(pa.string()).fill_null("")
        return texts, pc.match_substring_regex(texts, _WHOLE).to_numpy(zero_copy_only=False)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        texts, whole = self._parts(texts)
        out = np.zeros(len(texts), np.int64)
        if not whole.all():
            places, first = self._split(texts.filter(pa.array(~whole)))
            lengths = np.concatenate([[0], np.cumsum((self.bounds[1:] - self.bounds[:-1])[places])])
            out[~whole] = np.diff(lengths[first])
        if whole.any():
            out[whole] = [len(ids) for ids in self.encode_whole(texts.filter(pa.array(whole)).to_pylist())]
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts, whole = self._parts(texts)
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(texts)
        if not whole.all():
            places, first = self._split(texts.filter(pa.array(~whole)))
            starts = self.bounds[places]
            ends = np.cumsum(self.bounds[places + 1] - starts)
            sizes = np.diff(ends, prepend=0)
            ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
            cuts = np.concatenate([[0], ends])[first]
            for i, a, b in zip(np.flatnonzero(~whole), cuts[:-1], cuts[1:]):
                out[i] = ids[a:b]
        for i in np.flatnonzero(whole):
            out[i] = np.array(self.encode_whole([texts[i].as_py()])[0], np.int32)
        return out


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The encoder of this Python process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
