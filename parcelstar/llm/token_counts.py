"""Count tokens of texts of any length.

A huge text is encoded in chunks. A tokenizer that starts in the middle of a
text may at first see other tokens than one that comes from its beginning, so
neighbouring chunks overlap and both are encoded there with offsets. Where both
end a token right before white space, after which every pre-token begins anew,
the text can be cut for good: the ids on either side don't depend on the other.
If an overlap has no such place, it is widened until it has one or spans the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.pieces import PieceEncoder, encoder

_CHUNK = 50_000  # characters
_OVERLAP = 200  # characters on either side of a planned cut


def _ends(pieces: PieceEncoder, text: str, start: int, end: int) -> set[int]:
    """Where tokens of ``text[start:end]``, encoded by itself, end."""
    return {start + b for _, b in pieces.tokenizer.encode(text[start:end], add_special_tokens=False).offsets}


def stable_cut(pieces: PieceEncoder, text: str, planned: int, overlap: int = _OVERLAP) -> int | None:
    """A place near ``planned`` where the text may be cut, or None if it has none."""
    while True:
        low, high = max(0, planned - overlap), min(len(text), planned + overlap)
        left = _ends(pieces, text, max(0, low - overlap), high)
        right = _ends(pieces, text, low, min(len(text), high + overlap))
        common = [i for i in left & right if low < i < high and text[i].isspace() and not text[i - 1].isspace()]
        if common:
            return min(common, key=lambda i: (abs(i - planned), i))
        if low == 0 and high == len(text):
            return None
        overlap *= 4


def chunks(pieces: PieceEncoder, text: str, size: int = _CHUNK, overlap: int = _OVERLAP) -> Iterator[str]:
    """The text in parts whose tokens in turn are those of the whole."""
    start = 0
    while len(text) - start > size + size // 2:
        cut = stable_cut(pieces, text, start + size, overlap)
        if cut is None or cut <= start:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _count(tokenizer_path: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 4000):
                rows = batch.slice(at, 4000)
                texts = rows.column("text").cast(pa.string()).fill_null("")
                sizes = pc.binary_length(texts).to_numpy()
                counts = np.zeros(len(texts), np.int64)
                short = sizes <= _CHUNK
                counts[short] = pieces.counts(texts.filter(pa.array(short)))
                for i in np.flatnonzero(~short):
                    counts[i] = sum(int(pieces.counts(pa.array([c]))[0]) for c in chunks(pieces, texts[i].as_py()))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": pa.array(sizes.astype(np.int64)),
                                       "n_tokens": pa.array(counts), "over_limit": pa.array(counts > limit)})
    return run


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` (in UTF-8), ``n_tokens`` (without
    added special tokens) and ``over_limit`` (more than ``limit`` tokens).

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as an empty one. Repeated rows each get their result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_count(tokenizer_path, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
