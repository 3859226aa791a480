"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. The hash of a word is a polynomial
over its bytes, so all words of an Arrow batch are hashed by a few array
operations instead of a Python loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 17  # bytes hashed at once: small enough for the processor's cache


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_BYTE = _byte_values()
_POWER = _powers(_BASE, 2 * _SLICE)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 2 * _SLICE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: As ``_BYTE``, but everything except ASCII letters and bytes of longer characters divides words.
_LETTER = np.where(np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)]), _BYTE, np.uint64(0))


#: As ``_BYTE``, but ASCII punctuation divides words too.
_PLAIN = np.where(np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]), _BYTE, np.uint64(0))


def _without_marks(data: np.ndarray) -> np.ndarray:
    """A copy of UTF-8 bytes in which punctuation beyond ASCII is blank: U+0080-00BF,
    U+2000-207F, U+3000-303F and the full-width marks."""
    data = data.copy()
    for lead, low, high in ((0xC2, 0x80, 0xBF), (0xE2, 0x80, 0x81), (0xE3, 0x80, 0x80)):
        at = np.flatnonzero(data == lead)
        at = at[(data[at + 1] >= low) & (data[at + 1] <= high)]
        for step in range(2 if lead == 0xC2 else 3):
            data[at + step] = 0x20
    at = np.flatnonzero(data == 0xEF)
    at = at[data[at + 1] == 0xBC]
    at = at[(data[at + 2] < 0x90) | (data[at + 2] > 0x99) & (data[at + 2] < 0xA1)]
    data[at] = data[at + 1] = data[at + 2] = 0x20
    return data


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, letters: bool = False, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word
    (one more at the end). Null counts as an empty text. With ``letters``, digits
    and ASCII punctuation divide words too; with ``plain``, all punctuation does."""
    values = _LETTER if letters else _PLAIN if plain else _BYTE
    data, offsets = text_bytes(texts)
    if plain:
        data = _without_marks(data)
    inside = (values != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), _SLICE)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = starts[a], starts[b] if b < len(starts) else len(data)
        power, inverse = _POWER, _INVERSE
        if high - low > len(power):  # a word longer than a slice
            power, inverse = _powers(_BASE, high - low), _powers(int(_INVERSE[1]), high - low)
        at = starts[a:b] - low
        hashes[a:b] = np.add.reduceat(values[data[low:high]] * power[:high - low], at) * inverse[at]
    return mix(hashes), np.searchsorted(starts, offsets)


def chains(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` successive words (the last ones are cut short)."""
    out = hashes.copy()
    for step in range(1, width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out[:-step] += hashes[step:]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order (for short arrays faster than NumPy's own)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes. A text with
    fewer words has its whole sequence as its one shingle; one without words has none."""
    hashes, first = word_hashes(texts)
    if not len(hashes):
        return [hashes] * len(texts)
    runs = chains(hashes, width)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(distinct(runs[a:b - width + 1]))
        else:
            sets.append(chains(hashes[a:b], b - a)[:1] + np.uint64(b - a))
    return sets
