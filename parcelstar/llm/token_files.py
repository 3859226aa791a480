"""Token ids of a corpus in entropy-coded files.

Ids are written with a static asymmetric numeral system (range variant). A row
of the table is a segment: some thousands of whole documents in the order of
their ids, with one frequency table made from all tokens of the segment and
shared by its blocks. A block is coded on its own by many interleaved coders,
one array operation moving all of them a step, and carries a checksum. The
blocks' lengths are checkpoints: a reader finds the block of any token without
decoding those before it, and segments and blocks decode in parallel.

The rows lie in Parquet files, so Spark writes them once per task whatever
happens to executors, and any storage that Spark reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelstar.llm.batches import release_memory
from parcelstar.llm.pieces import encoder

_BITS = 20  # frequencies of a segment sum to 2 ** _BITS
_LOW = np.uint64(1 << 31)  # a coder's state stays at or above this
_BLOCK = 1 << 19  # tokens in a block
_DOCUMENTS = 6000  # documents in a segment, at most
_WORD = np.uint64(32)

SEGMENT = ("part int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, frequencies binary, "
           "blocks array<struct<n_tokens:int,lanes:int,crc32:bigint,payload:binary>>")
_BLOCKS = pa.list_(pa.struct({"n_tokens": pa.int32(), "lanes": pa.int32(), "crc32": pa.int64(), "payload": pa.binary()}))


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and how much of the coding range each gets: at least 1, by its count."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    share = np.maximum(1, counts * (1 << _BITS) // max(1, counts.sum()))
    order = np.argsort(-share, kind="stable")
    excess = int(share.sum()) - (1 << _BITS)
    if excess < 0:
        share[order[0]] -= excess
    for i in order:  # what the many rare ids take too much, the frequent ones give
        if excess <= 0:
            break
        given = min(excess, int(share[i]) // 2)
        share[i] -= given
        excess -= given
    return symbols.astype(np.uint32), share.astype(np.uint32)


def encode_block(places: np.ndarray, share: np.ndarray, start: np.ndarray) -> tuple[int, bytes]:
    """Code the places of ids in the frequency table: (number of coders, payload)."""
    lanes = 1 << int(np.clip(np.log2(max(1, len(places)) / 256), 0, 10))
    state = np.full(lanes, _LOW, np.uint64)
    words = []
    for at in range((len(places) - 1) // lanes * lanes, -1, -lanes):
        now = places[at:at + lanes]
        x, f = state[:len(now)], share[now]
        full = x >= f << np.uint64(63 - _BITS)
        if full.any():
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[:len(now)] = (quotient << np.uint64(_BITS)) + (x - quotient * f) + start[now]
    return lanes, state.tobytes() + (np.concatenate(words[::-1]).tobytes() if words else b"")


def decode_block(payload: bytes, n: int, lanes: int, share: np.ndarray, start: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The places that ``encode_block`` coded. ``slots``: place by position in the coding range."""
    state = np.frombuffer(payload, np.uint64, lanes).copy()
    words = np.frombuffer(payload, np.uint32, offset=8 * lanes)
    out, read = np.empty(n, slots.dtype), 0
    mask = np.uint64((1 << _BITS) - 1)
    for at in range(0, n, lanes):
        x = state[:n - at]
        low = x & mask
        now = slots[low]
        out[at:at + lanes] = now
        x = share[now] * (x >> np.uint64(_BITS)) + low - start[now]
        empty = np.flatnonzero(x < _LOW)
        x[empty] = (x[empty] << _WORD) | words[read:read + len(empty)]
        read += len(empty)
        state[:len(x)] = x
    return out


def _tables(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return share.astype(np.uint64), np.concatenate([[0], np.cumsum(share[:-1], dtype=np.uint64)]).astype(np.uint64)


def pack(ids: np.ndarray) -> tuple[bytes, list[dict]]:
    """A segment's frequency table and blocks."""
    if not len(ids):
        return b"", []
    symbols, share = frequencies(ids)
    place = np.zeros(int(symbols[-1]) + 1, np.uint32)
    place[symbols] = np.arange(len(symbols))
    wide, start = _tables(share)
    blocks = []
    for at in range(0, len(ids), _BLOCK):
        part = ids[at:at + _BLOCK]
        lanes, payload = encode_block(place[part], wide, start)
        blocks.append({"n_tokens": len(part), "lanes": lanes, "crc32": zlib.crc32(part.astype("<u4")), "payload": payload})
    return zlib.compress(np.concatenate([np.diff(symbols, prepend=np.uint32(0)), share]).astype("<u4").tobytes(), 1), blocks


def unpack(table: bytes, blocks: list[dict]) -> np.ndarray:
    """A segment's ids; a block that doesn't match its checksum raises an error."""
    if not blocks:
        return np.empty(0, np.uint32)
    steps, share = np.frombuffer(zlib.decompress(table), "<u4").reshape(2, -1)
    symbols = np.cumsum(steps, dtype=np.uint32)
    slots = np.repeat(np.arange(len(share), dtype=np.uint32), share)
    parts = []
    for b in blocks:
        ids = symbols[decode_block(b["payload"], b["n_tokens"], b["lanes"], *_tables(share), slots)]
        if zlib.crc32(ids.astype("<u4")) != b["crc32"]:
            raise ValueError("A block of token ids does not match its checksum")
        parts.append(ids)
    return np.concatenate(parts)


def _encode(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), _DOCUMENTS):
                rows = batch.slice(at, _DOCUMENTS)
                end = np.array([end_id], np.int32)
                documents = encoder(tokenizer_path).encode(rows.column("text"))
                lengths = [len(ids) + 1 for ids in documents]
                ids = np.concatenate([x for ids in documents for x in (ids, end)])
                table, blocks = pack(ids)
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())), "n_tokens": pa.array([len(ids)], pa.int64()),
                    "frequencies": pa.array([table], pa.binary()), "blocks": pa.array([blocks], _BLOCKS)})
                segment += 1
        release_memory()
    return run


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Encode all texts and write their ids, ``end_id`` after each, to a new folder ``path``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The
    order is that of ``doc_id``, null first; rows that share an id stand in the
    order of their texts. A null text is written as an empty one. An empty table
    gives a folder without segments.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode(tokenizer_path, end_id), SEGMENT).write.parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i].as_py() for name in ("lengths", "frequencies", "blocks", "first")}
            ids = unpack(row["frequencies"], row["blocks"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.record_batch({
                "doc_id": batch.column("doc_ids")[i].values, "start": pa.array(starts + row["first"]),
                "n_tokens": pa.array(row["lengths"], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files say of each document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the checksum of its decoded ids as
    little-endian 32-bit integers."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = (Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1),
              Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before[0]), F.lit(0)).alias("part_first"))
    firsts = (segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(before[1]), F.lit(0)).alias("inside"))
              .join(parts, "part").select("part", "segment", (F.col("part_first") + F.col("inside")).alias("first")))
    return (segments.join(F.broadcast(firsts), ["part", "segment"]).select("lengths", "frequencies", "blocks", "doc_ids", "first")
            .mapInArrow(_decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))
