"""Pack tokenized documents into fixed windows by best-fit decreasing.

A document longer than a window is first cut into full windows; what is left is
placed, longest first, into the open window with the least sufficient room.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import map_arrow, read_table
from .tokenizing import word_ids

WINDOW = 4096
END_ID = 2
_POOL_WINDOWS = 1024
_BATCH_BYTES = 8 << 20


class RoomTree:
    """Open windows by remaining room, with a segment tree over the room sizes.

    A leaf holds the windows with that much room; a node tells whether any leaf
    below it holds one, which finds the least sufficient room in O(log room).
    """

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.some = bytearray(2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, room: int, window: int) -> None:
        self.open[room].append(window)
        at = self.leaves + room
        while at and not self.some[at]:
            self.some[at] = 1
            at >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window that fits."""
        at = self.leaves + least
        while not self.some[at]:
            while at & 1:  # climb from right children, then step to the right sibling
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.some[2 * at] else 2 * at + 1
        room = at - self.leaves
        window = self.open[room].pop()
        if not self.open[room]:
            self.some[at] = 0
            while at > 1 and not self.some[at ^ 1]:
                at >>= 1
                self.some[at] = 0
        return room, window


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Positions of the given lengths (1 to ``window``) in each filled window."""
    tree, filled = RoomTree(window), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = tree.take(lengths[i]) or (window, len(filled))
        if at == len(filled):
            filled.append([])
        filled[at].append(i)
        if room > lengths[i]:
            tree.put(room - lengths[i], at)
    return filled


_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]


def _rows(columns: list[list], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [id_type, *[pa.int64()] * 5, pa.binary()])], names=_NAMES)


def _packing(window: int, end_id: int, path: str | None):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(path)
        sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []  # (doc_id, start, doc_tokens, ids) of pieces below a full window
        pooled = size = 0
        id_type, out = None, [[] for _ in _NAMES]

        def place(piece: tuple, at: int) -> int:
            doc_id, start, total, ids = piece
            for column, value in zip(out, (doc_id, start, len(ids) // 4, total, sequence, at, ids)):
                column.append(value)
            return at + len(ids) // 4

        def pack(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, pool, pooled, out, size
            kept = []
            for members in best_fit([len(p[3]) // 4 for p in pool], window):
                if not last and sum(len(pool[i][3]) for i in members) < 4 * window * 0.98:
                    kept += [pool[i] for i in members]  # gets another chance with later documents
                    continue
                at = 0
                for i in members:
                    at = place(pool[i], at)
                size += 4 * at
                sequence += 1
                if size > _BATCH_BYTES:
                    yield _rows(out, id_type)
                    out, size = [[] for _ in _NAMES], 0
            pool, pooled = kept, sum(len(p[3]) for p in kept) // 4

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end
                total, full = len(ids) // 4, len(ids) // (4 * window) * window
                for start in range(0, full, window):
                    place((doc_id, start, total, ids[4 * start:4 * (start + window)]), 0)
                    sequence += 1
                    size += 4 * window
                if full < total:
                    pool.append((doc_id, full, total, ids[4 * full:]))
                    pooled += total - full
                if size > _BATCH_BYTES:
                    yield _rows(out, id_type)
                    out, size = [[] for _ in _NAMES], 0
                if pooled >= _POOL_WINDOWS * window:
                    yield from pack(pooled >= 2 * _POOL_WINDOWS * window)
        if id_type is not None:
            yield from pack(True)
            yield _rows(out, id_type)
    return run


def pack_documents(documents: DataFrame, window: int = WINDOW, end_id: int = END_ID,
                   tokenizer: str | None = None) -> DataFrame:
    """Token sequences of at most ``window`` ids, one row per piece of a document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are left out. A
    document's ids are those of its whole text and then ``end_id``; a null or
    empty text is the end id alone. Columns: ``doc_id``, ``start`` (its ids before
    this piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in
    the sequence) and ``token_ids`` (little-endian 32-bit integers).

    Each task packs what it reads, in pools of about 1024 windows, so no text is
    shuffled and memory stays bounded; windows that a pool leaves less than 98 %
    full are opened again for the next one. A repeated doc_id is packed as often
    as it occurs.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_arrow(documents.select("doc_id", "text"), _packing(window, end_id, tokenizer),
                     f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                     "offset long, token_ids binary")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences.

    The ids themselves are given as a checksum.
    """
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
