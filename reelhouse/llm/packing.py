"""Packing documents into fixed training windows with little padding.

Every task packs the documents of its own input split, so nothing is shuffled.
Documents longer than a window are first cut into full windows; what is left
of each document is placed by best fit, longest first, into the open window
with the least room that still holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokenizer import vocabulary_path, word_ids

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Tokens that a task holds before it places them: 16 MB of ids.
BLOCK_TOKENS = 1 << 22
OUTPUT = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows indexed by the room left in them: a segment tree whose leaf r
    counts the open windows with r tokens of room, and whose inner nodes hold
    the sums of their children."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.by_room[room].append(window)
            self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least
        ``length``, or None when no open window has that much."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):  # up, until something lies to the right
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) for each piece; lengths are 1 to ``window``."""
    windows, opened = OpenWindows(window), 0
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = windows.take_tightest(lengths[piece])
        if found is None:
            found, opened = (opened, window), opened + 1
        number, room = found
        places[piece] = (number, window - room)
        windows.put(number, room - lengths[piece])
    return places


def _packed(batches: Iterable[pa.RecordBatch], path: str, window: int, first: int) -> Iterator[pa.RecordBatch]:
    """Pieces with their place. ``first`` is the task's first sequence number."""
    ids, end = word_ids(path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
    names = [field.split()[0] for field in OUTPUT.split(", ")]
    types = [pa.binary() if name == "tokens" else pa.int64() for name in names]
    full: list[tuple] = []
    rests: list[tuple] = []
    held = 0

    def placed() -> Iterator[pa.RecordBatch]:
        nonlocal first, held
        places = best_fit_decreasing([len(rest[2]) // 4 for rest in rests], window)
        rows = full + [(*rest, first + number, offset) for rest, (number, offset) in zip(rests, places, strict=True)]
        first += 1 + max((number for number, _ in places), default=-1)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=names)
        full.clear()
        rests.clear()
        held = 0

    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            tokens = ids.encode(text or "") + end
            count = len(tokens) // 4
            for start in range(0, count, window):
                piece = (doc_id, start, tokens[4 * start:4 * (start + window)], count)
                if count - start >= window:
                    full.append((*piece, first, 0))
                    first += 1
                else:
                    rests.append(piece)
            held += count
            if held >= BLOCK_TOKENS:
                yield from placed()
    yield from placed()


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: doc_id; start, the document's tokens
    before the piece; tokens, its ids as little-endian unsigned 32-bit
    integers; doc_tokens, the document's tokens with the closing id; and its
    place, sequence_id and offset.

    Every token lies in exactly one piece, and the pieces of a sequence follow
    one another from offset 0 without gaps. A null or empty text is the closing
    id alone. Repeated rows and null ids are packed like any other row. An
    empty table gives no rows. Columns other than doc_id and text are ignored.
    """
    path = vocabulary_path(vocabulary)

    def pack(batches):
        return _packed(batches, path, window, TaskContext.get().partitionId() << 33)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, OUTPUT)


def packed_document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Place and checksum of every piece of all documents."""
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
