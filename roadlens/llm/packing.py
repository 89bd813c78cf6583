"""Packing documents into training windows by the sum-of-squares rule.

Every task packs the documents of its input partition. A level array holds how many
open windows are filled to each level; a document goes to the level (or a new window)
that keeps the sum of the squared counts smallest, so no level collects windows that
nothing fits. Windows that are still open at the end, or when there are too many, are
poured together with documents cut where a window is full. Each task therefore leaves
one padded window at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import text_encoder

#: Windows that a task keeps open at a time; it bounds the ids in memory.
OPEN_WINDOWS = 4096
_ID_BYTES = 4


class Piece(NamedTuple):
    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: at * _ID_BYTES]), self._replace(start=self.start + at, ids=self.ids[at * _ID_BYTES :])


class WindowPacker:
    """Packs pieces one after another; ``add`` and ``finish`` yield the closed windows."""

    def __init__(self, window: int, open_windows: int = OPEN_WINDOWS):
        self.window, self.most = window, open_windows
        self.levels = np.zeros(window + 1, np.int64)  # open windows by tokens filled
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """The level to fill up from (0: a new window) for the least sum of squares."""
        levels, room = self.levels, self.window - length
        change = 2 * levels[length:] + 1  # by level: what one more window adds at the level it would reach
        change[room] = 0  # a full window leaves the array
        change[1:] -= 2 * levels[1 : room + 1] - 1
        change[1:][levels[1 : room + 1] == 0] = np.iinfo(np.int64).max
        return room - int(np.argmin(change[::-1]))  # of equal levels, the fullest

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        if not piece.length:
            return
        level = self.best_level(piece.length)
        held = []
        if level:
            held = self.open[level].pop()
            self.levels[level] -= 1
        held.append(piece)
        level += piece.length
        if level == self.window:
            yield held
            return
        self.open[level].append(held)
        self.levels[level] += 1
        if self.levels.sum() > self.most:
            yield from self.pour(keep_last=True)

    def pour(self, keep_last: bool = False) -> Iterator[list[Piece]]:
        """Empty the open windows into full ones, cutting pieces where a window is full."""
        pieces = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        self.open.clear()
        self.levels[:] = 0
        held, room = [], self.window
        for piece in pieces:
            while piece.length >= room:
                part, piece = piece.cut(room)
                yield [*held, part]
                held, room = [], self.window
            if piece.length:
                held.append(piece)
                room -= piece.length
        if held and keep_last:
            self.open[self.window - room].append(held)
            self.levels[self.window - room] += 1
        elif held:
            yield held

    def finish(self) -> Iterator[list[Piece]]:
        yield from self.pour()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack whole documents, each closed by ``end_id``, into windows of ``window`` tokens.

    Returns a row per piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that window. Every id of every document lies in
    one piece. An empty or NULL text is its end id alone; rows with NULL or repeated ids
    are documents of their own. Other columns are not read; an empty table gives no rows.
    """
    end = int(end_id).to_bytes(_ID_BYTES, "little")
    kind = docs.schema[id_col].dataType.simpleString()
    fields = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(tokenizer_file), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        id_type = pa.null()

        def closed() -> Iterator[list[Piece]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids = encoder.encode(text.as_py()) + end
                    yield from packer.add(Piece(doc.as_py(), 0, ids, len(ids) // _ID_BYTES))
            yield from packer.finish()

        def out() -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], fields)

        for held in closed():
            offset = 0
            for p in held:
                rows.append((p.doc, p.start, p.length, p.ids, p.doc_tokens, sequence, offset))
                offset += p.length
            sequence += 1
            if len(rows) >= 2000:
                yield out()
                rows.clear()
        if rows:
            yield out()

    schema = f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_col)
