"""Token ids in Arrow files whose rows are fixed-size lists.

A partition of the corpus becomes one Arrow stream-file of equally long sequences with
their masks, and an index file that says where each document lies. Every list has the
same size, so the ids of a memory-mapped file are one flat buffer: any sequence or
document is a slice of it, read without copying or decoding.

Documents are in ascending order of their id, within a file and from file to file. The
manifest lists the files that count. Attempts of a task write files of their own and only
the attempt that succeeds is listed, so a lost executor leaves nothing half-written in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .encoding import text_encoder
from .storage import stored

#: Sequences in a record batch.
BATCH_SEQUENCES = 256
_MANIFEST = "part int, sequences string, documents string, n_documents bigint, n_tokens bigint"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class SequenceWriter:
    """Cuts a stream of ids into rows of equal length; the last row is padded and masked.

    Ids take two bytes if the vocabulary allows it, else four.
    """

    def __init__(self, sink, length: int, largest_id: int):
        self.length = length
        self.kind = np.dtype("<u2" if largest_id < 1 << 16 else "<u4")
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(self.kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting = bytearray()

    def _write(self, ids: np.ndarray, filled: int) -> None:
        mask = np.arange(len(ids)) < filled
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def add(self, ids: bytes) -> None:
        """Append little-endian unsigned 32-bit ids."""
        self.waiting += np.frombuffer(ids, "<u4").astype(self.kind).tobytes()
        size = self.kind.itemsize * self.length * BATCH_SEQUENCES
        whole = len(self.waiting) // size * size
        for i in range(0, whole, size):
            self._write(np.frombuffer(bytes(self.waiting[i : i + size]), self.kind), self.length * BATCH_SEQUENCES)
        del self.waiting[:whole]

    def close(self) -> None:
        if self.waiting:
            filled = len(self.waiting) // self.kind.itemsize
            ids = np.zeros(-(-filled // self.length) * self.length, self.kind)
            ids[:filled] = np.frombuffer(bytes(self.waiting), self.kind)
            self._write(ids, filled)
        self.file.close()


class TokenFile:
    """Random access to the ids of a sequence file, mapped into memory where it is local."""

    def __init__(self, path: str):
        system, name = _located(path)
        source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.per_batch = BATCH_SEQUENCES * self.length

    def batch_ids(self, i: int) -> np.ndarray:
        """The flat ids of a record batch, without a copy."""
        return self.file.get_batch(i).column(0).flatten().to_numpy(zero_copy_only=True)

    def ids(self, start: int, n: int) -> Iterator[np.ndarray]:
        """``n`` ids from position ``start`` on, as slices of the batches that hold them."""
        while n > 0:
            i, at = divmod(start, self.per_batch)
            part = self.batch_ids(i)[at : at + n]
            yield part
            start, n = start + len(part), n - len(part)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and write them in ascending id order.

    ``folder`` must be a new one that all executors reach. Returns the manifest: a row per
    file pair with its first document's and token's place in the corpus. A NULL or empty
    text is its end id alone. NULL ids come first; rows with equal ids lie side by side in
    the order of a hash of their text. An empty table gives an empty manifest.
    """
    end = int(end_id).to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        encoder, writer, at = text_encoder(tokenizer_file), None, 0
        names = [f"{folder.rstrip('/')}/part-{context.partitionId():05d}-{context.taskAttemptId()}.{x}.arrow" for x in ("sequences", "documents")]
        documents = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                system, path = _located(names[0])
                system.create_dir(path.rpartition("/")[0], recursive=True)
                sink, index_sink = system.open_output_stream(path), system.open_output_stream(_located(names[1])[1])
                writer = SequenceWriter(sink, length, max(end_id, encoder.largest_id))
                index_schema = pa.schema({"id": batch.column(0).type, "start": pa.int64(), "n_tokens": pa.int64()})
                index = pa.ipc.new_file(index_sink, index_schema)
            sizes = []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py()) + end
                writer.add(ids)
                sizes.append(len(ids) // 4)
            starts = at + np.concatenate([[0], np.cumsum(sizes)])
            index.write_batch(pa.RecordBatch.from_arrays([batch.column(0), pa.array(starts[:-1]), pa.array(sizes, pa.int64())], schema=index_schema))
            at, documents = int(starts[-1]), documents + len(sizes)
        if writer:
            for x in (writer, index, sink, index_sink):
                x.close()
            row = {"part": [context.partitionId()], "sequences": names[:1], "documents": names[1:], "n_documents": [documents], "n_tokens": [at]}
            yield pa.RecordBatch.from_pydict(row, pa.schema({"part": pa.int32(), "sequences": pa.string(), "documents": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tie = F.xxhash64("text")  # so that rows with one id need not share a task
    ordered = rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    files = stored(ordered.mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumns({f"first_{x}": F.coalesce(F.sum(f"n_{x}s").over(before), F.lit(0)) for x in ("document", "token")})


def read_documents(manifest: DataFrame, id_col: str = "doc_id", id_type: str = "bigint") -> DataFrame:
    """One row per document as found in the files of a manifest.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                tokens = TokenFile(entry["sequences"])
                system, name = _located(entry["documents"])
                with system.open_input_file(name) as source:
                    index = pa.ipc.open_file(source)
                    for i in range(index.num_record_batches):
                        part = index.get_batch(i)
                        sums = []
                        for start, n in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                            crc = 0
                            for ids in tokens.ids(start, n):
                                crc = zlib.crc32(ids.astype("<u4"), crc)
                            sums.append(crc)
                        starts = pa.array(part.column(1).to_numpy() + entry["first_token"])
                        yield pa.RecordBatch.from_arrays([part.column(0), starts, part.column(2), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    files = manifest.repartition(max(1, manifest.count()), "part")  # with a number, as the rows are too few to be dealt out otherwise
    return files.mapInArrow(read, f"id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("id", id_col)
