"""Token ids in Arrow files of equal-length sequences, readable at any place without copying."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.encoding import encoder
from citylake.llm.text import text_slices

SEQUENCES_PER_BATCH = 256
NO_ID = -(2**63)


def file_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    """``ids`` and ``mask`` hold one sequence each (mask: false is padding).

    ``documents`` and ``offsets`` name the documents that begin in the sequence and
    where; a document ends where the next one begins, or with the last masked id.
    """
    return pa.schema([
        ("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)),
        ("documents", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())),
    ])


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system a path or URI names, and the path on it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class SequenceWriter:
    """Cuts a stream of encoded documents into equal-length sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.schema = length, file_schema(length, id_type)
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids: list[np.ndarray] = []
        self.held = self.tokens = 0
        self.documents: list[np.ndarray] = []
        self.places: list[np.ndarray] = []

    def add(self, documents: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.documents.append(documents)
        self.places.append(self.held + np.cumsum(sizes) - sizes)
        self.ids.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= SEQUENCES_PER_BATCH * self.length:  # every batch but the last is full, so places can be computed
            self._write(self.held // self.length // SEQUENCES_PER_BATCH * SEQUENCES_PER_BATCH)

    def _write(self, rows: int) -> None:
        """Write the first ``rows`` sequences of what is held and keep the rest."""
        ids, places, documents = (np.concatenate(x) for x in (self.ids, self.places, self.documents))
        full = np.zeros(rows * self.length, ids.dtype)
        filled = min(len(full), len(ids))
        full[:filled] = ids[:filled]
        begun = int(np.searchsorted(places, len(full)))
        cuts = np.searchsorted(places[:begun], np.arange(rows + 1) * self.length).astype(np.int32)
        documents_in = pa.array(documents[:begun], mask=documents[:begun] == NO_ID)
        batch = pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(full)) < filled), self.length),
            pa.ListArray.from_arrays(cuts, documents_in),
            pa.ListArray.from_arrays(cuts, pa.array((places[:begun] % self.length).astype(np.int32))),
        ], schema=self.schema)
        for k in range(0, rows, SEQUENCES_PER_BATCH):
            self.file.write_batch(batch.slice(k, SEQUENCES_PER_BATCH))
        self.ids, self.places, self.documents = [ids[filled:].copy()], [places[begun:] - len(full)], [documents[begun:]]
        self.held = len(ids) - filled

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()


class SequenceFile:
    """Random access to one file: sequence ``i`` and its mask as views of the mapped file where it is local."""

    def __init__(self, path: str):
        store, name = open_store(path)
        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.Array]:
        batch = self.file.get_batch(i // SEQUENCES_PER_BATCH)
        row = i % SEQUENCES_PER_BATCH
        return batch["ids"].flatten().to_numpy()[row * self.length : (row + 1) * self.length], batch["mask"][row].values

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """Each document in turn: id, ids before it in this file, number of ids, CRC-32 of the ids as 32-bit integers."""
        open_doc, before, size, crc = None, 0, 0, 0
        for k in range(self.file.num_record_batches):
            batch = self.file.get_batch(k)
            counts = np.diff(batch["documents"].offsets.to_numpy())
            rows = np.repeat(np.arange(batch.num_rows), counts)
            places = rows * self.length + batch["offsets"].flatten().to_numpy()
            ids = batch["ids"].flatten().to_numpy().astype("<u4")
            ids = ids[: batch["mask"].flatten().true_count]
            data, at = memoryview(ids).cast("B"), 0
            for doc, place in zip(batch["documents"].flatten().to_pylist(), places.tolist()):
                if open_doc:
                    crc, size = zlib.crc32(data[4 * at : 4 * place], crc), size + place - at
                    yield open_doc[0], before, size, crc
                    before += size
                open_doc, size, crc, at = (doc,), 0, 0, place
            crc, size = zlib.crc32(data[4 * at :], crc), size + len(ids) - at
        if open_doc:
            yield open_doc[0], before, size, crc


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode every document, add ``end_id``, and write all ids under ``path`` in the order of ``doc_id`` (null first).

    Rows that share a ``doc_id`` follow each other by a hash of their text, so reruns agree
    and a frequent id is split among tasks. Each task sorts one range of ids and writes one file of ``length``-token
    sequences, its last one padded. Ids take 16 bits where the vocabulary allows.
    Null texts count as empty. A file is named by its writer's attempt, and only the
    files of the attempts that Spark kept are in the returned table, which is stored
    beside them: ``part`` (files in order), ``file``, ``tokens``. An empty table
    gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(tokenizer), None
        part = TaskContext.get().partitionId()
        name = f"{path}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in text_slices(batches):
            if writer is None:
                store, target = open_store(name)
                store.create_dir(target.rpartition("/")[0], recursive=True)
                sink = store.open_output_stream(target)
                writer = SequenceWriter(sink, length, pa.uint16() if encode.small else pa.uint32())
            ids, sizes = encode.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            writer.add(batch["doc_id"].fill_null(NO_ID).to_numpy(), ids, sizes + 1)
        if writer:
            writer.close()
            sink.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "file": [name], "tokens": [writer.tokens]})

    order = [F.col("doc_id").asc_nulls_first(), F.col("_tie")]
    told = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
    files = told.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part int, file string, tokens long")
    files.write.parquet(f"{path}/files")
    return docs.sparkSession.read.parquet(f"{path}/files")


def read_documents(files: DataFrame) -> DataFrame:
    """What the files hold of each document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    based = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "n_tokens", "ids_crc32")
        for batch in batches:
            for row in batch.to_pylist():
                found = [(d, row["base"] + start, n, crc) for d, start, n, crc in SequenceFile(row["file"]).documents()]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

    # A stated number of partitions is kept: a few bytes a row would else bring all files to one task.
    return based.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
