"""Corpora of token ids as bit-packed files with random access.

A shard file holds documents in ascending doc_id order:

    header   8 bytes magic, then three little-endian u32: bits per id, ids per block, 0
    blocks   ids packed at `bits` bits each, least significant bit first; every block
             starts on a byte boundary and holds `ids per block` ids (the last may hold fewer)
    index    u64 byte offset of each block, then per document i64 doc_id, u8 1 if that
             doc_id is not null, u64 position of its first id in the shard
    trailer  u64 number of ids, blocks, documents and byte offset of the index, then the magic

Any run of ids is read by fetching only the blocks that cover it and
unpacking them with numpy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tokenizing import default_tokenizer, lists_of_rows, text_encoder
from tickflow.session import new_run_dir
from tickflow.sources.files import read_landed

MAGIC = b"TOKBITS1"
HEADER_BYTES = 20
TRAILER_BYTES = 40
BLOCK_IDS = 8192  # a multiple of 8, so that blocks end on byte boundaries at any width
READ_IDS = 1 << 20
WHOLE_BYTES = {8: "<u1", 16: "<u2", 32: "<u4"}
SHARD_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a bit string of `bits` bits each; an id that needs more bits is an error."""
    ids = ids.astype("<u4", copy=False)
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    if bits in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[bits]).tobytes()
    lanes = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(lanes, bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first `count` ids of a bit string written by `pack_ids`."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(data, WHOLE_BYTES[bits], count).astype("<u4")
    lanes = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8)
    lanes[:, :bits] = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(lanes, axis=1, bitorder="little").view("<u4").ravel()


class ShardWriter:
    """Writes one shard; memory stays at a block of ids and a few numbers per document."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits, self.at = sink, bits, HEADER_BYTES
        self.pending: list[np.ndarray] = []
        self.n_pending = self.n_tokens = 0
        self.blocks: list[int] = []
        self.doc_ids: list[int | None] = []
        self.starts: list[int] = []
        sink.write(MAGIC + np.array([bits, BLOCK_IDS, 0], "<u4").tobytes())

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.n_tokens)
        self.n_tokens += len(ids)
        self.pending.append(ids)
        self.n_pending += len(ids)
        if self.n_pending >= 8 * BLOCK_IDS:
            self._flush(self.n_pending // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.pending)
        for i in range(0, count, BLOCK_IDS):
            data = pack_ids(ids[i : min(i + BLOCK_IDS, count)], self.bits)
            self.blocks.append(self.at)
            self.sink.write(data)
            self.at += len(data)
        self.pending, self.n_pending = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self.n_pending:
            self._flush(self.n_pending)
        self.sink.write(np.array(self.blocks, "<u8").tobytes())
        self.sink.write(np.array([d or 0 for d in self.doc_ids], "<i8").tobytes())
        self.sink.write(np.array([d is not None for d in self.doc_ids], np.uint8).tobytes())
        self.sink.write(np.array(self.starts, "<u8").tobytes())
        counts = [self.n_tokens, len(self.blocks), len(self.doc_ids), self.at]
        self.sink.write(np.array(counts, "<u8").tobytes() + MAGIC)
        self.sink.close()


class TokenShard:
    """Random access to one shard file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        trailer = source.read_at(TRAILER_BYTES, size - TRAILER_BYTES)
        header = source.read_at(HEADER_BYTES, 0)
        if header[:8] != MAGIC or trailer[-8:] != MAGIC:
            raise ValueError("not a complete token shard")
        self.bits, self.block_ids = np.frombuffer(header, "<u4", 2, 8).tolist()
        self.n_tokens, blocks, docs, at = np.frombuffer(trailer, "<u8", 4).tolist()
        index = source.read_at(size - TRAILER_BYTES - at, at)
        self.blocks = np.append(np.frombuffer(index, "<u8", blocks), at).astype(np.int64)
        has_id = np.frombuffer(index, np.uint8, docs, 8 * (blocks + docs))
        ids = np.frombuffer(index, "<i8", docs, 8 * blocks)
        self.doc_ids = [d if h else None for d, h in zip(ids.tolist(), has_id)]
        starts = np.frombuffer(index, "<u8", docs, 8 * (blocks + docs) + docs)
        self.starts = np.append(starts, self.n_tokens).astype(np.int64)

    def read(self, start: int, count: int) -> np.ndarray:
        """`count` ids from position `start`; only the blocks that hold them are fetched."""
        if not count:
            return np.zeros(0, "<u4")
        first, last = start // self.block_ids, (start + count - 1) // self.block_ids
        at = int(self.blocks[first])
        data = self.source.read_at(int(self.blocks[last + 1]) - at, at)
        held = min(self.n_tokens, (last + 1) * self.block_ids) - first * self.block_ids
        ids = unpack_ids(data, self.bits, held)
        skip = start - first * self.block_ids
        return ids[skip : skip + count]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, start, ids) of each document, fetching about READ_IDS ids at a time."""
        i, n = 0, len(self.doc_ids)
        while i < n:
            j = int(np.searchsorted(self.starts, self.starts[i] + READ_IDS, "right")) - 1
            j = min(max(j, i + 1), n)
            base = int(self.starts[i])
            ids = self.read(base, int(self.starts[j]) - base)
            for k in range(i, j):
                a, b = int(self.starts[k]), int(self.starts[k + 1])
                yield self.doc_ids[k], a, ids[a - base : b - base]
            i = j


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0
) -> DataFrame:
    """Encode `docs` (doc_id, text) and write shard files in ascending doc_id order to `folder`.

    Every text is encoded whole, a null one as empty, and `end_id` is
    appended. Rows with a null doc_id come first; rows with equal doc_ids are
    ordered by text, and each stays a document of its own. Other columns are
    ignored. `folder` is any URI that pyarrow can write and every executor
    reaches.

    Returns the manifest (shard, file, n_documents, n_tokens), one row per
    file, itself stored in the folder. A task that runs again writes a new
    file; readers go by the manifest, which names only files of finished tasks.
    """
    bits = max(text_encoder(tokenizer_file).vocabulary_size() - 1, end_id, 1).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer = TaskContext.get().partitionId(), None
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        for batch in batches:
            for doc_ids, texts in lists_of_rows(batch):
                for doc_id, found in zip(doc_ids, encoder.encode(texts)):
                    if writer is None:
                        store, path = fs.FileSystem.from_uri(folder)
                        store.create_dir(path, recursive=True)
                        writer = ShardWriter(store.open_output_stream(f"{path}/{name}"), bits)
                    writer.add(doc_id, np.frombuffer(found + end, "<u4"))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "file": [name],
                "n_documents": [len(writer.doc_ids)], "n_tokens": [writer.n_tokens],
            })

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the shard files in `folder`: (doc_id, start, n_tokens, ids).

    `start` counts the ids of all documents before it in the whole corpus;
    `ids` holds little-endian unsigned 32-bit ids.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # One row per file, so a single ordered pass over them is small at any corpus size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select(
        "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}/{name}") as source:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenShard(source).documents():
                        rows.append((doc_id, first + start, len(ids), ids.tobytes()))
                        size += len(ids)
                        if size >= READ_IDS:
                            yield document_batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield document_batch(rows)

    return shards.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENT_SCHEMA)


def document_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, n_tokens, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
         pa.array(n_tokens, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "n_tokens", "ids"],
    )


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `documents` as token files and return what each document reads back as.

    One row per document: its position in the corpus, its length with the
    end id, and the CRC-32 of its ids.
    """
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_landed(spark, data_dir, "documents"), folder, default_tokenizer())
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
