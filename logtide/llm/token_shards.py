"""Token ids of a corpus as compressed shard files that can be read document by document.

A shard follows the public seekable Zstandard layout: one independent frame
per document, then a skippable frame that lists each frame's compressed size,
plain size and checksum.  The last data frame is the shard's own index (the
document ids).  A reader finds a document in the index, seeks to its frame
and decompresses that frame alone; any Zstandard tool can unpack the file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.encoders import tokenizer_folder, word_encoder
from logtide.llm.scratch import fresh_folder, settle
from logtide.sources.tables import read_table

END_ID = 2
NO_DOC_ID = -(2**63)

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")

MANIFEST_SCHEMA = "shard int, path string, n_docs long, n_tokens long, first_doc long, last_doc long"
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"
BATCH_BYTES = 4 << 20


class CorruptShard(ValueError):
    """A shard's bytes do not match its seek table."""


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it; works for local, HDFS and object-store locations."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


class ShardWriter:
    """Writes frames one after the other; holds only the seek table and the ids of the documents so far."""

    def __init__(self, sink):
        self.sink, self.entries, self.doc_ids = sink, [], []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add_frame(self, plain: bytes) -> None:
        packed = self.packer.compress(plain)
        self.sink.write(packed)
        self.entries.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def add_document(self, doc_id: int, ids: np.ndarray) -> None:
        self.add_frame(ids.astype("<u4", copy=False).tobytes())
        self.doc_ids.append(doc_id)

    def finish(self) -> None:
        self.add_frame(np.array(self.doc_ids, dtype="<i8").tobytes())
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + FOOTER.size) + table)
        self.sink.write(FOOTER.pack(len(self.entries), CHECKSUM_FLAG, SEEKABLE_MAGIC))


class ShardReader:
    """Reads single documents of a shard through its seek table."""

    def __init__(self, source):
        self.source = source
        source.seek(source.size() - FOOTER.size)
        frames, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise CorruptShard("no seek table at the end of the shard")
        source.seek(source.size() - FOOTER.size - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(frames * ENTRY.itemsize), dtype=ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype="i8")])
        self.doc_ids = np.frombuffer(self.frame(frames - 1), dtype="<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.entries["plain"][:-1] // 4, dtype="i8")])
        self.unpacker = zstandard.ZstdDecompressor()

    def frame(self, number: int) -> bytes:
        self.source.seek(int(self.offsets[number]))
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.entries["packed"][number])))
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.entries["checksum"][number]:
            raise CorruptShard(f"frame {number} does not match its checksum")
        return plain

    def documents(self, wanted: Collection[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
        """(doc_id, ids before it in the shard, its ids) of all documents or of the wanted ones only."""
        numbers = range(len(self.doc_ids)) if wanted is None else np.flatnonzero(np.isin(self.doc_ids, list(wanted)))
        for number in numbers:
            yield int(self.doc_ids[number]), int(self.starts[number]), self.frame(int(number))


def write_token_shards(docs: DataFrame, folder: str, tokenizers: str) -> DataFrame:
    """Encodes every text of ``docs`` (doc_id, text) into shards below ``folder`` and returns their manifest.

    Shards hold ascending ranges of doc_id.  A null text is an empty one; a
    row without doc_id comes first and keeps a null id; repeated ids stay, in
    the order of their texts.  No rows: no shards.  Every attempt of a task
    writes a file of its own, and only files named in the manifest count, so
    retried and speculative tasks cannot mix.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, tokens = word_encoder(tokenizers), None, 0
        store, root = open_store(folder)
        shard = TaskContext.get().partitionId()
        path = f"part-{shard:06d}-{uuid.uuid4().hex[:8]}.zst"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    sink = store.open_output_stream(f"{root}/{path}", compression=None)
                    writer = ShardWriter(sink)
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID))
                writer.add_document(NO_DOC_ID if doc_id is None else doc_id, ids)
                tokens += len(ids)
        if writer:
            writer.finish()
            sink.close()
            ids = writer.doc_ids
            row = [[shard], [f"{folder}/{path}"], [len(ids)], [tokens], [ids[0]], [ids[-1]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, [pa.int32(), pa.string()] + [pa.int64()] * 4)],
                names=["shard", "path", "n_docs", "n_tokens", "first_doc", "last_doc"],
            )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return settle(ordered.mapInArrow(write, MANIFEST_SCHEMA), "token-manifest")


def read_token_shards(manifest: DataFrame, wanted: Collection[int] | None = None) -> DataFrame:
    """Documents of the shards: doc_id, ``start`` (ids of all documents before it) and ``ids`` (little-endian u32).

    With ``wanted`` only the shards whose range holds such an id are opened,
    and only the wanted documents are decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows):
            ids, starts, data = zip(*rows)
            ids = [None if x == NO_DOC_ID else x for x in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())],
                names=["doc_id", "start", "ids"],
            )

        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_file(path) as source:
                    rows, held = [], 0
                    for doc_id, start, data in ShardReader(source).documents(wanted):
                        rows.append((doc_id, row["before"] + start, data))
                        held += len(data)
                        if held > BATCH_BYTES:
                            yield out(rows)
                            rows, held = [], 0
                    if rows:
                        yield out(rows)

    # One row per shard: the running total over them is small at any corpus size.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    if wanted is not None:
        hit = F.exists(F.lit(sorted(wanted)), lambda x: x.between(F.col("first_doc"), F.col("last_doc")))
        shards = shards.where(hit)
    files = max(1, manifest.count())
    return shards.select("shard", "path", "before").repartitionByRange(files, "shard").mapInArrow(read, DOCUMENT_SCHEMA)


def corpus_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the whole corpus as token shards, reads them back and returns a digest of each document's ids."""
    docs = read_table(spark, folder, "documents")
    manifest = write_token_shards(docs, fresh_folder(spark, "token-shards"), tokenizer_folder(tokenizers))
    return read_token_shards(manifest).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
