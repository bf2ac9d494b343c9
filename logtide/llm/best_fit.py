"""Packing documents into as few training sequences as possible, without cutting those that fit one.

Each task packs its own pieces: longest first, each into the fullest sequence
that still has room.  Sequences that are full or nearly so are final.  The
others are items for the next round: a fixed number of neighbouring groups
meet, and their sequences are packed into each other by the same rule, until
one group is left.  Every group passes on a bounded number of sequences, the
emptiest, so no task grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.encoders import tokenizer_folder, word_encoder
from logtide.llm.scratch import settle
from logtide.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces and tokens that a task packs together, at most; a longer document's pieces are packed alone.
GROUP_PIECES = 50_000
GROUP_TOKENS = 8 << 20
#: Sequences with less room than this many tokens are final.
NEARLY_FULL_ROOM = 16
#: Groups that meet in each round, and sequences that each one passes on at most.
FAN_IN = 16
PASSED_ON = 2_000

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, part long, round_group long, bin long, offset long, held long"
MEMBERS = "array<struct<bin: bigint, shift: bigint>>"


def best_fit(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first into the fullest bin with room, and what each bin holds."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    held: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more tokens
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, len(held)
            held.append(0)
        bins[at], offsets[at] = chosen, held[chosen]
        held[chosen] += length
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets, np.array(held, dtype=np.int64)


def pack_locally(docs: DataFrame, tokenizers: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its ids (little-endian u32), packed within its task.

    ``bin`` is unique to a sequence; the piece at its start also says what it
    holds in all.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, group, bins_before = word_encoder(tokenizers), TaskContext.get().partitionId(), 0, 0

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, pieces, starts, lengths, ids = zip(*rows)
            bins, offsets, held = best_fit(np.array(lengths), size)
            columns = [
                pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array(ids, pa.binary()), pa.array(np.full(len(rows), part)), pa.array(np.full(len(rows), group)),
                pa.array(bins + (part << 40) + bins_before), pa.array(offsets), pa.array(held[bins], mask=offsets > 0),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "part", "round_group", "bin", "offset", "held"])

        rows, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    cut = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(cut), cut.tobytes()))
                    tokens += len(cut)
                    if len(rows) >= GROUP_PIECES or tokens >= GROUP_TOKENS:
                        yield packed(rows)
                        group, bins_before = group + 1, bins_before + len(rows)
                        rows, tokens = [], 0
        if rows:
            yield packed(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)


def merge_underfull(items: pa.Table, size: int) -> pa.Table:
    """Sequences of some groups packed into each other; ``final`` marks those that are not passed on."""
    items = items.sort_by([("held", "descending"), ("bin", "ascending")])
    into, shifts, held = best_fit(items.column("held").to_numpy(), size)
    members: list[list[dict]] = [[] for _ in held]
    for at, shift, inner in zip(into.tolist(), shifts.tolist(), items.column("members").to_pylist()):
        members[at] += [{"bin": member["bin"], "shift": member["shift"] + shift} for member in inner]
    order = np.argsort(held, kind="stable")
    final = held > size - NEARLY_FULL_ROOM
    final[order[PASSED_ON:]] = True
    kinds = pa.list_(pa.struct([("bin", pa.int64()), ("shift", pa.int64())]))
    part, group = items.column("part")[0].as_py(), items.column("round_group")[0].as_py()
    return pa.table(
        [pa.array([value] * len(held), pa.int64()) for value in (part, group)]
        + [pa.array([inner[0]["bin"] for inner in members], pa.int64()), pa.array(held), pa.array(members, kinds), pa.array(final)],
        names=["part", "round_group", "bin", "held", "members", "final"],
    )


def merge_sequences(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame | None:
    """Which sequences go into which after all rounds: bin, sequence_id, shift.  None if there is nothing to merge.

    Groups of one task meet first, then those of neighbouring tasks.
    """

    def merge(underfull: pa.Table) -> pa.Table:
        return merge_underfull(underfull, size)

    items = pieces.where((F.col("offset") == 0) & (F.col("held") <= size - NEARLY_FULL_ROOM)).select(
        "part", "round_group", "bin", "held", F.array(F.struct("bin", F.lit(0).cast("bigint").alias("shift"))).cast(MEMBERS).alias("members")
    )
    widest = items.agg(F.max("round_group").alias("round_group"), F.max("part").alias("part")).first().asDict()
    merged = None
    for key in ("round_group", "part"):
        while widest[key]:
            widest[key] //= FAN_IN
            items = items.withColumn(key, F.floor(F.col(key) / FAN_IN))
            met = items.groupBy("part", "round_group").applyInArrow(merge, f"part long, round_group long, bin long, held long, members {MEMBERS}, final boolean")
            met = settle(met, "underfull-sequences")
            last = not (widest["part"] or widest["round_group"])
            done = met.where((F.col("final") | F.lit(last)) & (F.size("members") > 1)).select("bin", "members")
            merged = done if merged is None else merged.unionByName(done)
            items = met.where("NOT final").drop("final")
    if merged is None:
        return None
    return merged.select(F.col("bin").alias("sequence_id"), F.explode("members").alias("member")).select("member.bin", "sequence_id", "member.shift")


def pack_whole(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document (doc_id, text) with its ids and its place in the packed sequences.

    Columns: doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset.
    Only documents longer than a sequence are cut.  A null text counts as
    empty; every document ends in the end id, so it has a piece.  Repeated rows
    are documents of their own; other columns are ignored; an empty table gives
    an empty result.
    """
    pieces = settle(pack_locally(docs, tokenizer_folder(tokenizers)), "packed-pieces")
    placed = pieces.select("doc_id", "piece", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "bin", "offset")
    merged = merge_sequences(pieces)
    if merged is None:
        return placed.withColumnRenamed("bin", "sequence_id").select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset")
    return placed.join(merged, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids", "ids_crc32",
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def corpus_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the corpus lies in as few sequences as possible."""
    return pack_whole(read_table(spark, folder, "documents")).drop("ids")
