"""Packing documents into training sequences of a fixed length with little padding.

Documents longer than a sequence are cut into whole sequences and a rest.
Only the number of pieces of each length matters for the plan, so the plan is
made from a histogram with one bin per possible length, however large the
corpus: lengths are placed longest first, each into the emptiest open packs
that still have room.  A plan entry says which sequences take the pieces of
one length with ranks in one range; pieces then find their sequence by rank.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.encoders import byte_encoder, tokenizer_folder
from logtide.llm.rows import with_running_total
from logtide.llm.scratch import settle
from logtide.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
BATCH_BYTES = 4 << 20


class Slot(NamedTuple):
    """Pieces of ``length`` with ranks from ``first_rank`` on go to ``count`` sequences from ``first_sequence`` on, at ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_packs(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[Slot]:
    """Shortest-pack-first plan for ``histogram`` (pieces by length)."""
    slots: list[Slot] = []
    open_packs: list[tuple[int, int, int]] = []  # tokens held, first sequence, number of such sequences; sorted
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if not open_packs or open_packs[0][0] + length > size:
                new = -(-left // (size // length))
                insort(open_packs, (0, sequences, new))
                sequences += new
            held, first, packs = open_packs.pop(0)
            used = min(packs, left)
            slots.append(Slot(length, rank, used, first, held))
            if used < packs:
                insort(open_packs, (held, first + used, packs - used))
            if held + length < size:
                insort(open_packs, (held + length, first, used))
            rank, left = rank + used, left - used
    return slots


def cut_documents(docs: DataFrame, tokenizers: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` token ids: doc_id, start, length, doc_tokens and ids (little-endian u32).

    A null text counts as empty; every document ends in the end id, so it has
    at least one piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizers)

        def out(rows):
            kinds = [pa.int64()] * 4 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                held += ids.nbytes
                if held > BATCH_BYTES:
                    yield out(rows)
                    rows, held = [], 0
            if rows:
                yield out(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, start, length, ...) with sequence_id and offset.

    ``pieces`` is read three times and should be a stored table.  Other
    columns are kept; repeated rows are pieces of their own; an empty table
    gives an empty result.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    slots = pieces.sparkSession.createDataFrame(
        plan_packs(counts, size), "length long, first_rank long, count long, first_sequence long, offset long"
    )
    entry = F.struct("first_rank", "count", "first_sequence", "offset")
    plan = slots.groupBy("length").agg(F.collect_list(entry).alias("slots"))
    ranked = with_running_total(pieces, ["length"], F.xxhash64("doc_id", "start"), F.lit(1), sum(counts.values()), "_rank")
    rank = F.col("_rank")
    fits = F.filter("slots", lambda s: (rank >= s["first_rank"]) & (rank < s["first_rank"] + s["count"]))
    placed = ranked.join(F.broadcast(plan), "length").withColumn("_slot", F.get(fits, F.lit(0)))
    return placed.select(
        *[ranked[c] for c in pieces.columns],
        (F.col("_slot.first_sequence") + rank - F.col("_slot.first_rank")).alias("sequence_id"),
        F.col("_slot.offset").alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Training sequences of packed pieces: sequence_id, n_tokens and the ids in order (unpadded)."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.unhex(F.array_join(F.transform(ordered, lambda piece: F.hex(piece["ids"])), "")).alias("ids"),
    )


def pack_documents(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids or also the ids."""
    pieces = settle(cut_documents(docs, tokenizer_folder(tokenizers)), "pieces")
    slim = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", *["ids"] * with_ids)
    return pack_pieces(slim)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
