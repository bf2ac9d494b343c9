"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared through vantage-point trees.  A tree node splits
its fingerprints by their distance to a vantage point: those within a radius,
and those beyond it together with the ones so close to the boundary that the
triangle inequality allows a partner there.  Every linked pair thus meets in
at least one leaf.  The top of the tree deals fingerprints to tasks; a large
leaf is split further inside its task.  Where very many fingerprints lie within
a few bits of each other no distance parts them: such a leaf is cut into parts
of bounded size, and each two parts are compared in a task of their own.

Over all 64 bits the boundary would hold most fingerprints, since distances
between unrelated texts crowd around 32.  So there are two trees, one for each
half: of two fingerprints that differ in at most three bits, one half differs
in at most one, and a boundary one bit wide is enough.  Pairs that meet are
checked on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.components import connected_components
from logtide.llm.rows import keep_documents
from logtide.llm.scratch import settle
from logtide.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3

#: The top of the trees is built from one fingerprint in sixteen, and never from more than 2 MB of them.
TREE_SHARE = 1 / 16
TREE_SAMPLE = 1 << 18
#: Fingerprints in a leaf of the distributed tree, about, and the sampled ones that a leaf needs at least.
LEAF_SIZE = 1000
LEAF_SAMPLE = 8
#: A leaf with more is compared in parts of this size.
PART_SIZE = 10_000
#: A split must leave at most this share of the comparisons.
WORTH_SPLITTING = 0.8
#: A task splits leaves further down to this size, then compares all of a leaf.
COMPARED_TOGETHER = 2000
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))
HALF_BITS = MAX_BITS // 2


class Node(NamedTuple):
    """Splits by distance to ``vantage``: within ``radius``, or more than ``radius`` less the boundary."""

    vantage: np.uint64
    radius: int
    within: Node | None
    beyond: Node | None


def fingerprint(text: bytes) -> int:
    """SimHash of UTF-8 ``text``: a bit is set where over half of the shingles' hashes have it."""
    words = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(SHINGLE_WORDS)]) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8")
    totals = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536]
        totals += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(hashes), bitorder="little").view("<u8")[0])


def split(prints: np.ndarray, half: np.uint64, vantage: np.uint64, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the fingerprints within the radius, and of those that may have partners beyond it."""
    distance = np.bitwise_count((prints ^ vantage) & half).astype(np.int16)
    return distance <= radius, distance > radius - HALF_BITS


def choose(prints: np.ndarray, half: np.uint64) -> tuple[np.uint64, int]:
    """A vantage point and the median distance to it."""
    vantage = prints[len(prints) // 2]
    return vantage, int(np.median(np.bitwise_count((prints ^ vantage) & half)))


def pays(within: np.ndarray, beyond: np.ndarray) -> bool:
    """Whether comparing both sides by themselves saves enough over comparing all at once."""
    return float(within.sum()) ** 2 + float(beyond.sum()) ** 2 <= WORTH_SPLITTING * float(len(within)) ** 2


def build_tree(prints: np.ndarray, half: np.uint64, leaf: int) -> Node | None:
    """Tree over sampled fingerprints whose leaves hold about ``leaf`` of them; None is a leaf."""
    if len(prints) <= leaf:
        return None
    vantage, radius = choose(prints, half)
    within, beyond = split(prints, half, vantage, radius)
    if not pays(within, beyond):
        return None
    return Node(vantage, radius, build_tree(prints[within], half, leaf), build_tree(prints[beyond], half, leaf))


def leaves_of(prints: np.ndarray, half: np.uint64, tree: Node | None, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf number, positions of its fingerprints); a position comes in every leaf where it may have partners."""
    pending = [(tree, path, np.arange(len(prints)))]
    while pending:
        node, path, members = pending.pop()
        if node is None:
            yield path, members
            continue
        within, beyond = split(prints[members], half, node.vantage, node.radius)
        pending += [(node.within, 2 * path, members[within]), (node.beyond, 2 * path + 1, members[beyond])]


def groups_in_leaf(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint the position of the first one of its group; compares a block of rows with all at once."""
    first = np.arange(len(prints))
    for start in range(0, len(prints), 256):
        close = np.bitwise_count(prints[start : start + 256, None] ^ prints[None, :]) <= MAX_BITS
        for row in np.flatnonzero(close.sum(axis=1) > 1):
            found = first[close[row]]
            smallest = found.min()
            if (found != smallest).any():
                first[np.isin(first, found)] = smallest
    return first


def linked_in(prints: np.ndarray, nodes: np.ndarray, half: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of close fingerprints: a chain through it, never all its pairs."""
    a, b = [], []
    pending = [np.arange(len(prints))]
    while pending:
        members = pending.pop()
        if len(members) > COMPARED_TOGETHER:
            vantage, radius = choose(prints[members], half)
            within, beyond = split(prints[members], half, vantage, radius)
            if pays(within, beyond):
                pending += [members[within], members[beyond]]
                continue
        first = groups_in_leaf(prints[members])
        order = np.argsort(first, kind="stable")
        next_to = np.flatnonzero(first[order][:-1] == first[order][1:])
        a.append(nodes[members[order[next_to]]])
        b.append(nodes[members[order[next_to + 1]]])
    return np.concatenate(a), np.concatenate(b)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, print) of every document; the fingerprint is an unsigned number held in a signed column."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py() or b"") for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(of_batches, "doc_id long, print long")


def find_links(distinct: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most MAX_BITS bits.

    ``distinct`` has (print, node), each fingerprint once.
    """
    count = distinct.count()
    share = min(TREE_SHARE, TREE_SAMPLE / max(1, count))
    # A hash picks the sample, so a rerun builds the same trees.
    chosen = distinct.where(F.pmod(F.xxhash64("print"), F.lit(1 << 20)) < int(share * (1 << 20))).select("print")
    sample = np.sort(chosen.toArrow().column(0).to_numpy()).view(np.uint64)
    leaf = max(LEAF_SAMPLE, int(LEAF_SIZE * share))
    trees = [build_tree(np.random.default_rng(0).permutation(sample), half, leaf) for half in HALVES]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for number, (half, tree) in enumerate(zip(HALVES, trees)):
                for path, members in leaves_of(prints, half, tree):
                    if len(members):
                        taken = batch.take(pa.array(members))
                        halves = pa.array(np.full(len(members), number, dtype=np.int32))
                        paths = pa.array(np.full(len(members), path, dtype=np.int64))
                        yield pa.RecordBatch.from_arrays([halves, paths, *taken.columns], names=["half", "leaf", "print", "node"])

    def compare(table: pa.Table) -> pa.Table:
        prints = table.column("print").to_numpy().view(np.uint64)
        a, b = linked_in(prints, table.column("node").to_numpy(), HALVES[table.column("half")[0].as_py()])
        return pa.table({"a": a, "b": b})

    dealt = settle(distinct.select("print", "node").mapInArrow(deal, "half int, leaf long, print long, node long"), "leaves")
    return in_pairs_of_parts(dealt, part_size).groupBy("half", "leaf", "one", "other").applyInArrow(compare, "a long, b long")


def in_pairs_of_parts(dealt: DataFrame, part_size: int) -> DataFrame:
    """``dealt`` with a pair of parts (one, other): any two rows of a leaf share one, and none has over two parts' rows.

    A leaf of ordinary size is a single part.
    """
    parts = dealt.groupBy("half", "leaf").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(own, i).alias("one"), F.greatest(own, i).alias("other")))
    return dealt.join(parts, ["half", "leaf"]).withColumn("pair", F.explode(pairs)).select(*dealt.columns, "pair.*")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links.  Null
    and blank texts have fingerprint zero and link like any other.  A row
    without doc_id gets a fingerprint but no component.  Repeated rows are
    kept, other columns ignored, and an empty table gives an empty result.
    """
    prints = settle(fingerprints(docs), "fingerprints")
    named = prints.where(F.col("doc_id").isNotNull())
    distinct = settle(named.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(settle(find_links(distinct).distinct(), "links"))
    groups = settle(
        distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")), "groups"
    )
    # Both sides are stored tables, so a fingerprint that very many documents share is split over tasks.
    return prints.join(groups, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group of near duplicates."""
    return keep_documents(docs, near_duplicates(docs).where("doc_id = component_id"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
