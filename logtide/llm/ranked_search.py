"""Ranked lexical search: the best documents for each query by summed term weights.

Documents are indexed in blocks: for each term of a block, the documents that
hold it and how often.  Within a block a query's short lists are summed term
by term into accumulators.  These then act as one list with a known largest
value, beside the long lists: documents are scored in order, and the long
lists are looked into only where a document can still reach the best ones.
Scores are whole numbers, so ties and skipping are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.scratch import settle
from logtide.llm.terms import LETTERS_AND_DIGITS, bounded_batches, cut_terms, sorted_runs
from logtide.sources.tables import read_table

TOP = 20
#: A list is short if it holds at most one in this many of a block's documents.
SHORT_SHARE = 16
#: Documents that are scored together in document order.
WINDOW = 2048
#: Query terms that tasks are told at a time; a larger query set is asked in parts.
TOLD_TERMS = 1_000_000
INDEX_SCHEMA = "block long, term string, docs array<int>, counts array<int>, doc_ids array<long>"
HITS_SCHEMA = "query long, doc_id long, score long"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block one row for each term, and one without term that names the documents and their lengths."""
    schema = pa.schema([("block", pa.int64()), ("term", pa.string()), ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64()))])
    for number, batch in enumerate(bounded_batches(batches)):
        block = (TaskContext.get().partitionId() << 32) + number
        terms = cut_terms(batch.column(1), LETTERS_AND_DIGITS)
        lengths = np.bincount(terms.rows, minlength=len(batch))
        yield pa.RecordBatch.from_pylist([{"block": block, "counts": lengths, "doc_ids": batch.column(0).to_numpy()}], schema)
        for order, begins, new_term in sorted_runs(terms, terms.rows):
            if not len(order):
                continue
            docs = terms.rows[order[begins]].astype(np.int32)
            counts = np.diff(np.append(begins, len(order))).astype(np.int32)
            lists = np.flatnonzero(new_term)
            offsets = pa.array(np.append(lists, len(docs)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(lists), block)), terms.text(order[begins[lists]]),
                    pa.ListArray.from_arrays(offsets, pa.array(docs)), pa.ListArray.from_arrays(offsets, pa.array(counts)),
                    pa.nulls(len(lists), pa.list_(pa.int64())),
                ],
                schema=schema,
            )


def index_documents(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text).  Documents without an id cannot be named and take no part."""
    return settle(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(index_blocks, INDEX_SCHEMA), "lexical-index")


class Postings(NamedTuple):
    """The documents of a block that hold a term, ascending, and what the term adds to each one's score."""

    docs: np.ndarray
    scores: np.ndarray
    largest: int


def best_documents(query: list[tuple[Postings, int]], doc_ids: np.ndarray, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a block for ``query`` (lists and how often each counts): places and scores, in any order."""
    size = len(doc_ids)
    short = [item for item in query if len(item[0].docs) * SHORT_SHARE <= size]
    long = sorted((item for item in query if len(item[0].docs) * SHORT_SHARE > size), key=lambda item: -item[0].largest * item[1])
    sums = np.zeros(size, dtype=np.int64)
    for postings, times in short:
        sums[postings.docs] += postings.scores * times
    # What the long lists from each one on can add at most.
    rest = np.append(np.cumsum([p.largest * times for p, times in reversed(long)])[::-1], 0).astype(np.int64)
    summed = np.flatnonzero(sums)
    needed = np.partition(sums[summed], -top)[-top] if len(summed) >= top else 1
    # A document in none of the lists before ``essential`` stays below the needed score.
    essential = int(np.count_nonzero(rest[:-1] >= needed))
    candidates = summed[sums[summed] + rest[0] >= needed]
    if essential:
        marked = np.zeros(size, dtype=bool)
        marked[candidates] = True
        for postings, _ in long[:essential]:
            marked[postings.docs] = True
        candidates = np.flatnonzero(marked)
    found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for first in range(0, len(candidates), WINDOW):
        docs = candidates[first : first + WINDOW]
        reached = sums[docs]
        for at, (postings, times) in enumerate(long):
            open_ = reached + rest[at] >= needed
            if not open_.all():
                docs, reached = docs[open_], reached[open_]
            if not len(docs):
                break
            place = np.minimum(np.searchsorted(postings.docs, docs), len(postings.docs) - 1)
            reached = reached + np.where(postings.docs[place] == docs, postings.scores[place] * times, 0)
        found, scores = np.concatenate([found, docs]), np.concatenate([scores, reached])
        if len(found) > top:
            best = np.lexsort((doc_ids[found], -scores))[:top]
            found, scores = found[best], scores[best]
            needed = max(needed, scores[-1])
    held = scores > 0
    return found[held], scores[held]


def search_block(rows: pa.Table, queries: dict[int, list[tuple[str, int]]], documents: int, terms: int) -> pa.Table:
    """The best documents of one block for every query, as (query, doc_id, score)."""
    named = rows.filter(pc.is_valid(rows.column("doc_ids")))
    doc_ids = named.column("doc_ids")[0].values.to_numpy()
    lengths = named.column("counts")[0].values.to_numpy().astype(np.int64)
    length_part = 100 - 25 + (25 * lengths * documents) // max(terms, 1)
    lists = {}
    for term, docs, counts, weight in zip(*(rows.column(name) for name in ("term", "docs", "counts", "weight"))):
        if term.is_valid:
            held, often = docs.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            scores = weight.as_py() * ((1_000_000_000 * often) // (1000 * often + 12 * length_part[held]))
            lists[term.as_py()] = Postings(held, scores, int(scores.max()))
    out = [np.zeros((3, 0), dtype=np.int64)]
    for query, asked in queries.items():
        places, scores = best_documents([(lists[term], times) for term, times in asked if term in lists], doc_ids)
        out.append(np.stack([np.full(len(places), query), doc_ids[places], scores]))
    return pa.table(list(np.concatenate(out, axis=1)), names=["query", "doc_id", "score"])


def block_search(told: Broadcast, documents: int, terms: int) -> Callable[[pa.Table], pa.Table]:
    """``search_block`` for the queries that tasks were told."""

    def best(block: pa.Table) -> pa.Table:
        return search_block(block, told.value, documents, terms)

    return best


def query_terms(queries: DataFrame) -> DataFrame:
    """Per query and term: how often the term occurs in it."""
    found = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(TERM), F.lit(0))
    return queries.select("query", F.explode(found).alias("term")).groupBy("query", "term").agg(F.count(F.lit(1)).alias("times"))


def search(index: DataFrame, queries: DataFrame) -> DataFrame:
    """The 20 best documents for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Every document is considered.  Equal scores go to the smaller doc_id;
    documents with a score of 0 are left out, so a query may have fewer rows
    or none.  Repeated query rows are asked and answered one by one; repeated
    documents are documents of their own.
    """
    spark = index.sparkSession
    numbered = settle(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    asked = settle(query_terms(numbered), "query-terms")
    totals = index.where("term IS NULL").select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    documents, terms = totals
    lists = index.join(asked.select("term").distinct(), "term", "left_semi")
    held_by = lists.groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weights = held_by.select("term", F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1))).cast("long").alias("weight"))
    weighted = lists.join(weights, "term").unionByName(index.where("term IS NULL"), allowMissingColumns=True)
    parts = -(-asked.count() // TOLD_TERMS)
    hits = None
    for part in range(parts):
        told: dict[int, list[tuple[str, int]]] = {}
        for row in asked.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).toLocalIterator():
            told.setdefault(row.query, []).append((row.term, row.times))
        found = weighted.groupBy("block").applyInArrow(block_search(spark.sparkContext.broadcast(told), documents, terms), HITS_SCHEMA)
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = spark.createDataFrame([], HITS_SCHEMA)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best_of_all = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return best_of_all.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the corpus that best match each benchmark item."""
    return search(index_documents(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))


#: The same in DuckDB, over the tables ``documents`` and ``benchmark``.
BENCHMARK_MATCHES_SQL = r"""
WITH cut AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
totals AS (SELECT count(*) AS n, sum(len(terms)) AS l FROM cut WHERE len(terms) > 0),
held AS (SELECT doc_id, len(terms) AS n_terms, unnest(terms) AS term FROM cut),
tf AS (SELECT doc_id, term, any_value(n_terms) AS n_terms, count(*) AS tf FROM held GROUP BY doc_id, term),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(n) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, totals GROUP BY term),
asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n_terms * n) // l))))::BIGINT AS score
    FROM asked JOIN tf USING (term) JOIN weights USING (term), totals GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""
