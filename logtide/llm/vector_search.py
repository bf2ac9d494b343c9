"""Exact nearest neighbours by inner product, with a vector-approximation scan.

Beside each vector its approximation is stored: one byte per component, which
of 256 equal cells the component lies in.  Queries scan these bytes only.
They bound every score from above and below, so nearly all vectors are ruled
out.  Exact vectors are read for the others, those whose highest possible
score reaches the k best lowest ones: the result is exact.

Queries and approximations are cut into blocks; each pair of blocks is one
small piece of work of fixed size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.scratch import settle
from logtide.sources.tables import read_table

TOP_K = 20
GRID = 64
QUERY_EVERY = 20
BLOCK_ROWS = 4096
#: Cells of each component; a byte tells them apart.
CELLS = 256
#: Relative error of a sum of products in doubles, with room to spare.
ROUNDING = 1e-11
BOUNDS_SCHEMA = "query_id long, vec_id long, low double, high double"


class Cells(NamedTuple):
    """Equal cells of whole numbers: the smallest number of the first cell, and the numbers in each."""

    first: int
    width: int


def grid_vector(vector: Column, grid: int = GRID) -> Column:
    """Each component x as floor(grid * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * grid).cast("long"))


def usable(vector: Column) -> Column:
    """Whether the vector is there and all its components are finite numbers that fit the grid."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * GRID >= F.lit(2.0**62)))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def cells_of(vectors: DataFrame) -> Cells:
    """Cells that span the components of all vectors."""
    low, high = vectors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    return Cells(0, 1) if low is None else Cells(low, (high - low) // CELLS + 1)


def approximation(cells: Cells) -> Column:
    """The cell of each component of ``vector``, as a signed byte."""
    return F.transform("vector", lambda x: (F.floor((x - F.lit(cells.first)) / F.lit(cells.width)) - CELLS // 2).cast("tinyint"))


def possible_best(queries: np.ndarray, codes: np.ndarray, own: np.ndarray, cells: Cells, k: int) -> tuple[np.ndarray, ...]:
    """Query, vector, lowest and highest possible score of all pairs that may be among a query's k best in a block.

    ``own`` says for each query which vector is the query itself, or -1.
    """
    starts = (codes.astype(np.float64) + CELLS // 2) * cells.width + cells.first
    weight = np.abs(queries).sum(axis=1)
    error = weight * (float(np.abs(starts).max()) + cells.width) * ROUNDING
    high = queries @ starts.T + ((cells.width - 1) * np.maximum(queries, 0).sum(axis=1) + error)[:, None]
    low = high - ((cells.width - 1) * weight + 2 * error)[:, None]
    asked = np.flatnonzero(own >= 0)
    high[asked, own[asked]] = low[asked, own[asked]] = -np.inf
    needed = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
    query, vector = np.nonzero((high >= needed[:, None]) & (high > -np.inf))
    return query, vector, low[query, vector], high[query, vector]


def scan(rows: DataFrame, cells: Cells, k: int) -> DataFrame:
    """Pairs of a query and a vector that the approximations cannot rule out, with their bounds.

    ``rows`` is a stored table of vec_id, vector, codes and whether a row is a query and a candidate.
    """
    queries, candidates = rows.where("is_query"), rows.where("candidate")
    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    size = F.size("vector").alias("n")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    # Block numbers are long on both sides: equal keys of two types would go to different tasks.
    left = queries.select(F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(query_blocks)).alias("q"), every(blocks).alias("c"), size, "vec_id", "vector")
    right = candidates.select(every(query_blocks).alias("q"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("c"), size, "vec_id", "codes")

    def matrix(table: pa.Table, column: str) -> np.ndarray:
        return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        if asked.num_rows and stored.num_rows:
            stored = stored.sort_by("vec_id")
            ids, codes = stored.column("vec_id").to_numpy(), matrix(stored, "codes")
            query_ids, wanted = asked.column("vec_id").to_numpy(), matrix(asked, "vector").astype(np.float64)
            at = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
            own = np.where(ids[at] == query_ids, at, -1)
            for start in range(0, len(wanted), 512):
                part = slice(start, start + 512)
                query, vector, low, high = possible_best(wanted[part], codes, own[part], cells, k)
                found.append((query_ids[start + query], ids[vector], low, high))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["query_id", "vec_id", "low", "high"])

    return left.groupBy("q", "c", "n").cogroup(right.groupBy("q", "c", "n")).applyInArrow(compare, BOUNDS_SCHEMA)


def reaching(pairs: DataFrame, k: int) -> DataFrame:
    """Of stored ``pairs`` those whose highest possible score reaches the k-th best lowest one of their query."""
    best_low = Window.partitionBy("query_id").orderBy(F.desc("low"))
    kth = pairs.select("query_id", "low", F.row_number().over(best_low).alias("place")).where(F.col("place") <= k)
    needed = kth.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("low")).otherwise(F.lit(float("-inf"))).alias("needed"))
    return pairs.join(needed, "query_id").where(F.col("high") >= F.col("needed")).select("query_id", "vec_id")


def nearest(vectors: DataFrame, is_query: Column, k: int = TOP_K) -> DataFrame:
    """The k best partners of every query row: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    ``vectors`` has (vec_id, vector of whole numbers); only vectors of one
    length are partners.  Scores must fit 64 bits.  Rows without a vector or an
    id take no part.  Of vectors that are equal only the k + 1 smallest ids can
    be in any result, so the others are no candidates; a vector that fills a
    third of the table costs nothing.  Repeated rows count once.  An empty table
    gives an empty result.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select("vec_id", "vector", is_query.alias("is_query")).distinct()
    alike = Window.partitionBy("vector").orderBy("vec_id")
    cells = cells_of(rows)
    placed = rows.withColumns({"codes": approximation(cells), "candidate": F.row_number().over(alike) <= k + 1})
    stored = settle(placed, "approximations")
    pairs = reaching(settle(scan(stored, cells, k), "possible-neighbours"), k)
    asked = stored.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    products = F.zip_with("asked", "vector", lambda a, b: a * b)
    scored = pairs.join(stored.where("candidate").select("vec_id", "vector"), "vec_id").join(asked, "query_id").select(
        "query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The closest embeddings of every twentieth one, over the whole table."""
    table = read_table(spark, folder, "embeddings")
    vector = F.when(usable(F.col("embedding")), grid_vector(F.col("embedding")))
    return nearest(table.select("vec_id", vector.alias("vector")), F.col("vec_id") % QUERY_EVERY == 0)


#: The same search in DuckDB by comparing every query with every vector, over the table ``embeddings``.
EMBEDDING_NEIGHBOURS_SQL = """
WITH grid AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM grid q JOIN grid c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 20
"""
