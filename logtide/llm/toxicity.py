"""Toxic documents, found by a sparse linear model over words and word pairs.

Features are hashed words, neighbouring pairs and pairs with one word between.
The model is logistic regression trained by FTRL-proximal: each coordinate has
its own learning rate, and weights without steady evidence stay exactly zero.
What is left is a short list of weights that every task can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.tables import read_table

#: Each feature is one of this many coordinates; bounds the model at 4 MB.
DIMENSIONS = 1 << 20
BIAS = 0
THRESHOLD = 0.3

#: Labelled documents that the model is fitted on, about, and those that one task fits.
TRAINING_DOCUMENTS = 24_000
PART_DOCUMENTS = 6_000
#: Labelled documents of each kind below which no model is fitted.
LEAST_EXAMPLES = 5
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.0

#: ASCII other than letters and digits parts words.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
SHIFT = np.uint64(64 - DIMENSIONS.bit_length() + 1)


def features(text: str | None) -> np.ndarray:
    """Coordinates of all words, pairs and skip pairs of ``text``, repeats included, and the bias."""
    words = (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES).split()
    h = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words)) + np.uint64(1)
    first = h * MIX[0]
    pairs = first[:-1] ^ (h[1:] * MIX[1])
    skips = first[:-2] ^ (h[2:] * MIX[2])
    return np.concatenate([[np.uint64(BIAS)], first >> SHIFT, (pairs * MIX[0]) >> SHIFT, (skips * MIX[0]) >> SHIFT]).astype(np.int64)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(examples: Iterable[tuple[str | None, int]]) -> np.ndarray:
    """Weights after a few passes of FTRL-proximal over (text, 0 or 1).

    The bias starts at the base rate and is never shrunk, so a text without
    telling words scores as the examples do on average.
    """
    data = [(np.unique(features(text)), label) for text, label in examples]
    toxic = sum(label for _, label in data)
    base = np.log((toxic + 0.5) / (len(data) - toxic + 0.5))
    z, n, limits = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), np.full(DIMENSIONS, L1)
    limits[BIAS] = 0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - limits[at], 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(data)):
            at, label = data[i]
            w = weights(at)
            slope = sigmoid(base + w.sum()) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    final = weights(slice(None))
    final[BIAS] += base
    return final


def train(labelled: DataFrame, parts: int) -> np.ndarray:
    """Weights fitted on ``labelled`` (doc_id, text, toxic): ``parts`` are fitted in parallel and averaged."""

    def fit_part(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights = fit(zip(table.column("text").to_pylist(), table.column("toxic").to_pylist()))
        at = np.flatnonzero(weights)
        return pa.table({"coordinate": at, "weight": weights[at]})

    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    fitted = labelled.groupBy(part.alias("part")).applyInArrow(fit_part, "coordinate long, weight double")
    # At most DIMENSIONS rows, by construction; in practice some thousand.
    means = fitted.groupBy("coordinate").agg((F.sum("weight") / parts).alias("weight")).toArrow()
    weights = np.zeros(DIMENSIONS, dtype=np.float32)
    weights[means.column("coordinate").to_numpy()] = means.column("weight").to_numpy()
    return weights


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in four, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def training_rows(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[DataFrame, int] | None:
    """A bounded, repeatable sample of labelled documents outside the held-out quarter, and the parts to fit it in.

    None if there are too few toxic or too few other documents to learn from.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    of_kind = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if min(of_kind.get(0, 0), of_kind.get(1, 0)) < LEAST_EXAMPLES:
        return None
    count = sum(of_kind.values())
    share = min(1.0, documents / max(1, count))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 62)) < int(share * (1 << 62)))
    # About ``documents`` rows of two numbers at most, so they fit every task and the texts need no shuffle.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows, max(1, -(-min(count, documents) // PART_DOCUMENTS))


def scorer(spark: SparkSession, weights: np.ndarray):
    """A column function from text to the probability of being toxic.  Null and empty texts get about the base rate."""
    at = np.flatnonzero(weights)
    model = spark.sparkContext.broadcast((at, weights[at]))
    held: list[np.ndarray] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not held:
            table = np.zeros(DIMENSIONS, dtype=np.float32)
            table[model.value[0]] = model.value[1]
            held.append(table)
        table, scores = held[0], []
        for text in texts:
            found = features(text)
            found = np.unique(found[table[found] != 0])
            scores.append(sigmoid(table[found].sum(dtype=np.float64)))
        return pd.Series(scores, dtype="float64")

    return score


def text_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The toxicity of the ``text`` column, from 0 to 1, learned from ``labels``; 0 if they are too few to learn from."""
    rows = training_rows(docs, labels)
    return F.lit(0.0) if rows is None else scorer(docs.sparkSession, train(*rows))("text")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1 learned from ``labels`` (doc_id, toxic).

    Only texts are scored; labels of the held-out quarter are never read.
    Null labels are no labels.  With fewer than five toxic or five other
    labelled documents nothing can be learned and every score is 0.  A column
    ``score`` of ``docs`` is replaced.  Repeated rows are scored alike and an
    empty table gives an empty result.
    """
    return docs.withColumn("score", text_score(docs, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score at or above the threshold."""
    return docs.where(text_score(docs, labels) < THRESHOLD)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity_scores(docs, read_table(spark, folder, "labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
