"""Language of each document by a string kernel.

Two texts are alike by the share of character n-grams, of several lengths,
that occur in both (how often does not matter).  Kernel ridge regression, one
language against the rest, is fitted on a bounded sample with a few documents
of each language as landmarks (the Nystroem method).  A text's kernel values
times the fitted coefficients is a product of three matrices: presence of
n-grams, landmarks, coefficients.  The last two are multiplied once, so
scoring is one small matrix product per batch of documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.toxicity import held_out
from logtide.sources.tables import read_table

NGRAM_LENGTHS = (2, 3, 4)
DIMENSIONS = 1 << 15
UNKNOWN = "und"

#: The sample: labelled documents and landmarks per language, and of all languages together.  With very many
#: languages each one gets fewer, but at least one.
TRAINING_PER_LANGUAGE, TRAINING_DOCUMENTS = 500, 20_000
LANDMARKS_PER_LANGUAGE, LANDMARKS = 40, 2_000
RIDGE = 1e-2
BATCH_TEXTS = 64
#: Languages whose counts are told to every task, some MB at most; with more of them texts are joined by shuffle.
TOLD_LANGUAGES = 100_000


class Model(NamedTuple):
    """Learned languages and, for each n-gram coordinate, its part in each language's score."""

    languages: list[str]
    weights: np.ndarray


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: its n-grams as a vector of length one."""
    rows = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in zip(rows, texts):
        data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
        code = data
        for n in range(2, max(NGRAM_LENGTHS) + 1):
            code = code[:-1] * np.uint32(0x01000193) + data[n - 1 :]
            if n in NGRAM_LENGTHS:
                row[((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], languages: list[str], landmarks: list[str]) -> Model:
    """Kernel ridge regression on ``texts`` through ``landmarks``."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((DIMENSIONS, 0), dtype=np.float32))
    marks = np.concatenate([presence(landmarks[i : i + BATCH_TEXTS]) for i in range(0, len(landmarks), BATCH_TEXTS)])
    kernel = np.concatenate([presence(texts[i : i + BATCH_TEXTS]) @ marks.T for i in range(0, len(texts), BATCH_TEXTS)]).astype(np.float64)
    targets = np.array([[language == name for name in names] for language in languages], dtype=np.float64)
    each = 1 / targets.sum(axis=0)[targets.argmax(axis=1)]  # languages weigh the same, however many texts they have
    among = (marks @ marks.T).astype(np.float64)
    left = kernel.T @ (kernel * each[:, None]) + RIDGE * (among + np.eye(len(among)) * 1e-3)
    coefficients = np.linalg.solve(left, kernel.T @ (targets * each[:, None]))
    return Model(names, marks.T @ coefficients.astype(np.float32))


def train(docs: DataFrame) -> Model:
    """Model of the languages in ``docs`` (doc_id, text, lang) outside the held-out quarter."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    counts = known.groupBy("lang").count()
    languages = max(1, counts.count())
    counts = F.broadcast(counts) if languages <= TOLD_LANGUAGES else counts
    texts = min(TRAINING_PER_LANGUAGE, max(1, TRAINING_DOCUMENTS // languages))
    landmarks = min(LANDMARKS_PER_LANGUAGE, max(1, LANDMARKS // languages))
    # Twice the wanted number and some more, so that hardly any language falls short.
    share = F.least(F.lit(1.0), F.lit(2.0 * texts + 50) / F.col("count"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("lang")), F.lit(1 << 52))
    few = known.select("doc_id", "text", "lang", drawn.alias("drawn")).join(counts, "lang").where(F.col("drawn") < share * (1 << 52))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "doc_id", "text"))
    sample = few.select("lang", "text", place.alias("place")).where(F.col("place") <= texts).orderBy("lang", "place").collect()
    marks = [row["text"] for row in sample if row["place"] <= landmarks]
    return fit([row["text"] for row in sample], [row["lang"] for row in sample], marks)


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything when no language was learned.  Only the text is looked at.
    Repeated rows are predicted alike; columns of these two names are
    replaced; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, weights = shared.value
        best, scores = [], []
        for start in range(0, len(texts), BATCH_TEXTS):
            values = presence(texts.iloc[start : start + BATCH_TEXTS].tolist()) @ weights
            best += [names[i] for i in values.argmax(axis=1)]
            scores += np.clip(values.max(axis=1), 0, 1).tolist()
        return pd.DataFrame({"lang": best, "score": scores})

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = docs.withColumns({"_readable": readable, "_guess": predict("text")})
    return guess.select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")],
        F.when(F.col("_readable"), F.col("_guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_readable"), F.col("_guess.score")).otherwise(0.0).alias("score"),
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the corpus, learned from its own language tags."""
    docs = read_table(spark, folder, "documents")
    guessed = predict_languages(docs.select("doc_id", "text"), train(docs))
    return guessed.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
