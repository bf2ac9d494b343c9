"""From a raw corpus to packed training sequences.

Stages run in order; each one's result is stored as Parquet and read again as
the next one's documents.  A run that is given a folder keeps its stages there:
started again after a failure, it goes on after the last finished one.

Every stage takes null, empty and repeated rows and an empty table.  Without
labels no document counts as toxic.  Different texts under one doc_id are
documents of their own, and of rows with the same id and text one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.exact_dedup import drop_copies
from logtide.llm.mixing import keep_mix
from logtide.llm.packing import pack_documents
from logtide.llm.scratch import fresh_folder
from logtide.llm.simhash import drop_near_duplicates
from logtide.llm.toxicity import drop_toxic
from logtide.sources.tables import is_stored, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out toxic documents."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents so that domains, languages and sources have their target weights."""
    return keep_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document in training sequences, with its token ids; ``packing.build_sequences`` joins them."""
    return pack_documents(docs, with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; those that ``folder`` holds complete are not run again."""
    folder = folder or fresh_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stored = f"{folder}/{name.replace(' ', '-')}"
        if not is_stored(spark, f"{stored}/_SUCCESS"):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
