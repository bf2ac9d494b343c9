"""Exact deduplication of texts that differ in white space only.

Every partition reduces its documents to a sorted run of text digests with the
best document of each.  Runs then merge in rounds, a fixed number of
neighbours at a time, keeping the best document and the number of copies at
every level.  Within a round the digests are spread over all tasks, so even
the last merge is parallel, and no task ever meets more rows of one digest
than runs merge at a time, however many copies a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.rows import TEXT_KEY, keep_documents, text_key
from logtide.llm.scratch import settle
from logtide.sources.tables import read_table

#: Runs that merge into one in each round.
FAN_IN = 16
WHITE_SPACE = " \t\n\x0b\x0c\r"
IDENTITY = ["text_sha256", "second_digest"]


def without_white_space(text: Column) -> Column:
    """``text`` without the ASCII white-space characters; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256 and the text's key.

    Of equal texts the one with most characters stays, then the one with the
    smallest doc_id; a row without doc_id stays only if no other has one, and
    of repeated rows one stays.  Texts count as equal when SHA-256 and a
    second, independent digest agree.  Null texts are empty texts.  Columns
    besides doc_id and text are ignored; an empty table gives an empty result.
    """
    plain = without_white_space(F.col("text"))
    digests = settle(
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.sha2(plain.cast("binary"), 256).alias("text_sha256"),
            F.xxhash64(plain).alias("second_digest"),
            text_key(),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ).sortWithinPartitions("text_sha256"),
        "digest-runs",
    )
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    merged = digests.groupBy("run", *IDENTITY).agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
    runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
            .groupBy("run", *IDENTITY)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )
    # Written first, so that the join below can split a text with very many copies over tasks.
    groups = settle(merged.select(*IDENTITY, "best", "group_size"), "digest-groups")
    return digests.join(groups, IDENTITY).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        TEXT_KEY,
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return keep_documents(docs, find_copies(docs).where("kept"))


def corpus_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus are copies, and which of each group stays."""
    return find_copies(read_table(spark, folder, "documents")).drop(TEXT_KEY)


#: The same rule in DuckDB, over the table ``documents``.
CORPUS_COPIES_SQL = r"""
WITH plain AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents
), grouped AS (
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY bare ORDER BY length(text) DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY bare) AS group_size, bare
    FROM plain
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(bare) AS text_sha256 FROM grouped
"""
