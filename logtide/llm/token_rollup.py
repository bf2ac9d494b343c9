"""Token totals of a growing corpus, kept current by its changes alone.

A batch of changes adds signed entries: a new document counts plus its
tokens, a deleted one minus what it had counted, a revised one both.  Totals
by source, language and tokenizer version are sums of entries, so no batch
rereads the corpus.  A batch takes effect in one rename; applying it again, or
after a crash half-way, changes nothing more.

Layout of the store folder: ``entries/attempt=<attempt>`` has the entries of
each try, in buckets of documents, so that a small batch reads few of them;
``commits/<batch>`` has the sums of a finished batch and the try that it stands
on; ``merges/<attempt>`` names the tries whose entries that one replaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.token_counts import ENCODERS, token_counter

GROUP = ["source", "lang", "tokenizer"]
ENTRY_SCHEMA = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
MERGE_SCHEMA = "replaced string, attempt string"
#: Folders that the entries of a try are spread over by document; part of the store's layout.
BUCKETS = 256
COMMIT_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"


def bucket_of(doc_id: str) -> Column:
    """The bucket of a document."""
    return F.pmod(F.xxhash64(doc_id), F.lit(BUCKETS)).cast("int")


def net(entries: DataFrame) -> DataFrame:
    """What is left of signed ``entries`` by document and group."""
    sums = entries.groupBy("doc_id", *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 OR tokens != 0")


class TokenRollup:
    """The totals in one folder.  One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, store: str, versions: Sequence[str] = tuple(ENCODERS), tokenizers: str | None = None):
        self.spark, self.store, self.versions, self.tokenizers = spark, store.rstrip("/"), versions, tokenizers
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def finished(self, kind: str, schema: str) -> DataFrame:
        """All rows that finished batches or merges left."""
        if not self.files.exists(self.path(f"{self.store}/{kind}")):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{self.store}/{kind}")

    def finish(self, rows: DataFrame, kind: str, name: str, attempt: str) -> None:
        """Puts few ``rows`` in place in one rename."""
        rows.coalesce(1).write.parquet(f"{self.store}/prepared/{attempt}")
        self.files.mkdirs(self.path(f"{self.store}/{kind}"))
        if not self.files.rename(self.path(f"{self.store}/prepared/{attempt}"), self.path(f"{self.store}/{kind}/{name}")):
            raise OSError(f"could not finish {name} in {self.store}/{kind}")

    def attempts(self) -> list[str]:
        """The tries whose entries count: one name for each batch since the last merge."""
        batches = self.finished("commits", COMMIT_SCHEMA).select("attempt").distinct().collect()
        merges = self.finished("merges", MERGE_SCHEMA).collect()
        return sorted({row["attempt"] for row in [*batches, *merges]} - {row["replaced"] for row in merges})

    def entries(self, attempts: Sequence[str]) -> DataFrame:
        """The entries of ``attempts``, with their bucket."""
        schema = f"{ENTRY_SCHEMA}, bucket int"
        if not attempts:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("basePath", f"{self.store}/entries")
        return stored.parquet(*[f"{self.store}/entries/attempt={attempt}" for attempt in attempts]).drop("attempt")

    def write_entries(self, entries: DataFrame, attempt: str) -> None:
        """Rebalancing splits large buckets and joins small ones, so files are neither huge nor many."""
        placed = entries.withColumn("bucket", bucket_of("doc_id")).hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(f"{self.store}/entries/attempt={attempt}")

    def merge_entries(self) -> None:
        """Replaces the entries of all batches so far by one for each document that is left; totals stay as they are.

        Worth it after many batches.  The replaced folders are no longer read
        and may be deleted.
        """
        replaced = self.attempts()
        if len(replaced) < 2:
            return
        attempt = f"merge-{uuid.uuid4().hex[:12]}"
        self.write_entries(net(self.entries(replaced).where(F.col("doc_id").isNotNull())), attempt)
        self.finish(self.spark.createDataFrame([(name, attempt) for name in replaced], MERGE_SCHEMA), "merges", attempt, attempt)

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Applies ``changes`` (doc_id, source, lang, text, deleted) under the name ``batch``; False if that was done before.

        Each row that is not deleted states a document as it is from now on;
        whatever earlier batches counted for the ids of the batch is taken
        back.  Deleting an unknown id changes nothing.  Null texts are empty,
        null sources and languages groups of their own.  Of several rows that
        state the same id the one with most tokens counts.  Rows without doc_id
        all count but can't be revised later.  An empty batch is fine.
        """
        done = f"{self.store}/commits/{batch}"
        if self.files.exists(self.path(done)):
            return False
        attempt = f"{batch}-{uuid.uuid4().hex[:12]}"
        current = changes.where(~F.coalesce("deleted", F.lit(False)))
        counts = [F.struct(F.lit(v).alias("tokenizer"), token_counter(v, self.tokenizers)("text").alias("tokens")) for v in self.versions]
        counted = current.select("doc_id", "source", "lang", F.array(*counts).alias("counts"))
        stated = F.struct("counts", "source", "lang")
        added = (
            counted.groupBy("doc_id", F.when(F.col("doc_id").isNull(), stated).alias("unnamed"))
            .agg(F.max(stated).alias("stated"), F.when(F.col("doc_id").isNull(), F.count(F.lit(1))).otherwise(1).alias("documents"))
            .select("doc_id", "stated.source", "stated.lang", "documents", F.explode("stated.counts").alias("n"))
            .select("doc_id", "source", "lang", "n.tokenizer", "documents", (F.col("n.tokens") * F.col("documents")).alias("tokens"))
        )
        touched = changes.where(F.col("doc_id").isNotNull()).select("doc_id", bucket_of("doc_id").alias("bucket")).distinct()
        earlier = self.attempts()
        # At most BUCKETS numbers; the scan skips the other folders.
        buckets = [row["bucket"] for row in touched.select("bucket").distinct().collect()] if earlier else []
        known = self.entries(earlier).where(F.col("bucket").isin(buckets)).join(touched.select("doc_id"), "doc_id", "left_semi")
        taken_back = net(known).withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
        self.write_entries(added.unionByName(taken_back), attempt)
        # Few rows: one per source, language and version of the batch.
        sums = self.entries([attempt]).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        self.finish(sums.withColumn("attempt", F.lit(attempt)), "commits", batch, attempt)
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of the corpus as it is now."""
        sums = self.finished("commits", COMMIT_SCHEMA).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0")
