"""Intermediate tables in the cluster's shared folder, so that later steps never redo the work before them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logtide.workspace import checkpoint_root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/logtide-llm/{name}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Cuts the lineage: a lost executor costs a reread of shared files, not a
    recomputation, and a table used twice is computed once.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
