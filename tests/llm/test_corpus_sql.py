"""Corpus jobs with a plain SQL statement, against DuckDB on the small tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from logtide.llm import exact_dedup, ranked_search, source_audit, url_rules, vector_search

CASES = [
    ("documents benchmark", ranked_search.benchmark_matches, ranked_search.BENCHMARK_MATCHES_SQL),
    ("documents", source_audit.corpus_source_audit, source_audit.CORPUS_SOURCE_AUDIT_SQL),
    ("documents", exact_dedup.corpus_copies, exact_dedup.CORPUS_COPIES_SQL),
    ("embeddings", vector_search.embedding_neighbours, vector_search.EMBEDDING_NEIGHBOURS_SQL),
    ("pages", url_rules.page_url_verdicts, url_rules.PAGE_URL_VERDICTS_SQL),
]


@pytest.mark.parametrize(("tables", "job", "sql"), CASES, ids=[case[1].__name__ for case in CASES])
def test_matches_reference_sql(spark, small_dir, tables, job, sql):
    database = duckdb.connect()
    for table in tables.split():
        database.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    want, got = database.execute(sql), job(spark, small_dir)
    assert got.columns == [column[0] for column in want.description]
    assert Counter(map(tuple, got.collect())) == Counter(want.fetchall())
