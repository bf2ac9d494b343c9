"""How far the sources of a language differ in their words.

Terms are counted per language and source inside tasks, as sorted numbers;
Spark adds the counts up.  Each source then has a smoothed share for every
term that its language keeps.  Two sources differ by the sum of squared
differences of shares relative to the other's; a source's own terms are those
with a larger share than in the whole language.  All arithmetic is on whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.scratch import settle
from logtide.llm.terms import LETTERS, bounded_batches, cut_terms, sorted_runs
from logtide.sources.tables import read_table

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SHARE_SCALE = 1_000_000_000
#: Counts (terms times sources) that one task compares, about, and those it holds as a table at a time.
TASK_CELLS = 500_000
TABLE_CELLS = 250_000
COUNTS_SCHEMA = "lang string, source string, term string, n long, n_docs long"
PARTS_SCHEMA = "source string, part string, item string, value long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, language, source and term: occurrences and documents; each group also has a row without term."""
    for batch in bounded_batches(batches):
        lang, source, text = (batch.column(i) for i in range(3))
        pairs = pa.table({"lang": lang, "source": source, "row": np.arange(len(batch))})
        first_rows = pairs.group_by(["lang", "source"]).aggregate([("row", "min")])
        numbered = first_rows.append_column("number", pa.array(np.arange(len(first_rows))))
        joined = pairs.join(numbered, ["lang", "source"]).sort_by("row")
        group_of_row = joined.column("number").to_numpy()
        names = [first_rows.column("lang").combine_chunks(), first_rows.column("source").combine_chunks()]

        def rows(groups, terms, n, n_docs, names=names):
            return pa.RecordBatch.from_arrays(
                [pc.take(names[0], pa.array(groups)), pc.take(names[1], pa.array(groups)), terms, pa.array(n), pa.array(n_docs)],
                names=["lang", "source", "term", "n", "n_docs"],
            )

        count = len(first_rows)
        none = np.zeros(count, dtype=np.int64)
        yield rows(np.arange(count), pa.nulls(count, pa.string()), none, none)
        terms = cut_terms(text, LETTERS)
        groups = group_of_row[terms.rows]
        for order, begins, _ in sorted_runs(terms, groups):
            if len(order):
                new_row = np.ones(len(order), dtype=np.int64)
                new_row[1:] = terms.rows[order][1:] != terms.rows[order][:-1]
                new_row[begins] = 1
                chosen = order[begins]
                yield rows(groups[chosen], terms.text(chosen), np.diff(np.append(begins, len(order))), np.add.reduceat(new_row, begins))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / total), three digits at a time so that no product leaves 64 bits."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        digits = rest // total
        share, rest = share * 1000 + digits, rest - digits * total
    return share + 1


def compare_sources(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """The part that some terms of one language have in each pair of its sources, and the candidates for top terms."""
    names = sources.column("source")
    totals = sources.column("total").to_numpy()
    lang_total = sources.column("lang_total")[0].as_py()
    place = {name: at for at, name in enumerate(names.to_pylist())}
    pairs = np.zeros((len(names), len(names)), dtype=np.int64)
    found = []
    step = max(1, TABLE_CELLS // len(names))
    for first in range(0, len(terms), step):
        part = terms.slice(first, step)
        entries = part.column("entries").combine_chunks()
        within = np.repeat(np.arange(len(part)), pc.list_value_length(entries).to_numpy(zero_copy_only=False))
        flat = entries.flatten()
        counts = np.zeros((len(part), len(names)), dtype=np.int64)
        counts[within, [place[name] for name in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
        share = shares(counts, totals)
        for at in range(len(names)):
            apart = share[:, at : at + 1] - share
            pairs[at] += (apart * apart // share).sum(axis=0)
        usual = shares(counts.sum(axis=1), np.int64(lang_total))[:, None]
        above = np.where((counts > 0) & (share > usual), (share - usual) ** 2 // usual, -1)
        for at in range(len(names)):
            values = above[:, at]
            least = np.partition(values, -TOP_TERMS)[-TOP_TERMS] if len(values) > TOP_TERMS else 0
            chosen = np.flatnonzero(values >= max(least, 0))
            found.append(pa.table({"at": np.full(len(chosen), at), "item": part.column("term").take(pa.array(chosen)), "value": values[chosen]}))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    parts = [pa.table({"source": names.take(pa.array(one)), "part": ["pair"] * len(one), "item": names.take(pa.array(other)), "value": pairs[one, other]})]
    if found:
        tops = pa.concat_tables(found)
        parts.append(pa.table({"source": names.take(tops.column("at")), "part": ["term"] * len(tops), "item": tops.column("item"), "value": tops.column("value")}))
    schema = pa.schema([("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    merged = pa.concat_tables([part.cast(schema) for part in parts])
    return pa.table([pa.array([key[0].as_py()] * len(merged), pa.string()), *merged.columns], names=["lang", *schema.names])


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per language and source of ``docs`` (text, lang, source): its distance to each other source and its own terms.

    Columns: lang, source, part ('pair' or 'term'), item (the other source or
    the term), value and rank.  A language keeps the terms in at least
    ``least_documents`` of its documents; term rows end at rank 200.  Null
    text, lang and source count as empty, and repeated rows count each time.
    A group without terms is compared too; a language without kept terms has
    distances of 0; an empty table gives an empty result.  Other columns are
    ignored.  Work on pairs grows with the square of a language's sources,
    as the number of its pair rows does.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = named.mapInArrow(count_terms, COUNTS_SCHEMA).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    terms = settle(
        counted.groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("entries"))
        .where(F.col("term").isNull() | (F.col("n_docs") >= least_documents))
        .drop("n_docs"),
        "kept-terms",
    )
    groups = terms.select("lang", "term", F.inline("entries")).groupBy("lang", "source").agg(F.sum("n").alias("count"))
    of_lang = terms.groupBy("lang").agg(F.count("term").alias("kept"))
    every = Window.partitionBy("lang")  # one row per source
    sources = settle(
        groups.join(of_lang, "lang").select(
            "lang", "source",
            (F.col("count") + F.col("kept")).alias("total"),
            (F.sum("count").over(every) + F.col("kept")).alias("lang_total"),
            F.greatest(F.ceil(F.col("kept") * F.count(F.lit(1)).over(every) / TASK_CELLS), F.lit(1)).alias("tasks"),
        ),
        "source-totals",
    )
    tasks = sources.groupBy("lang").agg(F.max("tasks").alias("tasks"))
    dealt = terms.where(F.col("term").isNotNull()).join(tasks, "lang").withColumn("task", F.pmod(F.xxhash64("term"), "tasks"))
    told = sources.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    compared = dealt.groupBy("lang", "task").cogroup(told.groupBy("lang", "task")).applyInArrow(compare_sources, f"lang string, {PARTS_SCHEMA}")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def corpus_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, over the whole corpus."""
    return audit_sources(read_table(spark, folder, "documents"))


#: The same in DuckDB, over the table ``documents``.
CORPUS_SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
seen AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM seen GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
of_source AS (SELECT lang, source, term, count(*) AS n FROM seen SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
    SELECT lang, source, term, kept.n AS lang_n, coalesce(of_source.n, 0) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN of_source USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
        1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p,
        1 + (1000000000::HUGEINT * (lang_n + 1)) // (sum(lang_n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS usual
    FROM cells),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
        LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
        LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    WHERE x.term IS NULL OR y.term IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - usual) * (p - usual) // usual FROM shares WHERE n > 0 AND p > usual)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""
