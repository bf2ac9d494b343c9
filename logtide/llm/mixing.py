"""A training mix that meets target weights for domains, languages and sources.

Targets form a tree: the budget of tokens is divided among domains, each
domain's among its languages, each language's among its sources.  A branch
that has fewer tokens than its share takes what it has, and the shortage goes
to its siblings; only what they cannot take either goes to the branches above.
Each leaf then takes whole passes over its documents (epochs), and of the last
pass the first documents until its tokens are reached.  Every epoch has a
seeded order of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.rows import TEXT_KEY, keep_documents, text_key, with_running_total
from logtide.llm.scratch import settle
from logtide.llm.token_counts import token_counter
from logtide.sources.tables import read_table

LEVELS = ["domain", "lang", "source"]
Path = tuple[str | None, ...]

#: The bulk crawl against everything else, then languages.
CRAWL_SOURCE = "src0"
CORPUS_WEIGHTS: dict[Path, float] = {
    ("selected",): 0.75,
    ("crawl",): 0.25,
    **{(domain, lang): w for domain in ("selected", "crawl") for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))},
}
#: The mix has this share of the corpus's tokens.
CORPUS_SHARE = 0.8
SEED = 17


def divide(budget: float, children: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """``budget`` over siblings by weight, none above what it has (``children``); shortages go to the others.

    A child that ``weights`` does not name weighs 1, but no more than the least of its named siblings.
    """
    shares, open_ = {}, dict(children)
    unlisted = min([1.0, *(weights[child] for child in children if weights.get(child))])
    while open_:
        total = sum(weights.get(child, unlisted) for child in open_)
        offered = {child: budget * weights.get(child, unlisted) / total if total else 0.0 for child in open_}
        short = {child: has for child, has in open_.items() if has <= offered[child]}
        if not short:
            return shares | offered
        shares |= short
        budget -= sum(short.values())
        open_ = {child: has for child, has in open_.items() if child not in short}
    return shares


def leaf_budgets(supply: Mapping[Path, int], weights: Mapping[Path, float], budget: float, epochs: int) -> dict[Path, float]:
    """Tokens that each leaf of the tree gives, from the tokens that it has."""
    if not supply:
        return {}
    depth = len(next(iter(supply)))
    held: list[defaultdict[Path, float]] = [defaultdict(float) for _ in range(depth + 1)]
    for leaf, tokens in supply.items():
        for level in range(depth + 1):
            held[level][leaf[:level]] += tokens * epochs
    given = {(): min(budget, held[0][()])}
    for level in range(1, depth + 1):
        below, children = {}, defaultdict(dict)
        for child, has in held[level].items():
            children[child[:-1]][child] = has
        for parent, share in given.items():
            below |= divide(share, children[parent], weights)
        given = below
    return given


def mix_documents(counted: DataFrame, weights: Mapping[Path, float], budget: float, epochs: int = 1, seed: int = SEED) -> DataFrame:
    """The rows of ``counted`` (doc_id, n_tokens and the columns of LEVELS) that form the mix, with their ``epoch`` and ``position``.

    A document comes once for each pass that takes it; an epoch is read by
    ascending ``position``, a number without further meaning.  A leaf goes over its
    tokens by less than one document.  Null levels are a branch of their own;
    documents without tokens come along with the others of their leaf.
    Repeated rows are separate documents; other columns are kept; an empty
    table gives an empty mix.  ``counted`` should be a stored table.
    """
    spark = counted.sparkSession
    # One row per leaf: as many as there are sources and languages, not documents.
    leaves = counted.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")).collect()
    supply = {tuple(row[level] for level in LEVELS): row["tokens"] for row in leaves}
    given = leaf_budgets(supply, weights, budget, epochs)
    plan = []
    for leaf, tokens in given.items():
        whole = epochs if supply[leaf] == 0 else int(tokens // supply[leaf])
        plan.append((*leaf, whole, tokens - whole * supply[leaf]))
    budgets = spark.createDataFrame(plan, ", ".join(f"{level} string" for level in LEVELS) + ", _whole int, _rest double")

    named_by = [c for c in ("doc_id", TEXT_KEY) if c in counted.columns]

    def position(epoch: Column) -> Column:
        return F.xxhash64(*named_by, F.lit(seed), epoch.cast("int"))

    same = F.lit(True)
    for level in LEVELS:
        same &= counted[level].eqNullSafe(budgets[level])
    planned = counted.join(budgets, same).select(*[counted[c] for c in counted.columns], "_whole", "_rest")
    last = position(F.col("_whole") + 1)
    placed = with_running_total(planned, LEVELS, last, F.col("n_tokens"), sum(row["rows"] for row in leaves), "_before")
    passes = F.col("_whole") + (F.col("_before") < F.col("_rest")).cast("int")
    taken = placed.select(*counted.columns, passes.alias("_passes")).where(F.col("_passes") > 0)
    epochs_of = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_passes")))).drop("_passes")
    return epochs_of.withColumn("position", position(F.col("epoch")))


def source_domain(source: Column) -> Column:
    """The branch that a source belongs to."""
    return F.when(source == CRAWL_SOURCE, "crawl").otherwise("selected")


def corpus_mix(docs: DataFrame, epochs: int, tokenizers: str | None = None) -> DataFrame:
    """The mix of ``docs`` under the corpus's weights."""
    count = token_counter(tokenizers=tokenizers)
    columns = ["doc_id", text_key(), source_domain(F.col("source")).alias("domain"), "lang", "source", count("text").alias("n_tokens")]
    counted = settle(docs.select(*columns), "counted")
    total = counted.agg(F.sum("n_tokens")).first()[0] or 0
    return mix_documents(counted, CORPUS_WEIGHTS, CORPUS_SHARE * total, epochs)


def keep_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each once."""
    return keep_documents(docs, corpus_mix(docs, epochs=1))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole corpus; small languages are read up to twice."""
    return corpus_mix(read_table(spark, folder, "documents"), epochs=2).drop(TEXT_KEY)
