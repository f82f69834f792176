"""A training mix with target weights over a domain-language-source tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.common import NUMBERING_SLICES, stored, token_count
from crimelens.operators.joins import broadcast_if_small
from crimelens.sources.tables import table_path

# Branch of documents whose level is NULL.
UNKNOWN = "(unknown)"

# Shares of the corpus mix. Siblings that are not named weigh 1 against them.
MIX_WEIGHTS: dict[str, dict[str, float]] = {
    "domain": {"long_form": 3.0, "short_form": 2.0, "tables": 1.0},
    "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0},
    "source": {},
}


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node among its siblings: the named one, or 1."""
    out = F.lit(1.0)
    for value, weight in weights.items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: Column, max_epochs: int) -> DataFrame:
    """Token budget of every leaf, by handing the whole budget down the tree.

    Each node divides its budget among its children by weight. A child gets no
    more than its documents give in ``max_epochs`` epochs; what it can't use
    goes to its siblings by their weights. As a node is never given more than
    its own leaves can use, a shortage is settled among siblings first and
    reaches the next level up only when all of them are full.

    ``leaves`` has one row per leaf: the ``levels`` and its ``tokens``. A leaf
    with weight 0 anywhere on its path gets nothing. Adds ``budget``.
    """
    usable = F.col("tokens").cast("double") * max_epochs
    for level in levels:
        usable = F.when(_weight(level, weights.get(level, {})) > 0, usable).otherwise(0.0)
    leaves = leaves.withColumn("__usable", usable)
    parents = leaves.groupBy().agg(budget.cast("double").alias("__given")).withColumn("__root", F.lit(0))
    for depth, level in enumerate(levels, 1):
        above, path = ["__root", *levels[: depth - 1]], ["__root", *levels[:depth]]
        nodes = (
            leaves.withColumn("__root", F.lit(0))
            .groupBy(*path)
            .agg(F.sum("__usable").alias("__cap"))
            .withColumn("__weight", _weight(level, weights.get(level, {})))
            .withColumn("__full_at", F.when(F.col("__weight") > 0, F.col("__cap") / F.col("__weight")).otherwise(0.0))
            .join(parents, above)
        )
        # Children fill up in the order of __full_at; those before the first that stays below its cap are full.
        order = Window.partitionBy(*above).orderBy("__full_at", level)
        filled = F.coalesce(F.sum("__cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("__weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        everyone = Window.partitionBy(*above)
        full = F.col("__filled") + F.col("__full_at") * F.col("__open_weight") <= F.col("__given")
        parents = (
            nodes.withColumn("__filled", filled)
            .withColumn("__open_weight", open_weight)
            .withColumn("__full", full)
            .withColumn("__rest", F.col("__given") - F.coalesce(F.sum(F.when(F.col("__full"), F.col("__cap"))).over(everyone), F.lit(0.0)))
            .withColumn("__open", F.sum(F.when(~F.col("__full"), F.col("__weight"))).over(everyone))
            .withColumn("__share", F.when(F.col("__full"), F.col("__cap")).otherwise(F.col("__rest") * F.col("__weight") / F.col("__open")))
            .select(*path, F.col("__share").alias("__given"))
        )
    return parents.select(*levels, F.col("__given").alias("budget")).join(leaves.drop("__usable"), list(levels))


def mix_to_weights(
    docs: DataFrame,
    levels: Mapping[str, Column],
    tokens: Column,
    weights: Mapping[str, Mapping[str, float]],
    budget_tokens: int | None = None,
    max_epochs: int = 2,
    seed: int = 17,
    id_col: str = "doc_id",
) -> DataFrame:
    """How often each document enters a mix of ``budget_tokens`` with the target ``weights``.

    ``levels`` names the tree from the top down; ``weights`` gives each level's
    values their weight among siblings. ``leaf_budgets`` settles each leaf's
    tokens (all tokens of the table when no budget is given). A leaf then runs
    through whole epochs of its documents; the epoch in which the budget ends
    is ordered by a seeded hash and used up to the document that reaches it, so
    a leaf exceeds its budget by less than one document.

    Only the leaves' sums are ranked as a whole. Running sums over documents are
    taken in slices of a leaf, so a source with a third of all rows is spread
    over many tasks.

    NULL levels form the branch ``(unknown)``. Documents without tokens are
    used once per whole epoch. Repeated rows count one by one. An empty table
    gives an empty result.

    Returns one row per document, left-out ones too: ``doc_id``, the levels,
    ``n_tokens`` and ``copies``, the number of times it is used.
    """
    names = list(levels)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            *[F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for n, c in levels.items()],
            F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"),
        ),
        "mixing",
    )
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    budget = F.lit(budget_tokens) if budget_tokens is not None else F.sum("tokens")
    plan = leaf_budgets(leaves, names, weights, budget, max_epochs).select(
        *names,
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).alias("epochs"),
        "budget",
        "tokens",
    )
    plan = stored(plan.withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0))), "mix-plan")
    keys = [*names, "__slice"]
    ordered = (
        rows.join(broadcast_if_small(plan.select(*names, "epochs", "rest")), names)
        .withColumn("__order", F.xxhash64(F.lit(seed), "epochs", "doc_id"))
        .withColumn("__slice", F.pmod(F.shiftright("__order", 40), F.lit(NUMBERING_SLICES)).cast("int"))
    )
    before = Window.partitionBy(*names).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy(*keys)
        .agg(F.sum("n_tokens").alias("__tokens"))
        .select(*keys, F.coalesce(F.sum("__tokens").over(before), F.lit(0)).alias("__start"))
    )
    earlier = Window.partitionBy(*keys).orderBy("__order", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("__within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
        .join(starts, keys)
        .withColumn("__more", (F.col("__start") + F.col("__within") < F.floor("rest")).cast("long"))
        .select("doc_id", *names, "n_tokens", (F.col("epochs") + F.col("__more")).cast("long").alias("copies"))
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The corpus mix: domain by form and length, then language, then source, under ``MIX_WEIGHTS``."""
    domain = (
        F.when(F.contains(F.col("text"), F.lit(" | ")), "tables")
        .when(F.length("text") >= 4000, "long_form")
        .otherwise("short_form")
    )
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mix_to_weights(docs, levels, token_count(F.col("text")), MIX_WEIGHTS)


def mix_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """How often each row of the ``documents`` table enters the corpus mix."""
    return mix_documents(spark.read.parquet(table_path(base, "documents")))
