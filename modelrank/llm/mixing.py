"""Mix sources to target weights under a token budget.

Sources are the leaves of a tree, for example domain, language, source.  The budget is
passed down from the root by weight.  A node that holds too few tokens for its share leaves
the rest to its siblings; only what all of them together cannot take goes to the siblings of
their parent.  Each leaf then gives whole epochs of its documents, and of one more epoch the
first documents in a seeded order.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import hash_position, packed, running_totals, unpacked, whole_text
from modelrank.operators.joins import broadcast_if_small


def _weight(names: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """Weight of the node that the columns ``names`` lead to; 1 where none is given."""
    own = {path: w for path, w in weights.items() if len(path) == len(names)}
    if not own:
        return F.lit(1.0)
    table = F.create_map(*chain(*[(F.array(*map(F.lit, path)), F.lit(float(w))) for path, w in own.items()]))
    return F.coalesce(F.try_element_at(table, F.array(*names)), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, names: list[str], weights: dict[tuple[str, ...], float], budget: Column) -> DataFrame:
    """Share ``budget`` among ``leaves`` (columns ``names`` and ``limit``, the most each can give).

    ``budget`` is computed from the column ``all``, the sum of all limits, and bounded by it.
    """
    usable = F.col("limit")
    for k in range(1, len(names) + 1):
        usable = F.when(_weight(names[:k], weights) > 0, usable).otherwise(0)
    leaves = leaves.withColumn("limit", usable)
    shares = leaves.agg(F.sum("limit").alias("all")).select(F.least(budget, F.col("all")).cast("double").alias("share"))
    for k in range(1, len(names) + 1):
        nodes = leaves.groupBy(*names[:k]).agg(F.sum("limit").alias("limit")).withColumn("weight", _weight(names[:k], weights))
        nodes = nodes.join(shares, names[:k - 1]) if k > 1 else nodes.join(F.broadcast(shares))
        # By rising limit per weight, a node is full if even the siblings after it, all given
        # the same tokens per weight, would get at least its limit.
        siblings = Window.partitionBy(*[F.col(n) for n in names[:k - 1]] or [F.lit(0)])
        rising = siblings.orderBy(F.col("limit") / F.nullif("weight", F.lit(0.0)), *names[:k]).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("share") - F.coalesce(F.sum("limit").over(rising), F.lit(0))
        weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
        nodes = nodes.withColumn("full", F.col("limit") * weight_left <= F.col("weight") * left)
        rest = F.col("share") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        given = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", rest * F.col("weight") / F.nullif(open_weight, F.lit(0.0))))
        shares = nodes.select(*names[:k], F.coalesce(given, F.lit(0)).cast("double").alias("share"))
    return shares


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float], budget_share: float = 1.0,
                max_epochs: int = 1, seed: int = 0, key: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """Select documents so that the sources' tokens follow the weights.

    ``levels`` names the levels of the tree from the top and gives each one's value;
    ``weights`` maps paths of values to weights relative to their siblings (1 by default, 0
    leaves a branch out).  The budget is ``budget_share`` times the tokens of all documents,
    and no document is taken more than ``max_epochs`` times.  ``tokens`` is a document's size,
    by default a quarter of its UTF-8 bytes, rounded up.

    Adds ``epoch``, from 0: a document taken several times gives as many rows.  A null level
    counts as an empty name.  Rows that repeat a key are taken together or not at all.  An empty
    table gives no rows.
    """
    names = list(levels)
    size = F.ceil(F.octet_length(whole_text()) / 4) if tokens is None else tokens
    values = {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in levels.items()}
    position = hash_position(F.lit(seed), F.col(key))
    narrow = docs.select(*[c.alias(n) for n, c in values.items()], size.cast("long").alias("tokens"), position.alias("position"))

    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    shares = leaf_budgets(leaves.withColumn("limit", F.col("tokens") * max_epochs), names, weights,
                          F.col("all") * (budget_share / max_epochs))
    plan = broadcast_if_small(leaves.join(shares, names)
                              .withColumn("epochs", F.floor(F.coalesce(F.col("share") / F.nullif("tokens", F.lit(0)), F.lit(0.0)) + 1e-9))
                              .withColumn("rest", F.col("share") - F.col("epochs") * F.col("tokens")))
    # The last epoch takes the documents up to a position, so only that has to be found.
    until = (running_totals(narrow, names, "position", "tokens").join(plan.drop("tokens"), names).where("running <= rest")
             .groupBy(*names).agg(F.max("position").alias("until")))
    plan = broadcast_if_small(plan.join(until, names, "left").select(*names, "epochs", F.coalesce("until", F.lit(-1)).alias("until")))

    rows = packed(docs, **values, position=position).join(plan, names)
    times = F.col("epochs") + F.when(F.col("position") <= F.col("until"), 1).otherwise(0)
    rows = rows.withColumn("times", times).where("times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)))
    return unpacked(rows, docs.columns, ["epoch"])
