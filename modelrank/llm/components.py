"""Connected groups of items that are linked pairwise."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrank.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``id`` is connected with, as ``component``.

    ``links`` has columns ``a`` and ``b``.  Each round takes over the smallest label among the
    neighbours and then the label of that label's own item, so chains shrink quickly.
    """
    both = saved(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    changed = not labels.isEmpty()
    while changed:
        near = both.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = saved(labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component")))
        further = lower.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = saved(lower.join(further, "component").select("id", "old", F.col("further").alias("component")))
        changed = not labels.where("component <> old").isEmpty()
        labels = labels.drop("old")
    return labels


def pairs_by_key(open_items: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share a ``key`` but not a ``component``."""
    return (open_items.toDF("key", "a", "of_a").join(open_items.toDF("key", "b", "of_b"), "key").where("of_a < of_b")
            .select("a", "b").distinct())


def linked_components(members: DataFrame, find_links: Callable[[DataFrame], DataFrame],
                      open_pairs: Callable[[DataFrame], DataFrame] = pairs_by_key) -> DataFrame:
    """Connected components of items, given keys that every linked pair has in common.

    ``members`` has columns ``key`` and ``id``, and may have ``weight``: of the items that
    share a key, the heaviest is the one compared first.  ``find_links`` keeps those
    rows of a table of pairs (``a``, ``b``) that are linked.  Every item is first compared with one item that it
    shares keys with.  That joins most groups of copies without listing their pairs.  After
    that only pairs that share a key and are not yet connected have to be compared, so no link
    between two components is missed.  ``open_pairs`` lists them from ``key``, ``id`` and
    ``component``; it may leave out pairs that cannot be linked.  Items without a link are not
    returned.
    """
    weight = F.col("weight") if "weight" in members.columns else F.lit(0)
    shared = members.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                        F.max(F.struct(weight.alias("weight"), F.bitwise_not("id").alias("order"))).alias("top"))
    shared = shared.where("low <> high").select("key", F.col("top.weight").alias("heaviest"), F.bitwise_not("top.order").alias("first"))
    members = saved(members.select("key", "id").join(shared, "key").distinct())
    partners = (members.where("id <> first").groupBy("id", "first", "heaviest").agg(F.count("*").alias("n"))
                .groupBy(F.col("id").alias("b")).agg(F.max_by("first", F.struct("n", "heaviest", F.bitwise_not("first"))).alias("a")))
    links = saved(find_links(partners.select("a", "b")))
    labels = connected_components(links)

    labelled = members.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    # Keys whose items are all connected are done.
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    more = saved(find_links(open_pairs(saved(labelled.join(mixed.select("key"), "key")))))
    return labels if more.isEmpty() else connected_components(links.union(more))
