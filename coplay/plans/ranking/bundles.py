"""Frequent itemset and association rule mining for games that are played together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coplay.operators.baskets import Baskets
from coplay.sources.inputs import Inputs
from coplay.sources.workspace import materialize, materialize_with_count

# Few baskets contain a frequent itemset this large. Materialize them so later passes skip the rest.
RARE_SIZE = 3


def find_frequent_itemsets(baskets: Baskets, min_users: int) -> DataFrame:
    """Find itemsets (sorted ids, ``games``) with a support count (``users``) >= ``min_users``.

    Itemsets grow by one game per pass (Apriori). A basket generates a candidate only if both its
    prefix (without the last game) and its suffix (without the first) are frequent. Each pass is a
    scan and a partial aggregation, so unlike with a prefix tree, per-task memory does not grow
    with the number of baskets.
    """
    frequent_items = baskets.apps.at_least(min_users)
    levels = [
        frequent_items.rows.select(
            F.array("app").alias("games"), F.col("num").alias("users")
        )
    ]
    empty_itemset = F.array().cast("array<bigint>")
    candidates = _extend_itemsets(
        baskets.users.select(
            empty_itemset.alias("games"), F.col("basket").alias("later")
        )
    )
    size, num_frequent = 1, frequent_items.size
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while num_frequent > size:
        frequent = levels[-1].select("games")
        occurrences = candidates.join(frequent, "games", "left_semi")
        if size >= RARE_SIZE:
            occurrences = materialize(occurrences, "carriers")
        suffix_matches = F.slice("games", 2, size) == F.col("tail")
        candidates = _extend_itemsets(occurrences).join(
            frequent.toDF("tail"), suffix_matches, "left_semi"
        )
        counts = candidates.groupBy("games").agg(F.count("*").alias("users"))
        level, num_frequent = materialize_with_count(
            counts.filter(F.col("users") >= min_users), "sets"
        )
        levels.append(level)
        size += 1
    return reduce(DataFrame.union, levels)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by extending ``games`` with each remaining basket item in ``later``."""
    return occurrences.select("*", F.posexplode("later").alias("place", "game")).select(
        F.array_append("games", F.col("game")).alias("games"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
    )


def mine_association_rules(
    baskets: Baskets, min_users: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Compute confidence and lift of ``others`` -> ``pkgname`` for each game in a frequent itemset.

    An itemset is frequent if it occurs in at least ``min_users`` baskets and has a support of at
    least ``1 / support_divisor``.
    """
    num_baskets = baskets.users.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_users, (num_baskets + support_divisor - 1) // support_divisor)
    )
    names = F.sort_array(F.collect_list("pkgname").over(Window.partitionBy("games")))
    confidence = F.col("users") / F.col("with_rest")
    return (
        itemsets.filter(F.size("games") > 1)
        .withColumn("app", F.explode("games"))
        .withColumn("rest", F.array_remove("games", F.col("app")))
        .join(itemsets.toDF("rest", "with_rest"), "rest")
        .join(baskets.apps.rows, "app")
        .select(
            F.array_remove(names, F.col("pkgname")).alias("others"),
            "pkgname",
            "users",
            confidence.alias("confidence"),
            (confidence * num_baskets / F.col("num")).alias("lift"),
        )
    )


def game_bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for games that are frequently played together."""
    return mine_association_rules(
        Baskets.of_runs(Inputs(spark, data_dir, dated=False).runs)
    )
