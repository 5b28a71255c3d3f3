"""Encode app names as 64-bit ids, with an index that maps the ids back to names.

App pairs are by far the largest intermediate result, and two ids take a quarter of the bytes of two
names. An id is a hash of the name, so encoding needs no join, and decoding uses the popularity
lookup that every score already needs. Building the index checks for hash collisions, so results
stay exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.operators.lookups import broadcast_if_small
from coplay.sources.workspace import materialize_with_metrics


def app_id(name: Column, seed: int) -> Column:
    """Hash an app name to an id with the given seed. A null name gives a null id."""
    return F.when(name.isNotNull(), F.xxhash64(F.lit(seed), name))


@dataclass(frozen=True)
class AppIndex:
    """Lookup from app id to name and occurrence count for the apps in one table.

    Attributes:
        rows: Materialized rows of the id ``app``, its ``pkgname`` and its occurrence count ``num``.
            Spark knows their size, and broadcasts them only below its threshold.
        size: An upper bound on the number of rows.
        seed: A hash seed that gives no collisions among the table's names.
        flagged: The number of input rows matching ``flag_condition`` in
            :func:`group_and_index_apps`.
        members: The total number of members across that function's groups.
        pairs: The total number of member pairs within those groups.
    """

    rows: DataFrame
    size: int
    seed: int
    flagged: int = 0
    members: int = 0
    pairs: int = 0

    def encode(self, name_col: str) -> Column:
        """Encode a column of names as ids. Only indexed names are guaranteed not to collide."""
        return app_id(F.col(name_col), self.seed)

    def describe(self, pairs: DataFrame) -> DataFrame:
        """Look up ``app1`` and ``app2``, adding ``pkg1``, ``num1``, ``pkg2`` and ``num2``."""
        lookup = broadcast_if_small(self.rows)
        app1_lookup = lookup.toDF("app1", "pkg1", "num1")
        app2_lookup = lookup.toDF("app2", "pkg2", "num2")
        return pairs.join(app1_lookup, "app1").join(app2_lookup, "app2")

    def name(self, df: DataFrame) -> DataFrame:
        """Look up ``app``, adding ``pkgname`` and ``num``."""
        return df.join(broadcast_if_small(self.rows), "app")

    def at_least(self, min_count: int) -> AppIndex:
        """Return the index filtered to apps with at least ``min_count`` occurrences."""
        return replace(self, rows=self.rows.filter(F.col("num") >= min_count))


def build_app_index(names: DataFrame) -> AppIndex:
    """Index a materialized column of app names with their occurrence counts, ignoring nulls."""
    name_counts = names.toDF("pkgname").dropna().groupBy("pkgname").count()
    metric_exprs = {"size": F.count("*"), "collisions": F.count_if(F.col("names") > 1)}
    for seed in count():
        apps = (
            name_counts.groupBy(app_id(F.col("pkgname"), seed))
            .agg(F.max("pkgname"), F.sum("count"), F.count("*"))
            .toDF("app", "pkgname", "num", "names")
        )
        apps, metrics = materialize_with_metrics(apps, "apps", **metric_exprs)
        if not metrics["collisions"]:
            return AppIndex(apps.drop("names"), metrics["size"], seed)


def group_and_index_apps(
    df: DataFrame,
    build_groups: Callable[[DataFrame], DataFrame],
    members_col: str,
    standalone_condition: Column | None = None,
    flag_condition: Column | None = None,
) -> tuple[DataFrame, AppIndex]:
    """Materialize groups of app ids, and index the apps with their occurrence counts in the groups.

    On a hash collision (once in 370,000 runs for ten million apps), the groups and the index are
    rebuilt with the next seed.

    Args:
        df: Input rows with a ``pkgname`` column.
        build_groups: Builds the groups from ``df`` after the ``app`` column is added.
        members_col: The name of the array column holding each group's ids.
        standalone_condition: Matches rows that count towards their app without being in a group.
        flag_condition: Matches rows to count in the same pass, saving the caller a separate scan.
    """
    standalone, flagged = (
        F.lit(0) if c is None else c.cast("int")
        for c in (standalone_condition, flag_condition)
    )
    index_metric_exprs = {
        "size": F.count("app"),
        "flagged": F.zeroifnull(F.sum("flagged")),
        "collisions": F.count_if(F.col("names") > 1),
    }
    group_size = F.array_size(members_col).cast("bigint")
    group_metric_exprs = {
        "members": F.zeroifnull(F.sum(group_size)),
        "pairs": F.zeroifnull(
            F.sum((group_size * (group_size - 1) / 2).cast("bigint"))
        ),
    }
    for seed in count():
        encoded = df.withColumn("app", app_id(F.col("pkgname"), seed))
        groups, group_metrics = materialize_with_metrics(
            build_groups(encoded), "groups", **group_metric_exprs
        )
        group_members = groups.select(
            F.explode(members_col).alias("app"), F.lit(1).alias("num")
        )
        apps = (
            encoded.select(
                "app", "pkgname", standalone.alias("num"), flagged.alias("flagged")
            )
            .unionByName(group_members, allowMissingColumns=True)
            .groupBy("app", "pkgname")
            .agg(F.sum("num").alias("num"), F.sum("flagged").alias("flagged"))
            .groupBy("app")
            .agg(F.max("pkgname"), F.sum("num"), F.count("pkgname"), F.sum("flagged"))
            .toDF("app", "pkgname", "num", "names", "flagged")
        )
        apps, index_metrics = materialize_with_metrics(
            apps, "apps", **index_metric_exprs
        )
        if not index_metrics.pop("collisions"):
            index_df = apps.filter(F.col("app").isNotNull()).select(
                "app", "pkgname", "num"
            )
            return groups, AppIndex(
                index_df, seed=seed, **index_metrics, **group_metrics
            ).at_least(1)
