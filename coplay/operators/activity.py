"""Game run filters, user activity bands and bounded per-user run histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.measures import activity_weight
from coplay.functions.nulls import all_not_null
from coplay.functions.uptime import parse_uptime
from coplay.operators.groups import collect_bounded_groups
from coplay.rules import DEFAULT_RULES, Rules


def is_game(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a run's category ``gp`` is a game category, or null if ``gp`` is null."""
    if rules.category_pattern is not None:
        return F.col("gp").rlike(rules.category_pattern)
    return F.col("gp").startswith(rules.category_prefix)


def is_active(run_count: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a user with ``run_count`` game runs is eligible for pair generation."""
    return (run_count >= rules.min_runs) & (run_count < rules.max_runs)


def filter_game_runs(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return only the runs in a game category."""
    return runs.filter(is_game(rules))


def select_game_plays(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select the non-null (``aid``, ``pkgname``) of every game run, including heavy users' runs."""
    return (
        filter_game_runs(runs, rules)
        .filter(all_not_null("aid", "pkgname"))
        .select("aid", "pkgname")
    )


def compute_user_activity(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each user's game runs and assign the activity band used in the ranking.

    Returns:
        ``aid``, ``game_rows``, ``usable_rows`` (runs with a package name and a valid uptime),
        ``band`` and ``damping``. Only the "active" band generates pairs, weighted by ``damping``.
        "single", "boundary" and "anonymous" (null ``aid``) count only towards popularity, and
        "heavy" is excluded entirely.
    """
    is_valid = F.col("pkgname").isNotNull() & parse_uptime(F.col("uptime")).isNotNull()
    run_count = F.col("game_rows")
    band = (
        F.when(F.col("aid").isNull(), "anonymous")
        .when(is_active(run_count, rules), "active")
        .when(run_count > rules.max_runs, "heavy")
        .when(run_count == rules.max_runs, "boundary")
        .otherwise("single")
    )
    weight = F.when(F.col("band") == "active", activity_weight(F.col("usable_rows")))
    return (
        filter_game_runs(runs, rules)
        .groupBy("aid")
        .agg(F.count("*").alias("game_rows"), F.count_if(is_valid).alias("usable_rows"))
        .withColumn("band", band)
        .withColumn("damping", weight)
    )


def group_runs_by_user(
    runs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    app_col: str = "pkgname",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-null ``aid`` with a ``runs`` array, which is null for heavy users.

    ``runs`` holds all of the user's game runs, including invalid ones, as structs of ``uptime``
    (parsed), ``app`` (the game identifier from ``app_col``) and the pass-through columns in
    ``carry``. Requires one scan, one shuffle and no join.
    """
    run_struct = F.struct(
        parse_uptime(F.col("uptime")).alias("uptime"),
        F.col(app_col).alias("app"),
        *carry,
    )
    game_runs = filter_game_runs(runs, rules).filter(F.col("aid").isNotNull())
    return collect_bounded_groups(game_runs, "aid", run_struct, rules.max_runs, "runs")


def get_light_users(
    runs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    app_col: str = "pkgname",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the output of :func:`group_runs_by_user`, excluding heavy users."""
    return group_runs_by_user(runs, rules, app_col, carry).filter(
        F.col("runs").isNotNull()
    )


def build_valid_histories(users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep active users and replace ``runs`` with ``history``: runs with non-null app and uptime.

    Invalid runs still count towards the activity band, so a history may be shorter than the band's
    minimum, or empty.
    """
    valid_runs = F.filter(
        "runs", lambda run: run["app"].isNotNull() & run["uptime"].isNotNull()
    )
    return (
        users.filter(is_active(F.size("runs"), rules))
        .withColumn("history", valid_runs)
        .drop("runs")
    )
