"""Lookalike audience trained on users who installed from ads, an alternative to the fixed waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.measures import safe_divide
from coplay.functions.nulls import all_not_null
from coplay.models import classifier
from coplay.models.outcome import ModelResult, finalize_result, model_job
from coplay.operators.activity import is_game
from coplay.operators.audience import to_neighbor_lists
from coplay.operators.cousage import CoUsage
from coplay.operators.days import get_latest_load_date, split_by_age
from coplay.operators.ordering import number_rows
from coplay.operators.skew import per_key, restore_partitioning
from coplay.rules import DEFAULT_RULES, WIDEST_WAVE, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import replace_table
from coplay.sources.workspace import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)

# The neighbor rank at which a game's weight decays to half.
HALF_WEIGHT_RANK = 20


def compute_game_appeal(
    runs: DataFrame, conversions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``appeal`` per ``pkgname``: its conversion-weighted similarity to advertised apps.

    Apps that have conversions of their own are flagged as ``advertised``.
    """
    conversions_by_app = conversions.filter(all_not_null("aid", "pkg")).groupBy("pkg")
    converted_apps, metrics = materialize_with_metrics(
        conversions_by_app.agg(F.count_distinct("aid").alias("users")),
        "winners",
        users=F.sum("users"),
    )
    neighbors = to_neighbor_lists(
        CoUsage.of(runs, rules).related(WIDEST_WAVE, converted_apps.select("pkg"))
    )
    conversion_share = F.col("users") / (metrics["users"] or 1)
    rank_weight = HALF_WEIGHT_RANK / (HALF_WEIGHT_RANK + F.col("rn"))
    advertised_apps = converted_apps.select(
        F.col("pkg").alias("pkgname"), F.lit(True).alias("advertised")
    )
    return (
        neighbors.join(converted_apps, "pkg")
        .groupBy(F.col("neighbor").alias("pkgname"))
        .agg(F.sum(conversion_share * rank_weight).alias("appeal"))
        .join(advertised_apps, "pkgname", "full")
    )


def compute_player_features(
    runs: DataFrame,
    installs: DataFrame,
    appeal: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute activity and app appeal features for each non-null ``aid`` with at least one run.

    Installs of advertised apps are excluded to prevent target leakage: a seed user's history
    contains the install that defines the label, and the model would learn to detect that install
    instead of the user's preferences.
    """
    app_appeal = materialize(appeal, "appeal")
    run_events = runs.select(
        "aid", "pkgname", is_game(rules).alias("game"), F.lit(1).alias("runs")
    )
    events = run_events.union(installs.select("aid", "pkg", F.lit(False), F.lit(0)))
    is_played = F.col("runs") > 0
    played_appeal = F.when(is_played, F.col("appeal"))
    idle_appeal = F.when(~is_played, F.col("appeal"))

    def aggregate_features(df: DataFrame, hot: bool) -> DataFrame:
        user_apps = df.groupBy("aid", "pkgname").agg(
            F.bool_or("game").alias("game"), F.sum("runs").alias("runs")
        )
        return (
            restore_partitioning(
                user_apps.join(app_appeal, "pkgname", "left"), ["aid"], hot
            )
            .filter(is_played | F.col("advertised").isNull())
            .groupBy("aid")
            .agg(
                F.log1p(F.sum("runs")).alias("run_volume"),
                F.log1p(F.count_if("game")).alias("game_variety"),
                F.sqrt(F.max(played_appeal)).alias("best_appeal"),
                F.sqrt(F.sum(played_appeal) / (F.count_if("game") + 1)).alias(
                    "mean_appeal"
                ),
                F.sqrt(F.sum(idle_appeal) / (F.count_if(~is_played) + 1)).alias(
                    "idle_appeal"
                ),
            )
        )

    return per_key(
        events.filter(all_not_null("aid")), ["aid"], aggregate_features
    ).filter("run_volume > 0")


@model_job
def find_lookalikes(
    runs: DataFrame,
    installs: DataFrame,
    ad_installs: DataFrame,
    output_dir: str,
    one_in: int = 5,
    rules: Rules = DEFAULT_RULES,
) -> ModelResult:
    """Score all non-seed players and write the top ``1 / one_in`` of them to ``audience``.

    Seeds are the users with an ad install before the latest load date of ``ad_installs``. That date
    is the holdout set: the report compares the selected users' ad install rate on it with the rate
    of all scored users.

    Returns:
        ``aid``, ``score`` and ``selected``.
    """
    holdout_date = get_latest_load_date(ad_installs)
    model_path = f"{output_dir}/model"
    train_runs, train_installs = (
        split_by_age(df, holdout_date, 1)[0] for df in (runs, installs)
    )
    train_conversions, holdout_conversions = split_by_age(ad_installs, holdout_date, 1)
    appeal = compute_game_appeal(train_runs, train_conversions, rules)
    features_df = compute_player_features(train_runs, train_installs, appeal, rules)
    feature_cols = features_df.drop("aid").columns
    is_candidate = ~F.col("label")
    players, metrics = materialize_with_metrics(
        _with_presence_flag(features_df, train_conversions, "label"),
        "players",
        candidates=F.count_if(is_candidate),
    )
    classifier.train(players, feature_cols, model_path)

    predictions = classifier.predict(
        players.filter(is_candidate), feature_cols, model_path
    )
    scores = predictions.select("aid", F.col("probability").alias("score"))
    in_audience = F.col("place") <= metrics["candidates"] // one_in
    ranked = number_rows(scores, [], [F.desc("score"), "aid"], "place")
    scored = materialize(
        ranked.select("aid", "score", in_audience.alias("selected")), "scored"
    )
    replace_table(scored.filter("selected").select("aid"), f"{output_dir}/audience")

    installed = F.col("installed")
    selected = F.col("selected")
    install_rates = _with_presence_flag(scored, holdout_conversions, "installed").agg(
        safe_divide(F.count_if(installed & selected), F.count_if(selected)).alias(
            "selected_share"
        ),
        safe_divide(F.count_if(installed), F.count("*")).alias("overall_share"),
    )
    return finalize_result(scored, install_rates.first().asDict(), output_dir)


def _with_presence_flag(
    users: DataFrame, events: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the user appears in ``events``."""
    event_users = events.select("aid", F.lit(True).alias(flag_col)).distinct()
    return users.join(event_users, "aid", "left").fillna({flag_col: False})


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the players most similar to those who installed from ads."""
    inputs = Inputs(spark, data_dir)
    output_dir = create_scratch_folder(spark, "model")
    ad_installs = inputs.read("ad_installs")
    return find_lookalikes(inputs.runs, inputs.installs, ad_installs, output_dir).rows
