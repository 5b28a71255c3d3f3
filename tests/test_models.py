"""Model tests: held-out performance against baselines, data leakage and reported metrics."""

import json
import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coplay import models
from coplay.models.categories import infer_categories
from coplay.models.lookalike import find_lookalikes
from coplay.models.recommendations import recommend_by_taste
from coplay.models.response import predict_response
from coplay.models.segments import build_category_profiles, segment_players
from coplay.sources import files
from coplay.sources.inputs import Inputs
from coplay.sources.schemas import schema_of
from coplay.sources.workspace import get_shared_folder
from tests.compare import assert_same_rows, sql_rows
from tests.tables import LAST_DAY, SHARED_ID, make_df, game, write_tables


def auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(labels, scores):
    return -np.log(np.where(labels, scores, 1 - np.array(scores))).mean()


@pytest.mark.parametrize(
    "logs", [("ad_shows", "ad_clicks"), ("ad_clicks", "ad_installs")]
)
def test_response_model_beats_per_app_baseline(spark, medium, output, logs):
    statement = """
        SELECT aid, pkg, EXISTS (FROM {1} b WHERE b.aid = a.aid AND b.pkg = a.pkg AND b.dt = a.dt),
               dt = (SELECT max(dt) FROM {0})
        FROM (SELECT DISTINCT aid, pkg, dt FROM {0} WHERE aid NOT NULL AND pkg NOT NULL) a
    """
    rows = sql_rows(medium, statement.format(*logs))
    training = pd.DataFrame(
        [row[1:3] for row in rows if not row[3]], columns=["pkg", "label"]
    )
    inputs = Inputs(spark, medium)
    result = predict_response(
        *map(inputs.read, logs), inputs.runs, inputs.installs, output
    )
    assert_same_rows(
        result.rows.drop("probability"), [row[:3] for row in rows if row[3]]
    )

    scored = result.rows.toPandas()
    base_rate = training.label.mean()
    app_rates = scored.pkg.map(training.groupby("pkg").label.mean()).fillna(base_rate)
    metrics = {"auc": auc(scored.label, scored.probability)}
    metrics["log_loss"] = log_loss(scored.label, scored.probability)
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert metrics["log_loss"] < log_loss(scored.label, base_rate)
    assert metrics["auc"] >= auc(scored.label, app_rates) + 0.02
    assert result.report["model"] == pytest.approx(metrics)
    assert result.report["app_share"]["auc"] == pytest.approx(
        auc(scored.label, app_rates)
    )
    assert json.loads(Path(output, "report.json").read_text()) == result.report


def test_response_model_does_not_leak_last_day_data(spark, awkward, output):
    inputs = Inputs(spark, awkward)
    tables = [inputs.read("ad_clicks"), inputs.runs, inputs.installs]

    def predict_probabilities(tables):
        rows = predict_response(inputs.read("ad_shows"), *tables, output).rows.collect()
        return {(row.aid, row.pkg): row.probability for row in rows}

    expected = predict_probabilities(
        [table.where(F.col("dt") < LAST_DAY) for table in tables]
    )
    assert predict_probabilities(tables) == pytest.approx(expected, rel=1e-6)


def test_lookalike_audience_has_higher_install_rate(spark, medium, output):
    statement = """
        WITH ads AS (SELECT aid, dt = max(dt) OVER () AS last FROM ad_installs)
        SELECT DISTINCT aid, EXISTS (FROM ads WHERE last AND ads.aid = r.aid) FROM app_runs r
        WHERE aid NOT NULL AND dt < (SELECT max(dt) FROM ad_installs)
          AND NOT EXISTS (FROM ads WHERE NOT last AND ads.aid = r.aid)
    """
    installed = dict(sql_rows(medium, statement))
    inputs = Inputs(spark, medium)
    result = find_lookalikes(
        inputs.runs, inputs.installs, inputs.read("ad_installs"), output
    )
    rows = sorted(result.rows.collect(), key=lambda row: (-row.score, row.aid))
    selected = [row.aid for row in rows if row.selected]
    assert sorted(row.aid for row in rows) == sorted(installed)
    assert selected == [row.aid for row in rows[: len(rows) // 5]]
    assert_same_rows(spark.read.orc(f"{output}/audience"), zip(selected))
    install_rates = [
        np.mean([installed[aid] for aid in aids]) for aids in (selected, installed)
    ]
    assert install_rates[0] >= 1.5 * install_rates[1]
    assert list(result.report.values()) == pytest.approx(install_rates)


def test_recommendations_beat_popularity_baseline(spark, medium, output):
    played = defaultdict(set)
    installed = set(sql_rows(medium, "FROM holdings"))
    plays_sql = "SELECT aid, pkgname FROM active_rows WHERE pkgname NOT NULL"
    for aid, name in sql_rows(medium, plays_sql):
        played[aid].add(name)
    user_counts = Counter(name for names in played.values() for name in names)
    popular = sorted(user_counts, key=lambda name: (-user_counts[name], name))[:60]
    inputs = Inputs(spark, medium)
    recs = defaultdict(list)
    result = recommend_by_taste(inputs.runs, inputs.installs, output)
    for row in sorted(result.rows.collect(), key=lambda row: (-row.score, row.rn)):
        recs[row.aid].append(row.pkgname)
        assert row.rn == len(recs[row.aid])
    for aid, names in played.items():
        assert len(set(recs[aid]) - names) == len(recs[aid]) == 10

    def count_hits(recs):
        return sum(
            any((aid, name) in installed for name in names)
            for aid, names in recs.items()
        )

    baseline = {
        aid: [name for name in popular if name not in seen][:10]
        for aid, seen in played.items()
    }
    assert count_hits(recs) >= 1.2 * count_hits(baseline)
    assert list(result.report.values()) == [
        len(played),
        count_hits(recs),
        count_hits(baseline),
    ]


def test_recommends_all_unplayed_games_in_small_catalogue(spark, output):
    rows = [
        game("u", "a", 1),
        game("u", "a", 2),
        *(game("v", name, 1) for name in "abc"),
    ]
    installs = make_df(spark, [], schema_of("device_installs"))
    result = recommend_by_taste(
        make_df(spark, rows, schema_of("app_runs")), installs, output
    )
    assert_same_rows(result.rows.select("aid", "pkgname"), [("u", "b"), ("u", "c")])


def test_embeddings_cluster_games_by_category(spark, medium):
    statement = """
        SELECT pkgname, count(DISTINCT aid) AS players, mode(gp ORDER BY gp) FROM active_rows
        WHERE pkgname NOT NULL GROUP BY 1 HAVING players >= 5
    """
    expected = sql_rows(medium, statement)
    rows = models.game_embeddings(spark, medium).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in expected])
    vectors = np.array([row.embedding for row in rows])
    names = [row.pkgname for row in rows]
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    cosines = vectors @ vectors.T - 9 * np.eye(len(rows))
    nearest_cosines = [
        cosines[i, names.index(row.nearest)] for i, row in enumerate(rows)
    ]
    assert np.allclose(nearest_cosines, cosines.max(axis=1), rtol=0, atol=0.001)
    category = {name: gp for name, _, gp in expected}
    assert (
        np.mean([category[row.pkgname] == category[row.nearest] for row in rows]) > 0.8
    )


def test_segment_inertia_does_not_exceed_top_category_baseline(spark, medium, output):
    runs = pd.DataFrame(
        sql_rows(medium, "SELECT aid, gp FROM active_rows"), columns=["aid", "gp"]
    )
    profiles = pd.crosstab(runs.aid, runs.gp, normalize="index")
    result = segment_players(
        build_category_profiles(Inputs(spark, medium).runs), output
    )
    players = result.toPandas().set_index("aid").sort_index()

    def squared_distances(groups):
        return ((profiles - profiles.groupby(groups).transform("mean")) ** 2).sum(
            axis=1
        )

    assert players.top_gp.to_dict() == profiles.idxmax(axis=1).to_dict()
    assert np.allclose(players.distance, squared_distances(players.segment))
    assert players.groupby(profiles.apply(tuple, axis=1)).segment.nunique().max() == 1
    user_counts = Counter(players.top_gp)
    common = players.top_gp.isin(
        sorted(user_counts, key=lambda gp: (-user_counts[gp], gp))[:7]
    )
    assert (
        players.distance.sum()
        <= squared_distances(players.top_gp.where(common, "rest")).sum()
    )
    sizes = dict(spark.read.orc(output).select("segment", "users").collect())
    assert sizes == players.segment.value_counts().to_dict() and sorted(sizes) == list(
        range(8)
    )


def test_all_segments_are_used_even_with_few_categories(spark, output):
    plays = [(user, run, run > user % 11) for user in range(60) for run in range(12)]
    rows = [
        game(f"u{user}", "a", run, f"game_{category}") for user, run, category in plays
    ]
    players = segment_players(
        build_category_profiles(make_df(spark, rows, schema_of("app_runs"))), output
    )
    assert {row.segment for row in players.collect()} == set(range(8))


def test_clustering_includes_rare_categories(spark, output):
    rng, rows = random.Random(1), []
    for user in range(2000):
        categories = [f"game_favourite_{user % 20}"] * 29
        categories += [f"game_{i}" for i in rng.sample(range(260), 20)]
        rows += [game(f"u{user}", "a", 1, gp) for gp in categories]
    result = segment_players(
        build_category_profiles(make_df(spark, rows, schema_of("app_runs"))), output
    )
    runs = pd.DataFrame(rows)
    profiles = pd.crosstab(runs[0], runs[3], normalize="index")
    top_category = profiles.idxmax(axis=1)
    groups = top_category.where(
        top_category.isin(sorted(set(top_category))[:7]), "rest"
    )
    baseline_inertia = (
        ((profiles - profiles.groupby(groups).transform("mean")) ** 2).sum().sum()
    )
    assert result.agg(F.sum("distance")).first()[0] <= 1.001 * baseline_inertia


def test_category_inference_beats_baseline_without_label_leakage(spark, medium, output):
    runs = Inputs(spark, medium).runs
    result = infer_categories(runs, output)
    rows = result.rows.collect()
    expected_sql = """
        SELECT pkgname, mode(gp ORDER BY gp) AS known
        FROM app_runs WHERE pkgname NOT NULL GROUP BY 1
        HAVING count(DISTINCT aid) >= 5 AND (known IS NULL OR length(pkgname) % 5 = 0)
    """
    assert_same_rows([row[:2] for row in rows], sql_rows(medium, expected_sql))
    held_out = [row for row in rows if row.known_gp is not None]
    accuracy = np.mean([row.known_gp == row.predicted_gp for row in held_out])
    assert result.report["model_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= result.report["commonest_accuracy"] + 0.3

    masked_runs = runs.withColumn(
        "gp", F.when(F.length("pkgname") % 5 != 0, F.col("gp"))
    )
    masked_predictions = infer_categories(masked_runs, output).rows.drop("known_gp")
    assert_same_rows(
        masked_predictions, [(row.pkgname, row.predicted_gp) for row in rows]
    )


def test_flags_abnormal_devices_but_not_highly_active_player(spark, tmp_path):
    plays = [(n, k) for n in range(400) for k in range(1 + n % 9)]
    runs = [game(f"u{n}", f"g{k}", k, f"game_{k % 2}") for n, k in plays]
    runs += [game("keen", f"g{k % 9}", k, f"game_{k % 9 % 2}") for k in range(30)]
    runs += [game(SHARED_ID, f"s{k}", k, f"game_{k}") for k in range(15)]
    runs += [game("robot", "g0", k) for k in range(3000)] + [game(None, "g0", 0)] * 3000
    shows = [(f"u{n}", "g0", None, LAST_DAY) for n in range(400)]
    clicks = shows[:40] + [("spammer", f"g{k % 9}", None, LAST_DAY) for k in range(60)]
    folder = write_tables(tmp_path, app_runs=runs, ad_shows=shows, ad_clicks=clicks)
    rows = models.abnormal_device_scores(spark, folder).collect()
    assert len(rows) == 404
    flagged = {row.aid: row.reason for row in rows if row.abnormal}
    assert flagged == {
        SHARED_ID: "shared",
        "robot": "automated",
        "spammer": "click_spam",
    }


@pytest.mark.parametrize("name", sorted(set(models.__all__) - {"click_model"}))
def test_models_return_finite_values_and_clean_up_scratch_on_edge_cases(
    spark, awkward, name
):
    before = set(files.list_names(spark, get_shared_folder(spark)))
    rows = getattr(models, name)(spark, awkward).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert len(set(files.list_names(spark, get_shared_folder(spark))) - before) <= 2
