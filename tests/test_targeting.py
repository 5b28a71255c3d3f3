"""Test audiences and rates on handcrafted tables, and the jobs that persist them."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from coplay import WAVES, Rules
from coplay.operators.audience import to_neighbor_lists, audience, offer_lists
from coplay.operators.cousage import RANKING_SCHEMA
from coplay.operators.rates import build_rate_report
from coplay.plans import targeting
from coplay.plans.targeting import targeting_report_job
from coplay.plans.targeting.delivery import export_target_lists, read_target_list
from coplay.plans.targeting.job import run_targeting_job
from coplay.plans.targeting.waves import build_waves, wave_table_name
from coplay.sources.catalog import register_external_table
from coplay.sources.inputs import Inputs
from coplay.sources.schemas import InputError
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.failures import stopping_at_commit
from tests.tables import LAST_DAY, make_df, game, write_tables
from tests.test_ranking import RANKING, RUNS


def make_events(*pairs):
    return [(aid, pkg, None, LAST_DAY) for aid, pkg in pairs]


TABLES = {
    "app_runs": RUNS,
    "ad_shows": make_events(
        ("v1", "a"), ("v1", "a"), ("v2", "a"), ("v3", "b"), ("v4", "c"), (None, "a")
    ),
    "ad_clicks": make_events(("v1", "a"), ("v3", "b"), ("v3", "b"), ("v5", "d")),
    "ad_installs": make_events(("v1", "a"), ("v3", "c"), ("v5", "d")),
    "device_installs": make_events(
        ("v1", "b"), ("v2", "c"), ("v3", "a"), ("v4", "z"), (None, "b")
    ),
    "offers": list(zip("abbe")),
}


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, write_tables(tmp_path / "inputs", **TABLES))


@pytest.fixture
def ranking(spark):
    return make_df(spark, RANKING, RANKING_SCHEMA)


def test_rates_repeat_for_duplicate_offers_and_require_both_event_types(inputs):
    ads = inputs.ads()
    assert_same_rows(
        build_rate_report("ctr", ads, inputs.offers),
        [("a", 0.25), ("b", 2.0), ("b", 2.0)],
    )
    assert_same_rows(build_rate_report("cvr", ads, inputs.offers), [("a", 1.0)])


def test_null_user_is_in_audience_but_excluded_from_audience_rates(inputs, ranking):
    members = audience(
        inputs.installs, to_neighbor_lists(ranking).filter("pkg IN ('a', 'b')")
    )
    assert_same_rows(members.drop("wave"), [("v1", 1), ("v2", 2), ("v3", 1), (None, 1)])
    report = build_rate_report(
        "ctr", inputs.ads(), inputs.offers, members.filter("best_rn = 1")
    )
    assert_same_rows(report, [("a", 0.5), ("b", 2.0), ("b", 2.0)])


def test_wave_tables_are_registered_and_overwritten_on_rerun(
    spark, inputs, ranking, output
):
    path = f"{output}/it's a ranking"
    ranking.write.orc(path)
    build_waves(path, inputs.installs, inputs.offers, output, [1, 2], "trial_")
    assert_same_rows(
        spark.table("trial_affinity_rank"), ranking.drop("value").collect()
    )
    assert spark.table("trial_affinity_rank").columns == ["pkg1", "pkg2", "rn"]
    assert_same_rows(spark.table("trial_audience_1"), zip(["v1", "v3", None]))
    assert_same_rows(spark.table("trial_audience_2"), zip(["v1", "v2", "v3", None]))

    build_waves(
        path,
        inputs.installs.filter("aid = 'v2'"),
        inputs.offers,
        output,
        [1, 2],
        "trial_",
    )
    assert_same_rows(spark.table("trial_audience_1"), [])
    assert_same_rows(spark.table("trial_audience_2"), [("v2",)])


def test_job_rebuilds_only_incomplete_or_stale_outputs(spark, inputs, output):
    def run_job(**options):
        return run_targeting_job(spark, inputs.folder, output, **options)

    with stopping_at_commit(5):
        run_job()
    # Simulate a truncated file left by an interrupted write.
    Path(output, "audience_200", "part-torn.orc").write_bytes(b"ORC and nothing more")
    resumed = run_job()
    assert resumed.written == ["audience_200", "report"]
    assert_matches_sql(resumed.report, targeting_report_job, inputs.folder)
    assert run_job().written == []

    shows = inputs.read("ad_shows")
    shows.limit(2).write.mode("append").parquet(inputs.locate("ad_shows"))
    refreshed = run_job()
    assert refreshed.written == ["report"]
    assert_matches_sql(refreshed.report, targeting_report_job, inputs.folder)
    assert len(run_job(rules=Rules(max_runs=10)).written) == 6


def test_job_validates_all_inputs_before_writing(spark, inputs, output):
    wrong_type_df = make_df(spark, [("v1", 7)], "aid string, pkg int")
    wrong_type_df.write.mode("overwrite").parquet(inputs.locate("ad_installs"))
    with pytest.raises(InputError, match="ad_installs: column pkg is int"):
        run_targeting_job(spark, inputs.folder, output)
    assert not Path(output).exists()


def test_target_lists_are_readable_per_offer_and_stale_partitions_are_removed(
    spark, awkward, output
):
    inputs = Inputs(spark, awkward)
    lists = offer_lists(inputs.runs, inputs.offers)
    exported_rows = export_target_lists(inputs.installs, lists, output).collect()
    for pkg in ("", "g1", "G1", "n" * 2000):
        offer_rows = [row for row in exported_rows if row.pkg == pkg]
        assert offer_rows
        assert_same_rows(read_target_list(spark, output, pkg), offer_rows)

    export_target_lists(inputs.installs, lists.filter("pkg = 'g1'"), output)
    assert len(list(Path(output).glob("offer_key=*"))) == 1
    assert read_target_list(spark, output, "G1").isEmpty()


@pytest.mark.parametrize(
    "name", ["audience_ctr_report", "audience_wave_tables", "targeting_report_job"]
)
def test_query_preserves_job_table_locations(spark, inputs, tmp_path, name):
    tables = ["coplay_ranking", *(wave_table_name(wave) for wave in WAVES)]
    for table in tables:
        schema = RANKING_SCHEMA if table == "coplay_ranking" else "aid string"
        register_external_table(spark, table, str(tmp_path / "production"), schema)
    getattr(targeting, name)(spark, inputs.folder)
    for table in tables:
        location = (
            spark.sql(f"DESCRIBE EXTENDED {table}")
            .filter("col_name = 'Location'")
            .first()
        )
        assert location.data_type.endswith("/production")


def make_timed_events(*events):
    start = datetime(2025, 3, 28)
    return [
        (aid, "a", start + timedelta(seconds=offset), LAST_DAY)
        for aid, offset in events
    ]


def test_click_is_attributed_to_latest_preceding_show(spark, tmp_path):
    shows = make_timed_events(("u", 0), ("u", 0), ("u", 60), ("u", 120), ("v", 10))
    clicks = make_timed_events(("u", 70), ("u", 80), ("v", 5), ("w", 5))
    folder = write_tables(tmp_path, ad_shows=shows, ad_clicks=clicks, offers=[("a",)])
    expected = [("a", 1, 2, 0, 0.0), ("a", 2, 1, 1, 1.0), ("a", 3, 1, 0, 0.0)]
    assert_same_rows(targeting.offer_frequency_response(spark, folder), expected)


def test_install_delay_is_measured_from_last_click(spark, tmp_path):
    clicks = make_timed_events(
        ("fast", 0), ("fast", 5000), ("usual", 0), ("slow", 0), ("stale", 0)
    )
    installs = make_timed_events(
        ("fast", 5010), ("usual", 11), ("slow", 3601), ("stale", 86_401), ("none", 9)
    )
    folder = write_tables(tmp_path, ad_clicks=clicks, ad_installs=installs)
    assert_same_rows(
        targeting.click_install_delays(spark, folder), [("a", 5, 4, 1, 2, 3)]
    )


def test_activation_excludes_returning_users(spark, tmp_path):
    installs = make_events(
        *((aid, "a") for aid in ("back", "keen", "keen", "idle", None))
    )
    runs = [game("back", "a", 1, dt=LAST_DAY - timedelta(1)), game("keen", "a", 1)]
    runs += [game("idle", "b", 1), game("organic", "a", 1)]
    folder = write_tables(
        tmp_path, ad_installs=installs, app_runs=runs, offers=[("a",)]
    )
    assert_same_rows(
        targeting.ad_install_activation(spark, folder), [("a", 3, 1, 1, 0.5)]
    )


def test_lift_compares_assigned_arms_using_only_events_since_enrollment(
    spark, tmp_path
):
    arms = {
        "t1": "treated",
        "t2": "treated",
        "h1": "holdout",
        "h2": "holdout",
        "torn": "treated",
    }
    assignments = [*arms.items(), ("torn", "holdout"), ("t1", "pending")]
    folder = write_tables(
        tmp_path,
        ad_test_groups=[
            (*make_timed_events((aid, 100))[0], arm) for aid, arm in assignments
        ],
        ad_shows=make_timed_events(("t1", 100), ("t2", 99), ("torn", 200)),
        ad_installs=make_timed_events(("t1", 300), ("stranger", 300)),
        device_installs=make_timed_events(
            ("t1", 300), ("t2", 100), ("h1", 99), ("h2", 500)
        ),
        offers=[("a",), ("a",), ("untested",)],
    )
    tested = ("a", 2, 2, 1, 1, 0, 2, 1, 0.5, 1.0, (0.25 / 2) ** 0.5)
    untested = ("untested", *[0] * 7, None, None, None)
    assert_same_rows(
        targeting.offer_incremental_lift(spark, folder), [tested, untested]
    )


def test_allocation_matches_sequential_greedy_assignment(spark, awkward):
    candidates_sql = """
        SELECT aid, pkg, log10(sum(pow(10, value)))
        FROM list_matches ANTI JOIN holdings USING (aid, pkg) GROUP BY ALL
    """
    candidates = sorted(
        sql_rows(awkward, candidates_sql), key=lambda c: (-round(c[2], 6), c[1], c[0])
    )
    expected = {aid: (aid, None, None, None) for aid, _, _ in candidates}
    quota = math.ceil(len(expected) / len({pkg for _, pkg, _ in candidates}))
    assigned_counts = Counter()
    choice_ranks = Counter()
    for aid, pkg, score in candidates:
        choice_ranks[aid] += 1
        if expected[aid][1] is None and assigned_counts[pkg] < quota:
            expected[aid] = (aid, pkg, score, choice_ranks[aid])
            assigned_counts[pkg] += 1
    assert max(choice_rank or 0 for *_, choice_rank in expected.values()) > 2
    assert_same_rows(targeting.offer_user_allocation(spark, awkward), expected.values())
