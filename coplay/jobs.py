"""Jobs that read from an input directory and persist state or artefacts to an output directory.

Each job is exposed as a CLI subcommand named after its function. Rerunning a job with the same
output directory resumes or overwrites the existing output and never duplicates it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coplay.models.categories import infer_categories
from coplay.models.devices import compute_device_features, score_devices
from coplay.models.embeddings import write_embeddings
from coplay.models.lookalike import find_lookalikes
from coplay.models.outcome import ModelResult
from coplay.models.recommendations import recommend_by_taste
from coplay.models.response import predict_response
from coplay.models.segments import build_category_profiles, segment_players
from coplay.operators.audience import audience
from coplay.operators.baskets import Baskets
from coplay.plans.estimates.distinct_users import write_daily_player_sketches
from coplay.plans.lists import load_seed_lists
from coplay.plans.loads import ad_events, audience_changes, installs, runs
from coplay.plans.targeting.delivery import export_target_lists
from coplay.rules import DEFAULT_RULES, Rules
from coplay.sources.inputs import Inputs
from coplay.sources.outputs import replace_table
from coplay.streaming import clicks, cousage, membership, rates, sessions


@dataclass(frozen=True)
class Run:
    """Inputs, output path and settings for a single job run.

    Attributes:
        interval: Streaming trigger interval. If unset, the stream stops once it has caught up.
        ranking: Path to a precomputed ranking to read the offers' neighbour lists from.
    """

    inputs: Inputs
    output: str
    rules: Rules = DEFAULT_RULES
    interval: str | None = None
    ranking: str | None = None

    def offer_lists(self) -> DataFrame:
        """Return the offers' neighbour lists from ``ranking``, or from the input runs if unset."""
        return load_seed_lists(self.inputs, self.ranking, rules=self.rules)

    def keep(self, result: ModelResult) -> None:
        """Write a model's output rows to ``scores``, alongside its other artefacts."""
        replace_table(result.rows, f"{self.output}/scores")


def load_runs(run: Run) -> None:
    """Validate raw runs, writing valid rows to a typed table and quarantining the rest."""
    runs.load_runs(run.inputs.runs, run.output)


def load_installs(run: Run) -> None:
    """Merge new daily loads into the 30-day install history."""
    installs.merge_installs(run.inputs.installs, run.output)


def load_ad_events(run: Run) -> None:
    """Overwrite the three-day impression, click and install tables."""
    ad_events.load_event_window(run.inputs.ads(), run.output)


def load_ad_counts(run: Run) -> None:
    """Merge new daily loads into the daily ad counts."""
    ad_events.merge_daily_counts(run.inputs.ads(), run.output)


def load_players(run: Run) -> None:
    """Write a distinct-player sketch per game and load date."""
    write_daily_player_sketches(run.inputs.runs, run.output, run.rules)


def update_audience(run: Run) -> None:
    """Update the stored audience and write the day's changes."""
    tables = (run.inputs.runs, run.inputs.installs, run.inputs.offers)
    audience_changes.update_audience(*tables, run.output, run.rules)


def update_neighbors(run: Run) -> None:
    """Process new app runs incrementally and overwrite the related-games lists."""
    neighbors = cousage.refresh_neighbors(
        run.inputs.stream("app_runs"), run.output, rules=run.rules
    )
    replace_table(neighbors, f"{run.output}/neighbors")


def export_lists(run: Run) -> None:
    """Overwrite each offer's target list."""
    export_target_lists(run.inputs.installs, run.offer_lists(), run.output)


def stream_hourly_rates(run: Run) -> None:
    """Incrementally update each offer's hourly event counts."""
    rates.track_hourly_rates(
        run.inputs.ad_streams(), run.inputs.offers, run.output, run.interval
    )


def stream_audience_rates(run: Run) -> None:
    """Incrementally update each offer's three-day event counts, split by audience membership."""
    ads = run.inputs.ad_streams()
    members = audience(run.inputs.installs, run.offer_lists())
    rates.track_audience_rates(
        ads, run.inputs.offers, members, run.output, interval=run.interval
    )


def stream_members(run: Run) -> None:
    """Add users to the audience as their installs arrive."""
    installs_stream = run.inputs.stream("device_installs")
    membership.track_membership(
        installs_stream, run.offer_lists(), run.output, run.interval
    )


def stream_popularity(run: Run) -> None:
    """Incrementally update each game's popularity."""
    cousage.track_popularity(
        run.inputs.stream("app_runs"), run.output, run.rules, run.interval
    )


def stream_pair_sums(run: Run) -> None:
    """Incrementally update the co-usage sum of each game pair."""
    cousage.track_pair_sums(
        run.inputs.stream("app_runs"), run.output, run.rules, run.interval
    )


def stream_clicks(run: Run) -> None:
    """Match incoming clicks to preceding impressions."""
    clicks.track_click_matches(
        run.inputs.ad_streams("show", "click"), run.output, run.interval
    )


def stream_sessions(run: Run) -> None:
    """Incrementally update each user's play sessions."""
    runs_stream = run.inputs.stream("app_runs")
    sessions.track_sessions(
        runs_stream, run.output, rules=run.rules, interval=run.interval
    )


def _train_response(run: Run, *event_types: str) -> None:
    tables = (
        *run.inputs.ads(*event_types).values(),
        run.inputs.runs,
        run.inputs.installs,
    )
    run.keep(predict_response(*tables, run.output, run.rules))


def train_clicks(run: Run) -> None:
    """Train a click model and score the last day's impressions."""
    _train_response(run, "show", "click")


def train_conversions(run: Run) -> None:
    """Train a conversion model and score the last day's clicks."""
    _train_response(run, "click", "install")


def train_lookalikes(run: Run) -> None:
    """Build a lookalike audience seeded by players who installed from ads."""
    tables = (run.inputs.runs, run.inputs.installs, run.inputs.read("ad_installs"))
    run.keep(find_lookalikes(*tables, run.output, rules=run.rules))


def train_tastes(run: Run) -> None:
    """Train a preference model and recommend games to every active user."""
    run.keep(
        recommend_by_taste(
            run.inputs.runs, run.inputs.installs, run.output, rules=run.rules
        )
    )


def train_embeddings(run: Run) -> None:
    """Train an embedding for each game."""
    write_embeddings(
        Baskets.of_runs(run.inputs.runs, run.rules), f"{run.output}/embeddings"
    )


def train_segments(run: Run) -> None:
    """Cluster active players into segments by category preference."""
    profiles = build_category_profiles(run.inputs.runs, run.rules)
    replace_table(
        segment_players(profiles, f"{run.output}/segments"), f"{run.output}/players"
    )


def train_categories(run: Run) -> None:
    """Infer categories for uncategorised apps."""
    run.keep(infer_categories(run.inputs.runs, run.output))


def train_devices(run: Run) -> None:
    """Score device ids for signs of sharing, automation or click spam."""
    features = compute_device_features(run.inputs.runs, run.inputs.ads(), run.rules)
    run.keep(score_devices(features, run.output))


BATCH_JOBS = (
    load_runs,
    load_installs,
    load_ad_events,
    load_ad_counts,
    load_players,
    update_audience,
    update_neighbors,
    export_lists,
    train_clicks,
    train_conversions,
    train_lookalikes,
    train_tastes,
    train_embeddings,
    train_segments,
    train_categories,
    train_devices,
)

STREAM_JOBS = (
    stream_hourly_rates,
    stream_audience_rates,
    stream_members,
    stream_popularity,
    stream_pair_sums,
    stream_clicks,
    stream_sessions,
)

# Jobs that can read the offers' neighbour lists from a precomputed ranking.
LIST_JOBS = (export_lists, stream_audience_rates, stream_members)
