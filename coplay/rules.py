"""Business rules for filtering app runs and sizing audiences."""

from __future__ import annotations

from dataclasses import dataclass

# Rank cutoffs for the audience waves: wave k is built from the top k games of every offer.
WAVES = (20, 40, 100, 200)
WIDEST_WAVE = WAVES[-1]

# Length of a game's "related games" list.
LIST_LENGTH = 20

# Maximum uptime gap between runs in the same play session, in seconds (30 minutes).
SESSION_GAP = 1800

# Largest per-user run limit at which Spark still drops heavy users' excess rows before the shuffle.
MAX_RUNS_UPPER_BOUND = 999

# Number of times a self-paired game appears in its own list, for each self_pairs mode.
SELF_PAIR_COPIES = {"twice": 2, "once": 1, "drop": 0}


@dataclass(frozen=True)
class Rules:
    """Configuration for the co-usage ranking.

    Attributes:
        category_prefix: A run is a game run if its category starts with this prefix.
        category_pattern: A regular expression to search for in the category instead. Unlike
            the prefix, it does not support predicate pushdown.
        min_runs: Users with fewer game runs generate no pairs.
        max_runs: Users with at least this many game runs generate no pairs. Those with more are
            heavy users (shared ids, bots) and are also excluded from popularity counts.
        self_pairs: Whether a game that users run repeatedly is listed as its own neighbour
            "twice" (once per direction), "once", or not at all ("drop").
        rank_digits: Decimal places of the score used for ranking. Rounding keeps the order of
            floating-point additions from changing the ranks.
    """

    category_prefix: str = "game_"
    category_pattern: str | None = None
    min_runs: int = 2
    max_runs: int = 50
    self_pairs: str = "twice"
    rank_digits: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.min_runs < self.max_runs:
            raise ValueError("min_runs must be at least 1 and below max_runs")
        if self.max_runs > MAX_RUNS_UPPER_BOUND:
            raise ValueError(f"max_runs must not exceed {MAX_RUNS_UPPER_BOUND}")
        if self.self_pairs not in SELF_PAIR_COPIES:
            raise ValueError(f"self_pairs must be one of {', '.join(SELF_PAIR_COPIES)}")


DEFAULT_RULES = Rules()
