"""Ad targeting based on the ranking: audiences, performance metrics and campaign planning."""

from coplay.plans.targeting.allocation import offer_user_allocation
from coplay.plans.targeting.attribution import (
    install_click_attribution,
    offer_user_funnel,
)
from coplay.plans.targeting.coverage import cold_offer_neighbors, offer_coverage_audit
from coplay.plans.targeting.delivery import offer_audience_export, user_best_offers
from coplay.plans.targeting.holdout import offer_incremental_lift
from coplay.plans.targeting.job import targeting_report_job
from coplay.plans.targeting.lift import (
    neighbor_seed_rates,
    own_audience_click_test,
    wave_rate_lift,
    wave_ring_rates,
)
from coplay.plans.targeting.planning import (
    audience_greedy_seeds,
    audience_reach_curve,
    offer_audience_overlap,
)
from coplay.plans.targeting.quality import (
    ad_install_activation,
    click_install_delays,
    offer_frequency_response,
)
from coplay.plans.targeting.reports import (
    app_event_counts,
    audience_ctr_report,
    audience_cvr_report,
    offer_ctr_report,
    offer_cvr_report,
)
from coplay.plans.targeting.waves import audience_wave_tables, offer_neighbors

__all__ = [
    "ad_install_activation",
    "app_event_counts",
    "audience_ctr_report",
    "audience_cvr_report",
    "audience_greedy_seeds",
    "audience_reach_curve",
    "audience_wave_tables",
    "click_install_delays",
    "cold_offer_neighbors",
    "install_click_attribution",
    "neighbor_seed_rates",
    "offer_audience_export",
    "offer_audience_overlap",
    "offer_coverage_audit",
    "offer_ctr_report",
    "offer_cvr_report",
    "offer_frequency_response",
    "offer_incremental_lift",
    "offer_neighbors",
    "offer_user_allocation",
    "offer_user_funnel",
    "own_audience_click_test",
    "targeting_report_job",
    "user_best_offers",
    "wave_rate_lift",
    "wave_ring_rates",
]
