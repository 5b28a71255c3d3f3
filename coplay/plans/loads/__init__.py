"""Daily loads that validate raw logs and update the stored tables read by downstream jobs."""

from coplay.plans.loads.ad_events import ad_daily_counts_merge, ad_event_window_load
from coplay.plans.loads.audience_changes import audience_daily_changes
from coplay.plans.loads.installs import install_window_merge
from coplay.plans.loads.quality import app_category_table, input_quality_profile
from coplay.plans.loads.runs import app_run_validated_load

__all__ = [
    "ad_daily_counts_merge",
    "ad_event_window_load",
    "app_category_table",
    "app_run_validated_load",
    "audience_daily_changes",
    "input_quality_profile",
    "install_window_merge",
]
