"""Registry of the jobs that run on a data directory, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from adtally.plans.ads.delivery import (
    ad_reach_frequency,
    frequency_cap_breaches,
    top_ads_per_app,
)
from adtally.plans.ads.earnings import ad_fatigue_curve, zone_yield_report
from adtally.plans.ads.exports import provider_log_export
from adtally.plans.ads.installs import (
    click_to_install_times,
    install_funnel,
    install_last_click_attribution,
)
from adtally.plans.ads.placements import (
    placement_adjusted_click_rates,
    placement_removal_attribution,
)
from adtally.plans.ads.providers import provider_settlement, provider_traffic_anomalies
from adtally.plans.ads.rate_changes import click_rate_change_drivers
from adtally.plans.archive.catchup import archive_catchup_merge
from adtally.plans.archive.erasure import archive_user_erasure
from adtally.plans.archive.expiry import archive_expiry
from adtally.plans.archive.migration import archive_schema_migration
from adtally.plans.archive.resends import archive_resend_removal
from adtally.plans.audience.activity import active_users_cube, rolling_active_users
from adtally.plans.audience.app_mix import app_audience_overlap, frequent_app_bundles
from adtally.plans.audience.lifetime_value import cohort_lifetime_value
from adtally.plans.audience.profiles import (
    sdk_version_history,
    user_profile_latest,
    user_sessions,
)
from adtally.plans.audience.retention import (
    channel_acquisition_quality,
    retention_cohorts,
    weekly_growth_accounting,
)
from adtally.plans.counters.audit import counts_cross_table_check, counts_gate_audit
from adtally.plans.counters.recount import event_counts_by_chosen_keys, local_day_report
from adtally.plans.counters.repair import counts_reconcile, counts_repair_from_archive
from adtally.plans.counters.rollup import counts_rollup_report
from adtally.plans.counters.spellings import counts_spelling_audit
from adtally.plans.fraud.devices import device_identity_graph
from adtally.plans.fraud.holdback import settlement_holdback
from adtally.plans.fraud.invalid_traffic import invalid_traffic_scores
from adtally.plans.fraud.rings import click_rings
from adtally.plans.models.churn import user_churn_prediction
from adtally.plans.models.clicks import click_prediction
from adtally.plans.models.forecast import active_users_forecast
from adtally.plans.models.recommendations import ad_recommendations
from adtally.plans.models.segments import user_segments
from adtally.plans.quality.fields import archive_field_profile
from adtally.plans.quality.handsets import client_clock_skew, shared_imei_audit
from adtally.plans.quality.releases import sdk_release_health
from adtally.plans.quality.topic import json_field_census, topic_offset_gaps
from adtally.plans.sketches.audiences import (
    approx_active_users_rollup,
    approx_provider_overlap,
)
from adtally.plans.sketches.new_users import approx_new_users
from adtally.plans.sketches.traffic import (
    approx_arrival_delay_quantiles,
    approx_heavy_hitters,
)
from adtally.plans.users.audit import user_report_reconcile
from adtally.plans.users.by_device import device_user_report
from adtally.plans.users.explain import new_user_list, user_report_restatement
from adtally.plans.users.registry import first_seen_merge
from adtally.plans.users.report import (
    topic_to_user_report,
    user_report_backfill,
    user_report_from_registry,
    user_report_upsert,
)
from adtally.streaming.ad_monitors import (
    approx_ad_reach_stream,
    sliding_click_rate_stream,
)
from adtally.streaming.app_sessions import app_sessions_stream
from adtally.streaming.archiving import (
    log_archive_stream,
    log_console_stream,
    typed_log_archive_stream,
)
from adtally.streaming.budgets import ad_budget_alerts_stream
from adtally.streaming.click_bursts import click_burst_alerts_stream
from adtally.streaming.click_matching import impression_click_match_stream
from adtally.streaming.counters import (
    apk_link_counts_stream_upsert,
    counts_moving_day_stream,
    counts_recovery_stream,
    cp_counts_stream_upsert,
    gs_counts_stream_upsert,
)
from adtally.streaming.downloads import stalled_downloads_stream
from adtally.streaming.event_counts import (
    counts_bounded_state_stream,
    custom_counter_job_stream,
    event_counts_stream,
)
from adtally.streaming.fanout import all_outputs_fanout_stream
from adtally.streaming.live_users import live_user_counts_stream
from adtally.streaming.quarantine import log_quarantine_stream
from adtally.streaming.spend import ad_spend_stream
from adtally.streaming.unique_events import deduplicated_counts_stream
from adtally.streaming.zones import zone_counts_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        sliding_click_rate_stream,
        approx_ad_reach_stream,
        app_sessions_stream,
        log_archive_stream,
        typed_log_archive_stream,
        log_console_stream,
        click_burst_alerts_stream,
        impression_click_match_stream,
        cp_counts_stream_upsert,
        apk_link_counts_stream_upsert,
        gs_counts_stream_upsert,
        counts_moving_day_stream,
        counts_recovery_stream,
        stalled_downloads_stream,
        event_counts_stream,
        custom_counter_job_stream,
        counts_bounded_state_stream,
        all_outputs_fanout_stream,
        live_user_counts_stream,
        log_quarantine_stream,
        deduplicated_counts_stream,
        zone_counts_stream,
        ad_spend_stream,
        ad_budget_alerts_stream,
        top_ads_per_app,
        ad_reach_frequency,
        frequency_cap_breaches,
        ad_fatigue_curve,
        zone_yield_report,
        install_funnel,
        install_last_click_attribution,
        click_to_install_times,
        placement_removal_attribution,
        placement_adjusted_click_rates,
        provider_settlement,
        provider_log_export,
        click_rate_change_drivers,
        provider_traffic_anomalies,
        archive_catchup_merge,
        archive_expiry,
        archive_user_erasure,
        archive_schema_migration,
        archive_resend_removal,
        rolling_active_users,
        active_users_cube,
        app_audience_overlap,
        frequent_app_bundles,
        user_profile_latest,
        sdk_version_history,
        user_sessions,
        retention_cohorts,
        cohort_lifetime_value,
        weekly_growth_accounting,
        channel_acquisition_quality,
        counts_gate_audit,
        counts_cross_table_check,
        event_counts_by_chosen_keys,
        local_day_report,
        counts_repair_from_archive,
        counts_reconcile,
        counts_rollup_report,
        counts_spelling_audit,
        device_identity_graph,
        invalid_traffic_scores,
        click_rings,
        settlement_holdback,
        user_churn_prediction,
        click_prediction,
        active_users_forecast,
        ad_recommendations,
        user_segments,
        archive_field_profile,
        client_clock_skew,
        shared_imei_audit,
        topic_offset_gaps,
        json_field_census,
        sdk_release_health,
        approx_active_users_rollup,
        approx_provider_overlap,
        approx_new_users,
        approx_heavy_hitters,
        approx_arrival_delay_quantiles,
        new_user_list,
        user_report_restatement,
        first_seen_merge,
        user_report_upsert,
        user_report_from_registry,
        user_report_backfill,
        user_report_reconcile,
        device_user_report,
        topic_to_user_report,
    )
}
