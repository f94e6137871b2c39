"""Compare placement attribution and click rates with independently computed results."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from adtally.operators.markov import compute_removal_effects
from adtally.plans.ads.placements import (
    fit_adjusted_click_rates,
    placement_removal_attribution,
    compute_markov_attribution,
)
from adtally.schema import create_local_dataframe
from adtally.sinks.tables import long_columns, text
from tests.support import (
    assert_same_rows,
    clock,
    make_log_df,
    collect_rows,
    fetch_sql_rows,
)


def compute_conversion_probability(journeys, removed_placement=None):
    """Solve the Markov chain of (placements, converted) journeys, dropping transitions out of `removed_placement`."""
    states = [
        None,
        *{placement for placements, _ in journeys for placement in placements},
        False,
        True,
    ]
    transitions = np.zeros((len(states), len(states)))
    for placements, converted in journeys:
        for source, target in pairwise([None, *placements, converted]):
            transitions[states.index(source), states.index(target)] += (
                source is None or source != removed_placement
            )
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    return np.linalg.inv(np.eye(len(states)) - transitions)[0, -1]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_attribution_matches_brute_force_removal_effects(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = defaultdict(list)
    query = "SELECT DISTINCT imei, ad_id, event_time, location_id, event FROM log_rows"
    for imei, ad_id, ts, placement, code in fetch_sql_rows(data_dir, query):
        if None not in (imei, ad_id, ts):
            events[imei, ad_id].append((ts, placement, code))
    journeys = []
    for sorted_events in events.values():
        install_ts = next((ts for ts, _, code in sorted_events if code == "803"), None)
        impressions = [
            placement
            for ts, placement, code in sorted_events
            if code == "100" and ts <= (install_ts or ts)
        ]
        if placements := [
            placement for placement in impressions if placement is not None
        ]:
            journeys.append((placements, install_ts is not None))

    journey_counts = Counter(
        placement for placements, _ in journeys for placement in set(placements)
    )
    baseline = compute_conversion_probability(journeys)
    removal_probs = {
        placement: compute_conversion_probability(journeys, placement)
        for placement in journey_counts
    }
    total_effect = sum(baseline - p for p in removal_probs.values())
    expected = [
        (placement, journey_counts[placement], p, (baseline - p) / total_effect)
        for placement, p in removal_probs.items()
    ]
    assert_same_rows(
        collect_rows(placement_removal_attribution(spark, data_dir)), expected
    )


def test_unreachable_conversion_has_zero_probability_and_credit_is_null_without_installs(
    spark,
):
    events = [
        ("u", "100", "a"),
        ("u", "100", "b"),
        ("v", "100", "a"),
        ("v", "100", "c"),
        ("u", "803", None),
    ]
    rows = [
        {
            "imei": user,
            "ad_id": "ad",
            "event": code,
            "location_id": placement,
            "server_time": clock(second),
        }
        for second, (user, code, placement) in enumerate(events)
    ]
    expected = [("a", 2, 0.0, 0.5), ("b", 1, 0.0, 0.5), ("c", 1, 0.5, 0.0)]
    assert (
        collect_rows(compute_markov_attribution(make_log_df(spark, rows))) == expected
    )
    assert collect_rows(compute_markov_attribution(make_log_df(spark, rows[:-1]))) == [
        (*row[:2], 0.0, None) for row in expected
    ]


def test_removal_effects_are_exact_with_nearly_absorbing_state(spark):
    journeys = [
        ("ab", True),
        ("ac", False),
        ("b", False),
        ("b" + "c" * 400 + "a", True),
        ("cb", False),
    ]
    counts = Counter(
        (*edge, converted)
        for states, converted in journeys
        for edge in pairwise([None, *states])
    )
    schema = text("source", "target") | {"converted": "boolean"} | long_columns("count")
    transitions_df = create_local_dataframe(
        spark, [(*edge, count) for edge, count in counts.items()], schema
    )
    baseline = compute_conversion_probability(journeys)
    removal_probs = {
        state: compute_conversion_probability(journeys, state) for state in "abc"
    }
    assert_same_rows(
        collect_rows(compute_removal_effects(transitions_df)),
        [(state, p, baseline - p) for state, p in removal_probs.items()],
    )


def test_adjusted_click_rates_correct_for_placement_bias(spark):
    counts = [
        ("x", "good", 10, 4),
        ("x", "weak", 10, 1),
        ("y", "weak", 20, 2),
        ("z", "dead", 5, 0),
        ("x", "none", 0, 3),
    ]
    rows = [
        {"imei": "u", "ad_id": ad, "location_id": placement, "event": code}
        for ad, placement, impressions, clicks in counts
        for code in ["100"] * impressions + ["101"] * clicks
    ]
    x, y, z = collect_rows(fit_adjusted_click_rates(make_log_df(spark, rows)))
    assert (x[:3], y[:3], z) == (("x", 20, 5), ("y", 20, 2), ("z", 5, 0, 0.0))
    assert y[3] == pytest.approx(x[3], rel=1e-4)
