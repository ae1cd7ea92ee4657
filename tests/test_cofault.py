"""Tests for co-fault grouping against a brute-force pairwise reference implementation."""

from itertools import permutations
from random import Random

import pytest

from fleetpulse import schemas
from fleetpulse.plans.devices import cofault
from fleetpulse.plans.devices.cofault import find_cofault_groups
from tests.support.compare import assert_rows
from tests.support.rows import MINUTE_MS, archive, create_df, make_message


def run_cofault_groups(spark, fault_minutes, sites, **options):
    faults = [
        make_message(d, minute * MINUTE_MS + 5, "2")
        for d in fault_minutes
        for minute in fault_minutes[d]
    ]
    registry_rows = [
        (dev_id, site, None, None, None, None) for dev_id, site in sites.items()
    ]
    devices_df = create_df(spark, schemas.REGISTERED_DEVICE_SCHEMA, registry_rows)
    return find_cofault_groups(archive(spark, faults), devices_df, **options)


def compute_expected_groups(fault_minutes, sites):
    onsets = {
        d: {m for m in minutes if m - 1 not in minutes}
        for d, minutes in fault_minutes.items()
    }
    adjacency = {}
    for a, b in permutations(sites, 2):
        if (
            sites[a] is not None
            and sites[a] == sites[b]
            and len(onsets[a] & onsets[b]) >= 2
        ):
            adjacency.setdefault(a, set()).add(b)
    for dev_id, neighbors in adjacency.items():
        component, frontier = set(), {dev_id}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        yield dev_id, sites[dev_id], min(component), len(component), len(neighbors)


@pytest.mark.parametrize("crowd_weight", [0, 0.3, 100])
def test_groups_match_reference_regardless_of_crowd_weight(spark, crowd_weight):
    rng = Random(4)
    dev_ids = [f"dev-{n:03}" for n in range(900)]
    fault_minutes = {
        d: set(rng.sample(range(-70, 70), rng.choice([1, 2, 3, 4, 7]))) for d in dev_ids
    }
    fault_minutes.update({dev_id: {3, 61} for dev_id in dev_ids[:5]})
    sites = {
        dev_id: rng.choice(["north"] * 8 + ["south", None]) for dev_id in dev_ids[:-20]
    }
    expected = list(compute_expected_groups(fault_minutes, sites))
    assert len({group_id for _, _, group_id, _, _ in expected}) > 3
    assert_rows(
        run_cofault_groups(spark, fault_minutes, sites, crowd_weight=crowd_weight),
        expected,
    )


def test_two_site_wide_faults_form_a_single_group(spark):
    dev_ids = [f"dev-{n:05}" for n in range(30_000)]
    groups_df = run_cofault_groups(
        spark, dict.fromkeys(dev_ids, (0, 10)), dict.fromkeys(dev_ids, "north")
    )
    summary_df = groups_df.groupBy("group_id", "group_size", "links").count()
    assert_rows(
        summary_df, [(dev_ids[0], len(dev_ids), len(dev_ids) - 1, len(dev_ids))]
    )


def test_candidate_pairs_scale_with_devices_and_links_for_long_histories(
    spark, monkeypatch
):
    rng = Random(5)
    candidate_dfs = []
    original = cofault._meetings

    def capture_candidates(*dfs):
        candidate_dfs.append(original(*dfs))
        return candidate_dfs[-1]

    monkeypatch.setattr(cofault, "_meetings", capture_candidates)
    excess_pair_counts = []
    for num_devices in (300, 1_200):
        fault_minutes = {
            f"dev-{n}": rng.sample(range(0, 4_000, 2), 20) for n in range(num_devices)
        }
        groups = run_cofault_groups(
            spark, fault_minutes, dict.fromkeys(fault_minutes, "north")
        ).collect()
        excess_pair_counts.append(
            candidate_dfs[-1].count() - sum(row.links for row in groups)
        )
    assert excess_pair_counts[1] < 5 * excess_pair_counts[0]
