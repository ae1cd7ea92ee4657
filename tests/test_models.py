"""Evaluate the models on held-out data and on synthetic data with known patterns."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from fleetpulse import schemas
from fleetpulse.functions.times import DAY_MS, HOUR_MS
from fleetpulse.plans.models import (
    anomalies,
    fault_risk,
    forecast,
    queries,
    usage_clusters,
)
from fleetpulse.settings import TimeRange
from fleetpulse.sources import tables
from tests.support.compare import assert_rows, run_sql
from tests.support.odd_fleet import MIDNIGHT
from tests.support.rows import T0, MINUTE_MS, archive, create_df, make_message

ACTIVE_MINUTES_SQL = """
    SELECT DISTINCT dev_id, floor(t / 60000)::BIGINT AS minute
    FROM device_messages
    WHERE metric = 'alive' AND dev_id IS NOT NULL AND t IS NOT NULL
"""
LABELLED_CASES_SQL = f"""
    WITH slots AS (
        SELECT dev_id, t - t % 300000 AS slot_start, bool_or(v IS NOT DISTINCT FROM '2') AS faulty
        FROM device_messages
        WHERE metric = 'alive' AND dev_id IS NOT NULL AND t >= {MIDNIGHT}
        GROUP BY ALL
    )
    SELECT s.dev_id, s.slot_start, count(n.dev_id) > 0 AS label
    FROM slots s LEFT JOIN slots n
        ON n.dev_id = s.dev_id AND n.faulty AND n.slot_start - s.slot_start IN (300000, 600000)
    WHERE NOT s.faulty AND s.slot_start < {MIDNIGHT + DAY_MS}
    GROUP BY ALL
"""


def squared_distances(profiles, labels):
    return ((profiles - profiles.groupby(labels).transform("mean")) ** 2).sum(axis=1)


def area_under_roc(scored):
    ranks = scored.risk.rank()
    n_positives = scored.label.sum()
    u_statistic = ranks[scored.label].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(scored) - n_positives))


@pytest.mark.parametrize("fleet", ["medium_fleet", "odd_fleet"])
def test_usage_clusters_converge_and_beat_baseline(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    active_pdf = pd.DataFrame(run_sql(data_dir, ACTIVE_MINUTES_SQL))
    daypart_minutes = pd.crosstab(active_pdf.dev_id, active_pdf.minute % 1440 // 240)
    profiles = daypart_minutes.div(daypart_minutes.sum(axis=1), axis=0)
    clusters_pdf = (
        queries.device_usage_clusters(spark, data_dir).toPandas().set_index("dev_id")
    )

    assert (
        clusters_pdf.active_minutes.to_dict() == daypart_minutes.sum(axis=1).to_dict()
    )
    assert set(clusters_pdf.cluster) == {0, 1, 2, 3}
    assigned_distances = squared_distances(profiles, clusters_pdf.cluster)
    assert clusters_pdf.squared_distance.to_dict() == pytest.approx(
        assigned_distances.to_dict()
    )
    centroids = profiles.groupby(clusters_pdf.cluster).mean().to_numpy()
    nearest_distances = (
        ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.99
    baseline_distances = squared_distances(
        profiles, profiles.idxmax(axis=1).clip(upper=3)
    )
    assert assigned_distances.sum() <= baseline_distances.sum()


def test_one_cluster_per_distinct_profile_when_fewer_profiles_than_clusters(spark):
    heartbeats = [
        make_message("a", T0),
        make_message("b", T0),
        make_message("c", T0 + 18 * HOUR_MS),
    ]
    profiles_df = usage_clusters.build_usage_profiles(archive(spark, heartbeats))
    a, b, c = sorted(usage_clusters.cluster_profiles(profiles_df).collect())
    assert a.cluster == b.cluster != c.cluster
    assert a.squared_distance == c.squared_distance == 0


def test_fault_risk_ranks_next_day_faults_without_data_leakage(spark, medium_fleet):
    scored_df = queries.fault_risk_model(spark, medium_fleet)
    assert area_under_roc(scored_df.toPandas()) > 0.7

    noon = MIDNIGHT + 12 * HOUR_MS
    before_noon_df = fault_risk.score_period(
        tables.device_messages(spark, medium_fleet).where(col("t") < noon),
        tables.devices(spark, medium_fleet),
        TimeRange(MIDNIGHT, noon),
    )
    risks = {(row.dev_id, row.slot_start): row.risk for row in scored_df.collect()}
    for row in before_noon_df.collect():
        assert row.risk == pytest.approx(risks[row.dev_id, row.slot_start], abs=1e-6)


def test_fault_risk_scores_every_example_in_edge_case_data(spark, odd_fleet):
    scored_df = queries.fault_risk_model(spark, odd_fleet)
    assert_rows(
        scored_df.drop("risk"),
        [row.values() for row in run_sql(odd_fleet, LABELLED_CASES_SQL)],
    )
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_fault_risk_defaults_to_one_half_without_history(spark):
    devices_df = schemas.create_empty_df(spark, schemas.REGISTERED_DEVICE_SCHEMA)
    period = TimeRange(T0, T0 + DAY_MS)
    scored_df = fault_risk.score_period(
        archive(spark, [make_message("a", T0)]), devices_df, period
    )
    assert_rows(scored_df, [("a", T0, False, 0.5)])


def test_forecast_beats_mean_baseline_on_held_out_week(spark, medium_fleet):
    forecast_pdf = queries.open_count_forecast(spark, medium_fleet).toPandas()
    period = TimeRange.parse("2025-02-26 00:00:00", "2025-03-05 00:00:00")
    assert sorted(forecast_pdf.window_start) == list(
        range(period.start_ms, period.end_ms, MINUTE_MS)
    )

    history_df = tables.window_stats(spark, medium_fleet).where(
        ~period.holds("window_start")
    )
    mean = history_df.select(avg("open_count")).first()[0]
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().mean() < 0.6 * (
        mean - forecast_pdf.actual
    ).abs().mean()
    holdout_forecast_df = forecast.forecast_period(history_df, period).select(
        "window_start", "forecast"
    )
    assert_rows(
        holdout_forecast_df,
        forecast_pdf[["window_start", "forecast"]].itertuples(index=False),
    )


@pytest.mark.parametrize("fleet", ["odd_fleet", "no_fleet"])
def test_forecast_is_complete_with_little_or_no_history(spark, request, fleet):
    forecast_pdf = queries.open_count_forecast(
        spark, request.getfixturevalue(fleet)
    ).toPandas()
    assert len(forecast_pdf) == 10_080
    assert (np.isfinite(forecast_pdf.forecast) & (forecast_pdf.forecast >= 0)).all()


def test_injected_outliers_get_highest_anomaly_scores(spark):
    random = Random(8)

    def generate_messages(dev_id, interval_ms, mean_celsius, unit="°C"):
        for n in range(40):
            t = T0 + n * interval_ms + random.randrange(2000)
            celsius = random.gauss(mean_celsius, 1)
            reading = celsius * 1.8 + 32 if unit == "°F" else celsius
            yield from (
                make_message(dev_id, t),
                make_message(dev_id, t, f"{reading:.2f}", "temp", unit=unit),
            )

    device_specs = [(f"pump-{n}", MINUTE_MS, 40) for n in range(20)] + [
        (f"oven-{n}", MINUTE_MS, 200) for n in range(20)
    ]
    device_specs += [
        ("pump-hot", MINUTE_MS, 200),
        ("oven-slow", 2 * MINUTE_MS, 200),
        ("pump-fahrenheit", MINUTE_MS, 40, "°F"),
    ]
    registry_rows = [
        (dev_id, None, dev_id[:4], None, None, None) for dev_id, *_ in device_specs
    ]
    scores_df = anomalies.compute_anomaly_scores(
        archive(
            spark, [row for spec in device_specs for row in generate_messages(*spec)]
        ),
        create_df(spark, schemas.REGISTERED_DEVICE_SCHEMA, registry_rows),
    )
    assert scores_df.count() == len(device_specs)
    assert_rows(
        scores_df.where("anomaly_score > 3").select("dev_id", "top_trait"),
        [("pump-hot", "temp_level"), ("oven-slow", "heartbeat_interval")],
    )


def test_each_active_device_in_edge_case_data_gets_one_finite_anomaly_score(
    spark, odd_fleet
):
    scores_pdf = queries.device_anomaly_scores(spark, odd_fleet).toPandas()
    active_devices = {row["dev_id"] for row in run_sql(odd_fleet, ACTIVE_MINUTES_SQL)}
    assert sorted(scores_pdf.dev_id) == sorted(active_devices)
    assert np.isfinite(scores_pdf.anomaly_score).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.device_usage_clusters,
        queries.fault_risk_model,
        queries.device_anomaly_scores,
    ],
)
def test_empty_fleet_returns_no_rows(spark, no_fleet, query):
    assert query(spark, no_fleet).collect() == []


def test_anomaly_scores_use_all_readings_and_group_peers_by_device_model(spark):
    def make_readings(dev_id, value, unit):
        return [
            make_message(dev_id, T0 + n * MINUTE_MS, value, "mode", unit=unit)
            for n in range(30)
        ]

    normal_readings = [
        row for n in range(20) for row in make_readings(f"pump-{n}", "1", None)
    ]
    outliers = {
        "pump-high": "900",
        "pump-higher": "9000",
        "pump-absurd": "9" * 200,
        "rare-1": "500",
    }
    messages = normal_readings + [
        row
        for dev_id, value in outliers.items()
        for row in make_readings(dev_id, value, "")
    ]
    registry_rows = [
        (dev_id, None, dev_id[:4], None, None, None)
        for dev_id in {m[0] for m in messages}
    ]
    devices_df = create_df(spark, schemas.REGISTERED_DEVICE_SCHEMA, registry_rows)
    scores_df = anomalies.compute_anomaly_scores(archive(spark, messages), devices_df)
    scores_pdf = scores_df.toPandas().set_index("dev_id")
    assert (
        scores_pdf.anomaly_score["pump-higher"]
        > scores_pdf.anomaly_score["pump-high"]
        > 3
    )
    assert scores_pdf.top_trait["pump-absurd"] == "mode_unitless_extremes"
    assert (scores_pdf.peer_count["rare-1"], scores_pdf.anomaly_score["rare-1"]) == (
        1,
        0,
    )


def test_clustering_warns_when_not_converged(spark):
    profile_expr = f"array({', '.join(f'rand({daypart})' for daypart in usage_clusters.DAYPARTS)}) AS profile"
    profiles_df = spark.range(300).selectExpr(
        "id AS dev_id", "1 AS active_minutes", profile_expr
    )
    with pytest.warns(UserWarning, match="not settled"):
        usage_clusters.cluster_profiles(profiles_df, max_passes=1)
