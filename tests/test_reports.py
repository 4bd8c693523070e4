"""Tests for reports run with non-default parameters."""

from __future__ import annotations

import pytest

from railbeat.parameters import GapCheckConfig, name_list
from railbeat.plans import maintenance, reports
from railbeat.plans.common_sql import IS_ELIGIBLE, METRICS_CTE, NOW, by_factor, by_z
from railbeat.plans.maintenance_sql import LOOKBACK_DEPARTURES
from railbeat.plans.reports_sql import GAP_ALERTS
from railbeat.reports import gap_alerts
from railbeat.sources.tables import AppendTable
from tests.compare import assert_same_rows, fetch_rows


@pytest.mark.parametrize(
    ("name", "lowest", "highest"),
    [
        ("lookback_min", 5, 1440),
        ("z_limit", 2, 5),
        ("gap_factor", 1.2, 5),
        ("top_n", 1, 20),
    ],
)
def test_gap_check_config_validates_ranges(name, lowest, highest):
    for value in (lowest, highest):
        assert getattr(GapCheckConfig(**{name: value}), name) == value
    for value in (lowest - 0.01, highest + 0.01, float("nan")):
        with pytest.raises(ValueError, match=name):
            GapCheckConfig(**{name: value})


@pytest.mark.parametrize("threshold_min", [0, 241])
def test_freshness_alert_rejects_out_of_range_threshold(spark, folders, threshold_min):
    with pytest.raises(ValueError, match="threshold_min"):
        reports.freshness_alert(spark, folders["empty"], threshold_min=threshold_min)


def test_name_list_accepts_strings_and_collections():
    assert name_list(None) == name_list(",") == []
    assert name_list("a,, b") == name_list(["a", "", " b"]) == ["a", " b"]


@pytest.mark.parametrize(
    ("stations", "routes", "condition"),
    [
        ("elm,,fir,elm", None, "station_uri IN ('elm', 'fir')"),
        (["hub"], "blue_subway", "station_uri = 'hub' AND route_uri = 'blue_subway'"),
    ],
)
def test_explicit_filters_override_top_pairs(
    spark, folders, stations, routes, condition
):
    config = GapCheckConfig(
        1440, z_limit=2.5, gap_factor=1.2, stations=stations, routes=routes
    )
    expected = fetch_rows(
        folders["awkward"],
        f"""WITH {METRICS_CTE} SELECT row_id FROM metrics
        WHERE dep_ts >= {NOW} - 86400 AND {condition} AND {IS_ELIGIBLE}
            AND ({by_z("2.5")} OR {by_factor("1.2")})""",
    )
    assert expected
    alerts_df = reports.gap_alerts(spark, folders["awkward"], check=config)
    assert_same_rows(alerts_df.select("row_id"), expected)


def test_skew_handling_does_not_change_gap_alerts(spark, folders, monkeypatch):
    monkeypatch.setattr(gap_alerts, "NEVER_HOT_ROWS", 0)
    data_dir = folders["awkward"]
    assert_same_rows(
        reports.gap_alerts(spark, data_dir), fetch_rows(data_dir, GAP_ALERTS)
    )


def test_summary_returns_one_row_when_no_departures_match(spark, folders):
    summary_df = reports.headway_summary(spark, folders["awkward"], stations="nowhere")
    assert_same_rows(summary_df, [(0, None, None, None)])


def test_health_checks_threshold_before_rounding(spark, folders):
    data_dir = folders["awkward"]
    latest_ts = fetch_rows(data_dir, "SELECT max(dep_ts) FROM departures")[0][0]
    results = [
        reports.health(spark, data_dir, latest_ts + lag).first() for lag in (600, 601)
    ]
    assert [row[:2] for row in results] == [(True, 10.0), (False, 10.0)]


def test_digest_is_not_sent_without_alerts(spark, folders, tmp_path):
    reports.gap_alert_digest(spark, folders["empty"], out=str(tmp_path))
    assert AppendTable(spark, f"{tmp_path}/alerts/gap").read().isEmpty()


def test_lookback_filters_by_station_and_route(spark, folders):
    data_dir = folders["awkward"]
    df = maintenance.lookback_departures(
        spark, data_dir, stations="hub", routes="red_subway"
    )
    condition = "station_uri = 'hub' AND route_uri = 'red_subway'"
    assert_same_rows(df, fetch_rows(data_dir, f"{LOOKBACK_DEPARTURES} AND {condition}"))


def test_digests_at_same_check_time_are_deduplicated_per_config(
    spark, folders, tmp_path
):
    for config in [
        GapCheckConfig(stations="nowhere"),
        GapCheckConfig(),
        GapCheckConfig(1440),
        GapCheckConfig(),
    ]:
        reports.gap_alert_digest(
            spark, folders["awkward"], out=str(tmp_path), check=config
        )
    assert AppendTable(spark, f"{tmp_path}/alerts/gap").read().count() == 2
