"""Check that estimates stay within their error bounds and the forecast beats a mean baseline on held-out data."""

import math
from datetime import datetime, timedelta

import pytest

from tallywire.plans.baselines import approx_kpi_percentiles, kpi_traffic_forecast
from tallywire.plans.intake import approx_reporting_entities
from tallywire.sources.tables import Tables
from tests.model.basics import group_by_key, mean
from tests.support import assert_same_rows, collect_tuples

DAY = datetime(2024, 12, 20)


@pytest.fixture(params=["awkward_network", "sample_network"])
def network(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, network):
    groups = group_by_key(
        ((row.vendor, row.datalevel, row.frequency, code), value)
        for row in network.store
        for code, value in row.values.items()
    )
    estimates = collect_tuples(approx_kpi_percentiles(spark, network.folder))
    exact_stats = [
        (*key, len(group), min(group), max(group)) for key, group in groups.items()
    ]
    assert_same_rows([row[:7] for row in estimates], exact_stats)
    for row in estimates:
        values = sorted(groups[row[:4]])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[7:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, network):
    groups = group_by_key(
        ((sample.topic, period), sample)
        for sample in network.samples
        for period in (f"{sample.time:%Y%m%d%H}", f"{sample.time:%Y%m%d}", "ALL")
    )
    estimates = collect_tuples(approx_reporting_entities(spark, network.folder))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(group)) for key, group in groups.items()],
    )
    for row in estimates:
        exact_counts = [
            len({getattr(sample, name) for sample in groups[row[:2]]})
            for name in ("host", "entity")
        ]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_distinct_counts_are_within_five_percent_at_high_cardinality(spark):
    template = (
        '{"name":"a","tags":{"agent_host":"h%d"},"fields":{"a":1},"timestamp":%d}'
    )
    payload_expr = f"format_string('{template}', id % 60000, id)"
    messages_df = spark.range(120_000).selectExpr(
        "'pm' AS topic", f"{payload_expr} AS payload"
    )
    overall = (
        approx_reporting_entities(spark, Tables(spark, counter_messages=messages_df))
        .where("period = 'ALL'")
        .first()
    )
    assert overall.host_estimate == pytest.approx(60_000, rel=0.05)


def _hourly_traffic(network):
    hourly = {
        key: history
        for key, history in network.histories.items()
        if key[-1] == "PERHOUR"
    }
    return {
        key: {
            slot: row.values["1001"]
            for slot, row in history.items()
            if "1001" in row.values
        }
        for key, history in hourly.items()
    }


def _get_training_values(series):
    return [value for slot, value in series.items() if slot < DAY]


def test_every_trained_series_has_a_finite_non_negative_forecast_per_hour(
    spark, network
):
    forecasts = collect_tuples(kpi_traffic_forecast(spark, network.folder))
    expected = [
        (*key, hour, len(_get_training_values(series)), series.get(hour))
        for key, series in _hourly_traffic(network).items()
        if len(_get_training_values(series)) >= 24
        for hour in (DAY + timedelta(hours=step) for step in range(24))
    ]
    assert expected
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert all(0 <= row[-1] < math.inf for row in forecasts)


def test_forecast_beats_training_mean_without_data_leakage(spark, sample_network):
    forecasts = collect_tuples(kpi_traffic_forecast(spark, sample_network.folder))
    traffic = _hourly_traffic(sample_network)
    held_out = [row for row in forecasts if row[8] is not None]
    baseline_error = sum(
        abs(row[8] - mean(_get_training_values(traffic[row[:6]]))) for row in held_out
    )
    assert sum(abs(row[8] - row[9]) for row in held_out) <= 0.7 * baseline_error
    training_df = (
        Tables(spark, sample_network.folder)
        .read("kpi_store")
        .where(f"slot_ts < '{DAY}'")
    )
    training_only_forecasts = collect_tuples(
        kpi_traffic_forecast(spark, Tables(spark, kpi_store=training_df.repartition(5)))
    )
    assert {row[:7]: row[9] for row in training_only_forecasts} == {
        row[:7]: row[9] for row in forecasts
    }
