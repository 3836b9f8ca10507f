"""Validate sketches and fitted models against exact results or held-out data."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from rowtide.operators import traffic
from rowtide.operators.anomalies import detect_hourly_anomalies
from rowtide.operators.forecast import forecast_volume
from rowtide.operators.gap_fit import fit_session_gap
from rowtide.operators.rows import union
from rowtide.plans import monitoring
from rowtide.plans.audits import mirror_column_profile
from rowtide.plans.billing_sql import WITH_CHANGES, WITH_TABLES, utc_day
from rowtide.plans.sessions import session_gap_fit
from rowtide.plans.sessions_sql import KEY_VALUE_LINES
from tests.shop import ITEMS, ORDERS, START, at, make_event, make_df
from tests.support import collect_dicts, query, collect_sorted_tuples

LINES_SCHEMA = "side string, line_no bigint, arrived_at timestamp, line_key string"


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_changed_keys_are_estimated_within_five_percent(spark, folder):
    exact = query(
        folder,
        f"""{WITH_CHANGES}
        SELECT db_name, table_name, span, count(*) AS n, count(DISTINCT row_id) AS n_keys
        FROM (SELECT *, unnest([{utc_day("committed_at")}::VARCHAR, 'all']) AS span FROM changes)
        WHERE row_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_tuples(monitoring.approx_changed_keys(spark, folder))
    assert [row[:4] for row in estimates] == [tuple(row.values())[:4] for row in exact]
    for row, exact_row in zip(estimates, exact):
        assert_close_count(row[4], exact_row["n_keys"])


def test_column_profiles_have_exact_null_counts_and_approx_distinct_counts(
    spark, folder
):
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(mirror_column_profile(spark, folder))
    }
    for table, alias in (
        ("data", "contract"),
        ("data_detail", "bill"),
        ("account", "account"),
    ):
        rows = query(
            folder, f"{WITH_TABLES} SELECT * EXCLUDE last_seq FROM {alias}_now"
        )
        for column in rows[0]:
            values = [row[column] for row in rows]
            n_rows, n_nulls, n_distinct = profiles.pop((table, column))
            assert (n_rows, n_nulls) == (len(values), values.count(None))
            assert_close_count(n_distinct, len(set(values) - {None}))
    assert not profiles


def assert_quantiles(row, lags):
    assert (row["n_changes"], row["max_micros"]) == (len(lags), lags[-1])
    for percentile in (50, 95, 99):
        min_rank = bisect_left(lags, row[f"p{percentile}_micros"]) + 1
        max_rank = bisect_right(lags, row[f"p{percentile}_micros"])
        expected_rank = percentile / 100 * len(lags)
        tolerance = 0.001 * len(lags) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= expected_rank <= max_rank + tolerance


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = query(
        folder,
        f"""{WITH_CHANGES}
        SELECT db_name, table_name, {utc_day("arrived_at")}, list(epoch_us(arrived_at) - epoch_us(committed_at)) AS lags
        FROM changes GROUP BY ALL""",
    )
    lags = {tuple(group.values())[:3]: sorted(group["lags"]) for group in groups}
    for row in collect_dicts(monitoring.replication_lag_quantiles(spark, folder)):
        assert_quantiles(row, lags.pop(tuple(row.values())[:3]))
    assert not lags


def test_merged_sketches_stay_accurate_when_input_exceeds_sketch_size(spark):
    timestamp_exprs = [
        "timestamp_micros(0) AS committed_at",
        "timestamp_micros(id) AS arrived_at",
    ]
    columns = ["'shop' AS db_name", "'orders' AS table_name", *timestamp_exprs]
    batches = [
        traffic.lag_sketches().of(spark.range(start, 900_000, 3).selectExpr(*columns))
        for start in range(3)
    ]
    (row,) = collect_dicts(
        traffic.compute_lag_quantiles(traffic.lag_sketches().merge(union(batches)))
    )
    assert_quantiles(row, range(900_000))


def test_fitted_session_gap_is_near_optimal(spark, folder):
    micros_sql = "epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY line_key ORDER BY arrived_at))"
    rows = query(
        folder,
        f"SELECT {micros_sql} AS micros FROM ({KEY_VALUE_LINES}) QUALIFY micros IS NOT NULL",
    )
    intervals = np.array([row["micros"] for row in rows]) / 1e6

    def compute_cost(gap):
        return sum(
            np.log1p(group).var() * len(group)
            for group in (intervals[intervals <= gap], intervals[intervals > gap])
            if len(group)
        )

    fit = session_gap_fit(spark, folder).first()
    assert (fit.n_pauses, fit.n_short) == (
        len(intervals),
        (intervals <= fit.gap_seconds).sum(),
    )
    assert fit.cost == pytest.approx(compute_cost(fit.gap_seconds))
    assert fit.cost <= 1.001 * min(map(compute_cost, set(intervals)))


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [([], (0, 0, 0, 0)), ([5], (0, 0, 0, 0)), ([0, 7, 14], (2, 7, 2, 0))],
)
def test_fit_session_gap_handles_too_few_intervals(spark, seconds, expected):
    lines_df = make_df(
        spark, [("left", second, at(second), "k") for second in seconds], LINES_SCHEMA
    )
    assert tuple(fit_session_gap(lines_df).first()) == expected


def test_forecast_outperforms_hour_of_week_mean_on_held_out_week(spark, sample_folder):
    hour_sql = (
        "(epoch_us(committed_at) - epoch_us(TIMESTAMP '2024-03-04')) // 3600000000"
    )
    count_rows = query(
        sample_folder,
        f"""{WITH_CHANGES}
        SELECT table_name, {hour_sql} AS h, count(*) AS n FROM changes WHERE db_name = 'billing' GROUP BY ALL""",
    )
    counts = {(row["table_name"], row["h"]): row["n"] for row in count_rows}
    weeks = np.array(
        [
            [counts.get((name, h), 0) for h in range(672)]
            for name in ("account", "data", "data_detail")
        ]
    ).reshape(3, 4, 168)
    _, _, actual, predicted = map(
        np.array,
        zip(
            *collect_sorted_tuples(
                monitoring.change_volume_forecast(spark, sample_folder)
            )
        ),
    )
    assert actual.tolist() == weeks[:, 3].ravel().tolist()
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).sum() < (
        (weeks[:, :3].mean(axis=1) - weeks[:, 3]) ** 2
    ).sum()


def test_forecast_captures_weekly_spike_without_holdout_leakage(spark):
    hours = [
        hour for hour in range(504) for _ in range(200 if hour % 168 == 30 else 2)
    ] + [600] * 500
    feed_df = make_df(
        spark,
        [
            make_event(seq, "orders", "c", second=3600 * hour)
            for seq, hour in enumerate(hours)
        ],
    )
    forecast = collect_sorted_tuples(forecast_volume(feed_df, [ITEMS, ORDERS], START))
    assert [row[3] for row in forecast] == pytest.approx(
        [0] * 168 + [2] * 30 + [200] + [2] * 137
    )


def test_only_injected_bursts_and_outages_are_flagged(spark):
    rng = np.random.default_rng(0)
    row = {"id": 1, "name": "a", "note": "a"}
    change_types = {"insert": ("c", None, row), "delete": ("d", row, None)}
    change_types |= {
        column: ("u", row, row | {column: "b"}) for column in ("name", "note")
    }
    anomalies = {
        100: ["name"] * 400,
        246: ["note"] * 45,
        414: ["delete"] * 45,
        294: [],
        295: ["name"],
    }
    changes = []
    for hour in range(504):
        volume = rng.poisson(25 + 20 * math.sin(hour * math.tau / 24))
        baseline = rng.choice(list(change_types), volume, p=[0.25, 0.05, 0.6, 0.1])
        changes += [
            (hour, change_type) for change_type in anomalies.get(hour, baseline)
        ]
    feed_df = make_df(
        spark,
        [
            make_event(seq, "orders", *change_types[change_type], second=3600 * hour)
            for seq, (hour, change_type) in enumerate(changes)
        ],
    )
    flagged = {
        row["hour_start"]: row["signal"]
        for row in collect_dicts(
            detect_hourly_anomalies(feed_df, [ORDERS]).filter("is_unusual")
        )
    }
    signals = {
        100: "volume",
        246: "column:note",
        294: "volume",
        295: "volume",
        414: "op:d",
    }
    assert flagged == {at(3600 * hour): signal for hour, signal in signals.items()}
