"""Tests that check sketches against exact counts and evaluate models on held-out data."""

import math
import os
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from registerflow.models.listing_date import fit_listing_dates, predict_listing_dates
from registerflow.models.refusal_risk import (
    fit_refusal_risk,
    build_risk_features,
    with_refusal_probability,
)
from registerflow.models.strictness import with_expected_refusals
from registerflow.models.volume import forecast_volumes
from registerflow.operators.sketches import estimate_weekly_number_quantiles
from registerflow.plans import estimating, sql
from registerflow.sources.tables import read_table
from tests.support import (
    parse_timestamp,
    parse_date,
    create_df,
    run_sql,
    read_stored_rows,
    sort_rows,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def get_requested_numbers(data_dir: str) -> list[int]:
    return (
        run_sql(data_dir, sql.statement("normalize_request"))["application_number"]
        .drop_null()
        .to_pylist()
    )


def test_distinct_estimates_are_within_five_percent(spark, sample):
    exact = {
        row["period"]: row
        for row in run_sql(sample, sql.statement("calendar_report")).to_pylist()
    }
    estimates = estimating.approx_distinct_applications(spark, sample).collect()
    record_counts = {period: row["total_applications"] for period, row in exact.items()}
    assert {row.period: row.records for row in estimates} == record_counts
    for row in estimates:
        assert row.distinct_estimate == pytest.approx(
            exact[row.period]["distinct_applications"], rel=0.05, abs=2
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    max_long = 2**63 - 1
    sizes = {
        parse_date("2025-01-06"): 1,
        parse_date("2025-01-13"): 7,
        parse_date("2025-01-20"): 200_000,
    }
    weeks_df = create_df(spark, [*sizes.items(), (None, 3)], "monday DATE, size INT")
    register_df = weeks_df.selectExpr(
        "monday", "explode(sequence(0, size - 1)) AS below"
    ).selectExpr(
        "date_add(monday, below % 7) AS date_range_start",
        f"{max_long} - below AS application_number",
    )
    rows = estimate_weekly_number_quantiles(register_df.repartition(5)).collect()
    assert {row.week_start: row.records for row in rows} == sizes
    for _, size, *quantiles in rows:
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            rank = size - (max_long - quantile)
            assert (
                1 <= rank <= size and abs(rank - probability * size) <= 0.01 * size + 1
            )


def test_frequent_searches_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, data
):
    counts = {1: 30_000, 2: 200, 3: 99, **dict.fromkeys(range(10, 69_711), 1)}
    texts = [str(number) for number, count in counts.items() for _ in range(count)]
    rows = [(index, text, None, None, None) for index, text in enumerate(texts)]
    data.add(
        "search_requests", random.Random(7).sample(rows, len(rows)) + rows[-1:] * 500
    )
    top_searches = dict(estimating.approx_top_searches(spark, data.path).collect())
    assert top_searches == {
        1: pytest.approx(30_000, abs=100),
        2: pytest.approx(200, abs=100),
    }


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, sample, warehouse):
    listed_numbers = {
        row["application_number"]
        for row in read_stored_rows(sample, "decision_register")
    }
    might_contain = dict(
        estimating.approx_lookup_filter(spark, sample, warehouse.root).collect()
    )
    assert might_contain.keys() == set(get_requested_numbers(sample))
    assert all(
        might_contain[number] for number in might_contain.keys() & listed_numbers
    )
    assert (
        statistics.mean(
            might_contain[number] for number in might_contain.keys() - listed_numbers
        )
        <= 0.02
    )
    files = warehouse.table("membership_filter").read().inputFiles()
    assert (
        sum(os.path.getsize(file.removeprefix("file://")) for file in files)
        <= 3 * len(listed_numbers) + 1000
    )


def assert_marginal_totals_match(rows: list) -> None:
    for margin in ("publisher", "month_start"):
        fitted_totals = Counter()
        target_totals = Counter()
        for row in rows:
            fitted_totals[row[margin]] += row.expected_refused
            target_totals[row[margin]] += row.refused_count + 0.5
        assert fitted_totals == pytest.approx(target_totals, rel=1e-9)


def test_expected_refusals_match_marginals_and_factor_by_publisher_and_month(
    spark, sample
):
    rows = estimating.expected_refusals(spark, sample).collect()
    assert_marginal_totals_match(rows)
    rates = defaultdict(dict)
    for row in rows:
        rates[row.publisher][row.month_start] = row.expected_refused / (
            row.total_applications + 1
        )
    reference_rates = max(rates.values(), key=len)
    for publisher_rates in rates.values():
        ratios = [
            publisher_rates[month] / reference_rates[month]
            for month in publisher_rates.keys() & reference_rates.keys()
        ]
        assert ratios == pytest.approx(ratios[:1] * len(ratios))


def test_expected_refusals_converge_when_publishers_share_few_months(spark):
    rng = random.Random(8)
    chain = [
        (f"p{index}", parse_date(f"{2021 + index + step}-01-01"))
        for index in range(40)
        for step in (0, 1)
    ]
    cells = [
        (*cell, total := rng.choice([1, 30, 5000]), rng.randrange(total + 1))
        for cell in chain
    ]
    cells.append(("alone", parse_date("2020-01-01"), 4, 0))
    monthly_df = create_df(
        spark,
        cells,
        "publisher STRING, month_start DATE, total_applications LONG, refused_count LONG",
    )
    assert_marginal_totals_match(
        with_expected_refusals(monthly_df, max_passes=60).collect()
    )


def test_volume_forecast_beats_mean_baseline(spark, sample, warehouse):
    forecasts = estimating.forecast_weekly_volume(
        spark, sample, warehouse.root
    ).collect()
    means = run_sql(
        sample,
        f"""SELECT publisher, count(*) * 7 / (DATE '2025-01-06' - date_trunc('week', min(date_range_start))::DATE)
        FROM ({sql.statement("published_register")})
        WHERE publisher IS NOT NULL AND date_range_start < DATE '2025-01-06' GROUP BY publisher""",
    )
    baseline = dict(sort_rows(means))
    assert Counter(row.publisher for row in forecasts) == dict.fromkeys(baseline, 12)
    model_error = sum(abs(row.forecast_volume - row.actual_volume) for row in forecasts)
    baseline_error = sum(
        abs(baseline[row.publisher] - row.actual_volume) for row in forecasts
    )
    assert model_error < 0.7 * baseline_error
    reported_errors = warehouse.table("volume_forecast_errors").read().first()
    assert tuple(reported_errors) == pytest.approx((model_error, baseline_error))


def test_volume_forecast_uses_only_data_before_cutoff(spark):
    cutoff = parse_date("2025-01-06")
    history_rows = [
        ("steady", cutoff - timedelta(weeks=weeks_ago), 10)
        for weeks_ago in range(1, 60)
    ]
    weekly_rows = [*history_rows, ("steady", cutoff, 9000), ("newcomer", cutoff, 5)]
    weekly_df = create_df(
        spark, weekly_rows, "publisher STRING, week_start DATE, total_applications LONG"
    )
    forecasts_df = forecast_volumes(weekly_df, cutoff)
    assert sort_rows(forecasts_df) == sort_rows(
        [("steady", cutoff + timedelta(weeks=n), 10.0, 10.0) for n in range(12)]
    )


def test_listing_date_error_is_at_most_quarter_of_median_baseline(spark, sample):
    first_listing_sql = "SELECT application_number, min(date_range_start) AS listed FROM decision_register GROUP BY ALL"
    listing_dates = dict(
        sort_rows(run_sql(sample, f"{first_listing_sql} HAVING listed IS NOT NULL"))
    )
    rows = estimating.predict_decision_date(spark, sample).collect()
    held_out = {
        number: date for number, date in listing_dates.items() if number % 5 == 0
    }
    pending = dict.fromkeys(set(get_requested_numbers(sample)) - listing_dates.keys())
    assert sort_rows([row[:2] for row in rows]) == sort_rows(
        list((held_out | pending).items())
    )
    assert all(row.predicted_date for row in rows)
    median = statistics.median_low(
        date for number, date in listing_dates.items() if number % 5
    )
    model_error = sum(
        abs(row.predicted_date - row.actual_date).days
        for row in rows
        if row.actual_date
    )
    assert model_error <= sum(abs(date - median).days for date in held_out.values()) / 4


def test_volume_forecast_learns_seasonality_from_multi_year_history(spark):
    cutoff = parse_date("2025-01-06")
    weekly_rows = [
        ("a", cutoff - timedelta(weeks=weeks_ago), 900 if weeks_ago == 4 * 52 else 10)
        for weeks_ago in range(1, 5 * 52)
    ]
    history_df = create_df(
        spark, weekly_rows, "publisher STRING, week_start DATE, total_applications LONG"
    )
    forecast_by_week = dict(
        forecast_volumes(history_df, cutoff)
        .select("week_start", "forecast_volume")
        .collect()
    )
    assert (
        forecast_by_week[cutoff]
        > 3 * forecast_by_week[cutoff + timedelta(weeks=8)]
        == pytest.approx(30)
    )


def test_prediction_falls_back_to_last_search_date_without_listings(spark, data):
    data.add(
        "search_requests",
        [
            (
                1,
                "7",
                None,
                parse_timestamp("2024-02-03 04:05"),
                parse_timestamp("2024-02-04"),
            )
        ],
    )
    assert estimating.predict_decision_date(
        spark, data.path
    ).first().predicted_date == parse_date("2024-02-03")


def test_fits_separate_trend_per_number_series(spark):
    origins = [-70_000, 0, 5_000_000, 2**63 - 2**14]
    start = parse_date("2024-01-01")
    training_rows = [
        (origin + step, start + timedelta(step // 10))
        for origin in origins
        for step in range(1, 3000, 2)
    ]
    model = fit_listing_dates(
        create_df(spark, training_rows, "application_number LONG, listing_date DATE")
    )
    expected = [
        (origin + step, start + timedelta(step // 10))
        for origin in origins
        for step in (10, 1500, 3400)
    ]
    for row in predict_listing_dates(
        create_df(spark, expected, "application_number LONG, due DATE"), model
    ).collect():
        assert abs(row.predicted_date - row.due).days <= 2


def test_refusal_risk_beats_base_rate(spark, sample, warehouse):
    labeled_rows = [
        row
        for row in read_stored_rows(sample, "decision_register")
        if row["decision"] in ("Approved", "Refused")
    ]
    base_rate = statistics.mean(
        row["decision"] == "Refused"
        for row in labeled_rows
        if row["application_number"] % 5
    )
    rows = estimating.refusal_risk_model(spark, sample, warehouse.root).collect()
    held_out = [
        (row["id"], row["decision"] == "Refused")
        for row in labeled_rows
        if row["application_number"] % 5 == 0
    ]
    assert sorted((row.id, row.refused) for row in rows) == sorted(held_out)

    def log_loss(predict_proba) -> float:
        return -statistics.mean(
            math.log(predict_proba(row) if row.refused else 1 - predict_proba(row))
            for row in rows
        )

    losses = log_loss(lambda row: row.refusal_probability), log_loss(
        lambda _: base_rate
    )
    assert losses[0] <= 0.98 * losses[1]
    assert tuple(
        warehouse.table("refusal_risk_losses").read().first()
    ) == pytest.approx(losses)


def test_held_out_labels_do_not_leak_into_features(spark, data_root):
    register_df = read_table(spark, str(data_root / "sf0.001"), "decision_register")
    flipped_decision = expr(
        "if(application_number % 5 = 0 AND decision = 'Approved', 'Refused', decision)"
    )
    feature_dfs = [
        build_risk_features(df).drop("refused")
        for df in (register_df, register_df.withColumn("decision", flipped_decision))
    ]
    assert sort_rows(feature_dfs[0]) == sort_rows(feature_dfs[1])


def test_refusal_probability_is_strictly_between_zero_and_one_without_refusals(
    spark, data
):
    register_df = data.add(
        "decision_register",
        [(n, n, "Approved", "a.pdf", None, None, None) for n in range(1, 11)],
    )
    features_df = build_risk_features(register_df)
    scored_df = with_refusal_probability(
        features_df, fit_refusal_risk(features_df.filter("NOT held_out"))
    )
    assert [0 < row.refusal_probability < 1 for row in scored_df.collect()] == [
        True
    ] * 10
