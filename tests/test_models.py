"""Evaluate the models on holdout data against simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lodgemart import jobs
from lodgemart.plans.models import recommendations
from lodgemart.plans.models.forecasts import forecast_market_bookings
from lodgemart.plans.reports.sql import (
    REVENUE_BOOKINGS,
    LISTINGS_WITH_PROPERTY,
    RATED_REVIEWS,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_minimal_tables,
    row,
    run_sql,
    collect_tuples,
)

CUTOFF = datetime(2025, 1, 1)


def scalar(sql, root):
    return float(run_sql(sql, root)[1][0][0])


def make_tables_changed_from_cutoff(table, time_col, get_overrides):
    """Build the edge-case tables, overriding values in ``table`` on or after the cutoff."""
    tables = generate_edge_case_tables()
    tables[table] = [
        (
            {**record, **get_overrides(record)}
            if (record.get(time_col) or datetime.min) >= CUTOFF
            else record
        )
        for record in tables[table]
    ]
    return tables


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, sample):
    rows = collect_tuples(
        jobs.predict_cancellation(spark, sample), "cancelled", "probability"
    )
    cancelled, probability = map(np.array, zip(*rows))
    ranks = pd.Series(probability).rank().to_numpy()
    positives = cancelled.sum()
    auc = (ranks[cancelled].mean() - (positives + 1) / 2) / (len(rows) - positives)
    assert auc >= 0.66
    assert abs(probability.mean() - cancelled.mean()) <= 0.03


def test_holdout_statuses_do_not_leak_into_predictions(spark, odd, landed):
    def swap_status(booking):
        status_map = {"Cancelled": "Completed", "Completed": "Cancelled"}
        return {
            "booking_status": status_map.get(
                booking["booking_status"], booking["booking_status"]
            )
        }

    modified_root = landed(
        **make_tables_changed_from_cutoff("booking", "booking_date", swap_status)
    )
    original, modified = (
        collect_tuples(
            jobs.predict_cancellation(spark, root), "booking_id", "probability"
        )
        for root in (odd, modified_root)
    )
    assert original and all(0 <= probability <= 1 for _, probability in original)
    assert_same_rows(original, modified)


def test_cancellations_are_predicted_after_another_job_observed_metrics(spark, landed):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_bookings = [
        row("booking", n, booking_date="2024-12-01 12:00", booking_status=status)
        for n, status in enumerate(["Cancelled", "Completed", "Completed", "Confirmed"])
    ]
    root = landed(**make_minimal_tables(booking=[*train_bookings, row("booking", 9)]))
    assert collect_tuples(jobs.predict_cancellation(spark, root)) == [
        (9, False, pytest.approx(0.25))
    ]


def test_price_predictions_beat_median_baseline(spark, sample):
    rows = collect_tuples(
        jobs.predict_nightly_price(spark, sample).where("price_per_night > 0")
    )
    median = scalar(
        f"""SELECT median(price_per_night) FROM {LISTINGS_WITH_PROPERTY}
            WHERE price_per_night > 0 AND (created_at >= '2025-01-01') IS NOT TRUE""",
        sample,
    )
    error = sum(abs(math.log(predicted / float(price))) for _, price, predicted in rows)
    assert error <= 0.7 * sum(
        abs(math.log(median / float(price))) for _, price, _ in rows
    )


def test_holdout_prices_do_not_leak_into_predictions(spark, odd, landed):
    modified_root = landed(
        **make_tables_changed_from_cutoff(
            "listing", "created_at", lambda _: {"price_per_night": 7}
        )
    )
    original, modified = (
        collect_tuples(
            jobs.predict_nightly_price(spark, root), "listing_id", "predicted_price"
        )
        for root in (odd, modified_root)
    )
    assert original and all(0 < price < math.inf for _, price in original)
    assert_same_rows(original, modified)


def load_recommendation_data(root):
    """Return each guest's training and holdout listings, and the candidates, most popular first."""
    _, interactions = run_sql(
        f"""SELECT DISTINCT guest_id, listing_id, booking_date < '2025-07-01',
                   availability_status = 'Available'
            FROM {REVENUE_BOOKINGS} JOIN listing USING (listing_id)
            WHERE guest_id IS NOT NULL AND booking_date IS NOT NULL""",
        root,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for guest, listing, is_train, _ in interactions:
        (train if is_train else holdout)[guest].add(listing)
    popularity = Counter(
        listing
        for _, listing, is_train, available in interactions
        if is_train and available
    )
    return (
        train,
        holdout,
        sorted(popularity, key=lambda listing: (-popularity[listing], listing)),
    )


def run_and_validate_recommendations(spark, root, train, candidates):
    recommended = defaultdict(dict)
    candidates = set(candidates)
    for guest, rank, listing in collect_tuples(jobs.recommend_listings(spark, root)):
        recommended[guest][listing] = rank
    assert set(recommended) <= set(train)
    for guest, booked in train.items():
        expected_count = min(10, len(candidates) - len(booked & candidates))
        assert sorted(recommended[guest].values()) == list(range(1, expected_count + 1))
        assert set(recommended[guest]) <= candidates and booked.isdisjoint(
            recommended[guest]
        )
    return recommended


def test_recommendations_beat_popularity_baseline(spark, sample):
    train, holdout, candidates = load_recommendation_data(sample)
    recommended = run_and_validate_recommendations(spark, sample, train, candidates)
    hits = baseline_hits = 0
    for guest, booked in train.items():
        popular = [c for c in candidates[: 10 + len(booked)] if c not in booked][:10]
        hits += not holdout[guest].isdisjoint(recommended[guest])
        baseline_hits += not holdout[guest].isdisjoint(popular)
    assert hits >= 1.2 * baseline_hits


def test_every_guest_gets_expected_number_of_unseen_listings(spark, odd):
    train, _, candidates = load_recommendation_data(odd)
    run_and_validate_recommendations(spark, odd, train, candidates)


@pytest.mark.parametrize("size", [40, 600])
def test_all_listings_of_high_volume_guest_count_as_co_booked(spark, landed, size):
    interactions = [(1, size), *((2, listing) for listing in range(1, size + 1))]
    root = landed(
        listing=[row("listing", listing) for listing in range(1, size + 1)],
        booking=[
            row("booking", n, guest_id=guest, listing_id=listing)
            for n, (guest, listing) in enumerate(interactions)
        ],
    )
    recommended = collect_tuples(jobs.recommend_listings(spark, root))
    assert sorted(recommended) == [(1, n, n) for n in range(1, 11)]


def test_recommendation_partitions_scale_with_candidates_without_changing_results(
    spark, odd, monkeypatch
):
    expected = collect_tuples(jobs.recommend_listings(spark, odd))
    interaction_count = sum(map(len, load_recommendation_data(odd)[0].values()))
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", interaction_count)
    monkeypatch.setattr(recommendations, "DESK_LISTINGS", 3)
    recommended_df = jobs.recommend_listings(spark, odd)
    assert (
        recommended_df.rdd.getNumPartitions()
        >= 10 * recommendations.SUGGESTIONS_PER_PICK
    )
    assert_same_rows(collect_tuples(recommended_df), expected)


@pytest.mark.parametrize("desk_listings", [0, 20, 1000])
def test_co_booked_listings_match_brute_force_pair_counts(
    spark, monkeypatch, desk_listings
):
    rng = random.Random(1)
    guest_histories = [
        rng.sample(range(150), size) for size in [120, 90, 60, *range(1, 16)]
    ]
    expected = []
    for listing in range(150):
        co_booked = (
            other for booked in guest_histories if listing in booked for other in booked
        )
        counts = Counter(other for other in co_booked if other != listing and other % 4)
        total = counts.total() + recommendations.PRIOR_PAIRS
        top_counts = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:5]
        expected += [(listing, other, count / total) for other, count in top_counts]

    interactions = [
        (guest, listing_id, listing_id % 4 > 0)
        for guest, booked in enumerate(guest_histories)
        for listing_id in booked
    ]
    history_df = spark.createDataFrame(
        interactions, "guest_id long, listing_id long, available boolean"
    )
    monkeypatch.setattr(recommendations, "DESK_LISTINGS", desk_listings)
    assert_same_rows(
        collect_tuples(recommendations._find_co_booked_listings(history_df, 5)),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_forecasts_cover_every_city_and_beat_seasonal_naive_baseline(
    spark, request, tables
):
    root = request.getfixturevalue(tables)
    _, counts = run_sql(
        f"""SELECT country, city, year(booking_date), month(booking_date), count(*)
            FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
            WHERE country || city || booking_date IS NOT NULL GROUP BY ALL""",
        root,
    )
    monthly_bookings = Counter({tuple(key): count for *key, count in counts})
    rows = collect_tuples(jobs.forecast_city_bookings(spark, root))
    assert len(rows) == 6 * len(
        {key[:2] for key in monthly_bookings if key[2:] < (2025, 7)}
    )
    error = naive_error = 0
    for country, city, month, actual, forecast in rows:
        assert (
            actual == monthly_bookings[country, city, 2025, month.month]
            and 0 <= forecast < math.inf
        )
        error += abs(forecast - actual)
        naive_error += abs(monthly_bookings[country, city, 2024, month.month] - actual)
    if tables == "sample":
        assert error <= 0.95 * naive_error


def test_market_forecast_with_and_without_a_year_of_history():
    assert (
        forecast_market_bookings({m: 10 if m < -12 else 20 for m in range(-24, 0)})
        == [40] * 6
    )
    assert forecast_market_bookings({-1: 30, -2: 10}) == [20] * 6
    assert forecast_market_bookings({}) == [0] * 6


def test_segments_explain_most_of_the_variance(spark, sample):
    rows = np.array(
        collect_tuples(jobs.guest_segments(spark, sample).drop("guest_id")), dtype=float
    )
    features, segments = np.log1p(rows[:, :3]), rows[:, 3]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = [features[segments == segment] for segment in range(1, 6)]
    assert sum(map(len, clusters)) == len(features) and all(map(len, clusters))
    assert (
        sum(((c - c.mean(axis=0)) ** 2).sum() for c in clusters)
        <= 0.4 * (features**2).sum()
    )
    assert clusters[0][:, 2].mean() > clusters[-1][:, 2].mean()


def test_guests_with_identical_features_share_a_segment(spark, landed):
    bookings = [
        row("booking", n, guest_id=n, total_amount=100 * (n % 2)) for n in range(6)
    ]
    segments_df = jobs.guest_segments(spark, landed(booking=bookings))
    assert set(collect_tuples(segments_df, "spend", "segment")) == {(100, 1), (0, 2)}


def test_rating_predictions_beat_mean_baseline(spark, sample):
    rows = np.array(
        collect_tuples(
            jobs.rating_from_comment(spark, sample), "rating", "predicted_rating"
        )
    )
    mean = scalar(
        f"SELECT avg(rating) FROM {RATED_REVIEWS} WHERE review_date < '2025-01-01' AND trim(comment) <> ''",
        sample,
    )
    assert np.linalg.norm(rows[:, 1] - rows[:, 0]) <= 0.8 * np.linalg.norm(
        mean - rows[:, 0]
    )


def test_rating_prediction_uses_full_comment_and_no_other_features(spark, landed):
    train_examples = [("lovely stay", 5), ("awful stay", 1)] * 10
    padding = "stay " * 9000
    holdout_comments = [
        "lovely stay",
        "LOVELY Stay",
        "静かな部屋",
        "?!",
        padding + "lovely",
        padding + "awful",
    ]
    reviews = [
        row("review", -n, comment=text, rating=rating, review_date="2024-01-01")
        for n, (text, rating) in enumerate(train_examples, 1)
    ]
    reviews += [
        row("review", n, comment=text, rating=1 + n % 5)
        for n, text in enumerate(holdout_comments)
    ]
    predicted = dict(
        collect_tuples(
            jobs.rating_from_comment(spark, landed(review=reviews)).drop("rating")
        )
    )
    assert len(predicted) == len(holdout_comments) and all(
        1 <= value <= 5 for value in predicted.values()
    )
    assert predicted[0] == predicted[1] > 4.5
    assert predicted[4] > predicted[5]


def test_themes_and_sentiment_are_extracted_per_sentence(spark, landed):
    rated_comments = [
        (f"The {theme} was {opinion}.", rating)
        for theme in ("shower", "key handover", "street")
        for opinion, rating in (("superb", 5), ("dreadful", 1))
    ]
    reviews = [
        row("review", n, comment=c, rating=r)
        for n, (c, r) in enumerate(rated_comments * 40)
    ]
    mixed_comment = "The key handover was superb! The shower was dreadful."
    reviews.append(row("review", -1, listing_id=2, comment=mixed_comment, rating=3))
    reviews.append(row("review", -2, listing_id=404, comment=mixed_comment, rating=3))
    root = landed(review=reviews, listing=[row("listing", 1), row("listing", 2)])
    actual = collect_tuples(jobs.review_themes(spark, root).drop("tone"))
    assert sorted(actual) == [
        (1, "key handover", 80, 40, 40, "mixed"),
        (1, "shower", 80, 40, 40, "mixed"),
        (1, "street", 80, 40, 40, "mixed"),
        (2, "key handover", 1, 1, 0, "praised"),
        (2, "shower", 1, 0, 1, "faulted"),
    ]


def test_number_of_rare_themes_is_not_capped(spark, landed):
    themes = [f"feature{n}" for n in range(150)]
    opinions = [("superb", 5), ("dreadful", 1)] * 3
    rated_comments = [
        (f"The {theme} was {word}.", rating)
        for theme in themes
        for word, rating in opinions
    ]
    reviews = [
        row("review", n, comment=c, rating=r) for n, (c, r) in enumerate(rated_comments)
    ]
    themes_df = jobs.review_themes(
        spark, landed(review=reviews, listing=[row("listing", 1)])
    )
    assert_same_rows(
        collect_tuples(themes_df, "theme", "mentions"), [(theme, 6) for theme in themes]
    )


def test_injected_payment_anomalies_rank_highest(spark, landed):
    bookings = [row("booking", n) for n in range(100)]
    payments = [row("payment", n, booking_id=n) for n in range(100)] * 2
    payments += [
        row("payment", 100 + n, booking_id=n, payment_status="Failed")
        for n in range(30)
    ]
    payments.append(row("payment", 200, booking_id=50))
    refund = row("cancellation", 1, booking_id=60, refund_amount=900)
    refunds = [refund, {**refund, "cancellation_id": 2}]
    root = landed(
        **make_minimal_tables(booking=bookings, payment=payments, cancellation=refunds)
    )
    scored = jobs.payment_anomaly_scores(spark, root).collect()
    assert len(scored) == 100
    assert [(record.booking_id, record.reasons) for record in scored[:3]] == [
        (60, "refund_above_payments,refund_on_standing_booking,repeated_refunds"),
        (50, "many_charges,overpaid"),
        (0, "failed_attempts"),
    ]
    assert scored[2].anomaly_score == pytest.approx(math.log2(100 / 30), abs=1e-3)
    assert (scored[-1].anomaly_score, scored[-1].reasons) == (0, "")


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (jobs.payment_anomaly_scores, "anomaly_score BETWEEN 0 AND 200"),
        (
            jobs.review_themes,
            "tone BETWEEN 1 AND 5 AND praise + complaints <= mentions",
        ),
        (jobs.guest_segments, "segment BETWEEN 1 AND 5"),
    ],
)
def test_scores_stay_in_range_for_edge_case_rows(spark, odd, job, condition):
    assert set(collect_tuples(job(spark, odd).selectExpr(condition))) == {(True,)}
