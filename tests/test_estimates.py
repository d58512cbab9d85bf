from bisect import bisect_left, bisect_right

import pytest

from lodgemart import Store, jobs
from lodgemart.plans.estimates.sql import EXACT_DISTINCT_GUESTS, SORTED_BOOKING_VALUES
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["sample", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_guests_is_within_tolerance_and_stores_sketches(
    spark, root, out
):
    exact_counts = {
        tuple(key): guest_count
        for *key, guest_count in run_sql(EXACT_DISTINCT_GUESTS, root)[1]
    }
    rows = collect_tuples(jobs.approx_distinct_guests(spark, root, out))
    assert len(rows) == len(exact_counts)
    for country, month, guest_count in rows:
        assert guest_count == pytest.approx(
            exact_counts[country, month], rel=0.05, abs=2
        )
    sketches_df = Store(spark, out).read("guest_sketches")
    assert set(collect_tuples(sketches_df, "country", "month")) == {
        key for key in exact_counts if key[1]
    }


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, root):
    amounts_by_city = {
        tuple(key): amounts for *key, amounts in run_sql(SORTED_BOOKING_VALUES, root)[1]
    }
    rows = collect_tuples(jobs.approx_booking_value_quantiles(spark, root))
    assert len(rows) == len(amounts_by_city)
    for country, city, booking_count, *percentiles in rows:
        amounts = amounts_by_city[country, city]
        assert booking_count == len(amounts) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.005) * booking_count
            assert bisect_left(amounts, value) <= (quantile + 0.005) * booking_count
