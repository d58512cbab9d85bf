from collections import Counter, defaultdict

import numpy as np
import pytest

from lodgemart import jobs
from lodgemart.plans.listings.sql import SIMILAR_LISTING_CANDIDATES
from tests.support import row, run_sql, collect_tuples


def validate_and_score_matches(actual, candidates):
    """Check match validity and counts, and return total similarity relative to the exact top 5."""
    assert len(set(actual)) == len(actual) and set(actual) <= set(candidates)
    actual_scores = defaultdict(list)
    candidate_scores = defaultdict(list)
    for matches, scores_by_listing in (
        (actual, actual_scores),
        (candidates, candidate_scores),
    ):
        for listing_id, _, similarity in matches:
            scores_by_listing[listing_id].append(similarity)
    assert all(
        len(actual_scores[listing_id]) == min(5, len(candidate_scores[listing_id]))
        for listing_id in candidate_scores
    )
    return sum(map(sum, actual_scores.values())) / sum(
        sum(sorted(s)[-5:]) for s in candidate_scores.values()
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similarity_search_is_exact_for_small_cities(spark, request, tables):
    root = request.getfixturevalue(tables)
    _, candidates = run_sql(SIMILAR_LISTING_CANDIDATES, root)
    actual = collect_tuples(jobs.similar_listings(spark, root))
    assert validate_and_score_matches(actual, candidates) == pytest.approx(1)


def test_similarity_search_is_near_optimal_for_large_city(spark, landed):
    rng, num_listings = np.random.default_rng(7), 5200
    has_amenity = rng.random((num_listings, 40)) < 0.9 / np.arange(1, 41) ** 0.7
    has_amenity[:300] = has_amenity[0]
    property_ids = np.append(np.zeros(200, int), np.arange(200, num_listings) // 2)
    root = landed(
        property=[row("property", n) for n in range(num_listings // 2)],
        listing=[
            row("listing", n, property_id=property_id)
            for n, property_id in enumerate(property_ids)
        ],
        amenity=[row("amenity", n) for n in range(40)],
        listing_amenity=[
            row("listing_amenity", n, amenity_id=a) for n, a in np.argwhere(has_amenity)
        ],
    )
    intersection_sizes = has_amenity.astype(float) @ has_amenity.T
    set_sizes = has_amenity.sum(axis=1)
    jaccard = intersection_sizes / np.maximum(
        set_sizes[:, None] + set_sizes - intersection_sizes, 1
    )
    jaccard[(property_ids[:, None] == property_ids) | (jaccard < 0.4)] = 0
    actual = collect_tuples(jobs.similar_listings(spark, root))
    assert (
        len(set(actual)) == len(actual)
        and max(Counter(n for n, *_ in actual).values()) == 5
    )
    assert all(jaccard[n, match_id] == score >= 0.4 for n, match_id, score in actual)
    assert sum(score for *_, score in actual) >= 0.95 * np.sort(jaccard)[:, -5:].sum()
