import random
from collections import Counter
from itertools import combinations

from lodgemart import jobs
from lodgemart.operators import itemsets
from tests.support import row, collect_tuples


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(9)
    item_names = ["", "a", "B", "é", "ｚ", "🏠", "a|b", "cot"]
    baskets = [rng.sample(item_names, rng.randint(0, 7)) for _ in range(200)] + [
        ["rare", "a"]
    ]
    support_counts = Counter(
        items
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for items in combinations(sorted(basket), size)
    )
    baskets_df = spark.createDataFrame(
        enumerate(baskets), "id bigint, items array<string>"
    )
    actual = itemsets.frequent_itemsets(
        baskets_df.coalesce(2), 8, block_rows=40
    ).collect()
    expected = [(items, count) for items, count in support_counts.items() if count >= 8]
    assert sorted((tuple(items), count) for items, count in actual) == sorted(expected)


def test_eighteen_shared_amenities_generate_all_bundles(spark, landed):
    root = landed(
        listing=[row("listing", n) for n in range(5)],
        amenity=[row("amenity", n, amenity_name=f"Feature {n}") for n in range(18)],
        listing_amenity=[
            row("listing_amenity", n // 18, amenity_id=n % 18) for n in range(90)
        ],
    )
    bundles_df = jobs.frequent_amenity_bundles(spark, root)
    counts_df = bundles_df.selectExpr(
        "count(*)", "count(DISTINCT bundle)", "count_if(listing_count = 5)"
    )
    assert collect_tuples(counts_df) == [(2**18 - 19,) * 3]
