"""Test the geospatial jobs on dense grid cells against brute-force pairwise SQL."""

import random

import pytest

from lodgemart import jobs
from lodgemart.operators.proximity import find_neighbourhoods, project_to_lattice
from lodgemart.plans.listings.sql import NEARBY_PRICE_COMPARISON
from lodgemart.plans.networks.sql import PROPERTY_DENSITY_CLUSTERS
from tests.support import assert_matches_sql, row


@pytest.fixture
def districts(landed):
    """Write properties and listings at dense, identical, sparse, date-line and polar locations."""
    rng = random.Random(6)

    def sample_points(latitude, longitude, stddev, count):
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    points = (
        sample_points(48, 2, 0.002, 200)
        + [(48.004, 2.004)] * 150
        + sample_points(48.1, 2, 0.012, 200)
    )
    points += [
        (lat, (lon + 180) % 360 - 180)
        for lat, lon in sample_points(-16, 180, 0.003, 60)
    ]
    points += [(90 - rng.random() * 0.005, rng.uniform(-180, 180)) for _ in range(30)]
    rng.shuffle(points)
    properties = [
        row("property", n, latitude=round(lat, 6), longitude=round(lon, 6))
        for n, (lat, lon) in enumerate(points)
    ]
    property_ids = [*range(len(points)), *rng.choices(range(len(points)), k=200)]
    listings = [
        row("listing", n, property_id=property_id, price_per_night=rng.randint(50, 70))
        for n, property_id in enumerate(property_ids)
    ]
    return landed(property=properties, listing=listings)


def test_price_comparison_matches_sql_for_dense_cells(spark, districts):
    comparison_df = jobs.nearby_price_comparison(spark, districts, crowd=12)
    assert_matches_sql(comparison_df, NEARBY_PRICE_COMPARISON, districts)


def test_density_clusters_match_sql_for_dense_cells(spark, districts):
    clusters_df = jobs.property_density_clusters(spark, districts, crowd=3)
    assert_matches_sql(clusters_df, PROPERTY_DENSITY_CLUSTERS, districts)


def test_dense_groups_connected_by_one_pair_form_one_cluster(spark, landed):
    def metres_to_longitude(metres):
        return round(metres / 111_194.93, 6)

    # Only the properties at 140 m and 420 m link the first two groups; 750 m is out of range.
    offsets = [10] * 8 + [140] + [445] * 8 + [420] + [750] * 8
    properties = [
        row("property", n, latitude=0, longitude=metres_to_longitude(m))
        for n, m in enumerate(offsets)
    ]
    clusters_df = jobs.property_density_clusters(
        spark, landed(property=properties), crowd=3
    )
    assert (
        sorted(record.cluster_id for record in clusters_df.collect())
        == [0] * 18 + [18] * 8
    )


def test_dense_colocated_points_generate_no_pairs(spark):
    points_df = spark.range(20_000).selectExpr(
        "id", "48.0 AS latitude", "2.0 AS longitude"
    )
    neighbourhoods = find_neighbourhoods(project_to_lattice(points_df, 0.5), crowd=256)
    assert (neighbourhoods.pairs().count(), neighbourhoods.blocks.count()) == (
        0,
        20_000,
    )
