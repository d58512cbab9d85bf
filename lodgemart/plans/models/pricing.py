"""Nightly price prediction for new listings."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.calendar import start_of_day
from lodgemart.functions.filters import has_positive_price, all_not_null
from lodgemart.operators.dimensions import LOCATION_COLUMNS, join_property
from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, Tables, open_tables

SIZE_COLUMNS = ["bedrooms", "bathrooms", "max_guests"]
# Keep every property type and amenity as a feature; Spark would otherwise truncate the vocabulary.
FEATURE_HASH_SPACE = 2**31 - 1
# Ridge penalty as an equivalent number of listings, so it only matters for small training sets.
RIDGE_PRIOR_LISTINGS = 20
# Shrinkage prior: a city effect gets half weight at this many priced listings.
CITY_PRIOR_LISTINGS = 0.5


def predict_nightly_price(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the predicted and actual price for each listing created from ``cutoff`` on.

    Fits a ridge regression of log price on size, type and amenities using earlier listings, then
    adds each city's smoothed mean residual. These city effects are kept in a lookup table outside
    the model because their cardinality grows with the data. Unseen cities get no adjustment.
    """
    listings = checkpointed(_build_listing_features(open_tables(spark, source), cutoff))
    train_df = listings.filter(all_not_null("label"))
    scoring_df = listings.filter("is_new")
    min_label, max_label, train_count = train_df.agg(
        F.min("label"), F.max("label"), F.count("*")
    ).first()
    if min_label == max_label:
        log_price = F.lit(min_label or 0.0)
    else:
        stages = [
            CountVectorizer(
                inputCol="traits", outputCol="trait_flags", vocabSize=FEATURE_HASH_SPACE
            ),
            VectorAssembler(
                inputCols=[*SIZE_COLUMNS, "trait_flags"], outputCol="features"
            ),
            LinearRegression(regParam=RIDGE_PRIOR_LISTINGS / train_count),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        mean_residual = F.sum(F.expr("label - prediction")) / (
            F.count("*") + CITY_PRIOR_LISTINGS
        )
        city_effects = (
            model.transform(train_df)
            .groupBy(*LOCATION_COLUMNS)
            .agg(mean_residual.alias("level"))
        )
        scoring_df = null_safe_lookup_join(
            model.transform(scoring_df), city_effects, LOCATION_COLUMNS, "left"
        )
        estimate = F.col("prediction") + coalesce_zero("level")
        log_price = F.least(F.greatest(estimate, F.lit(min_label)), F.lit(max_label))
    return scoring_df.select(
        "listing_id", "price_per_night", F.exp(log_price).alias("predicted_price")
    )


def _build_listing_features(tables: Tables, cutoff: date) -> DataFrame:
    """Build size features and ``traits``. Only priced pre-cutoff listings get a ``label``."""
    amenity_codes = F.expr("collect_set(string(amenity_id)) AS codes")
    amenities = tables["listing_amenity"].groupBy("listing_id").agg(amenity_codes)
    null_tokens = ", ".join(
        f"if({column} IS NULL, 'no {column}', NULL)" for column in SIZE_COLUMNS
    )
    type_token = "'type ' || coalesce(property_type, '')"
    is_new = (F.col("created_at") >= start_of_day(cutoff)).eqNullSafe(True)
    return (
        join_property(tables, tables["listing"], *LOCATION_COLUMNS, "property_type")
        .join(amenities, "listing_id", "left")
        .select(
            "listing_id",
            "price_per_night",
            *LOCATION_COLUMNS,
            *(
                F.expr(f"log1p(greatest({column}, 0)) AS {column}")
                for column in SIZE_COLUMNS
            ),
            F.expr(
                f"array_compact(array({type_token}, {null_tokens})) || coalesce(codes, array()) AS traits"
            ),
            is_new.alias("is_new"),
            F.when(~is_new & has_positive_price(), F.log("price_per_night")).alias(
                "label"
            ),
        )
    )
