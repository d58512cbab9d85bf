"""Cancellation probability predicted from features available at booking time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import lead_days, start_of_day, stay_nights
from lodgemart.functions.filters import has_revenue_status, all_not_null
from lodgemart.operators.dimensions import join_property
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables

# Fallback prediction when there is no training data.
BASELINE_PROBABILITY = 0.5


def predict_cancellation(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the cancellation probability and actual outcome of bookings made from ``cutoff`` on.

    Trains a logistic regression on earlier bookings that were cancelled or have a revenue status.
    """
    tables = open_tables(spark, source)
    is_cancelled = F.col("booking_status") == "Cancelled"
    labelled = tables.once(
        "booking",
        where=(is_cancelled | has_revenue_status()) & all_not_null("booking_date"),
    )
    hosts = tables["host"].withColumnRenamed("user_id", "host_id")
    listings = lookup_join(
        join_property(tables, tables["listing"], "host_id"), hosts, "host_id", "left"
    )
    bookings = checkpointed(
        lookup_join(labelled, listings, "listing_id", "left").select(
            "booking_id",
            is_cancelled.alias("cancelled"),
            (F.col("booking_date") < start_of_day(cutoff)).alias("is_history"),
            _build_features().alias("features"),
        )
    )
    train_df = bookings.filter("is_history").select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(cancelled) AS label"),
    )
    scoring_df = bookings.filter("NOT is_history")
    if train_df.isEmpty():
        return scoring_df.select(
            "booking_id", "cancelled", F.lit(BASELINE_PROBABILITY).alias("probability")
        )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(train_df)
    return scoring_df.select(
        "booking_id", "cancelled", _predict_probability(model).alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability for the ``features`` array directly from the model coefficients.

    ``transform`` would serialise the model's training summary into the tasks. The summary
    references the session, which cannot be serialised once any of its jobs has observed metrics.
    """
    weights = model.coefficients.toArray().tolist()
    margin = sum(F.col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-(margin + model.intercept)))


def _build_features() -> Column:
    """Build the booking-time feature array. Numeric inputs are log-scaled to dampen outliers."""
    numeric_columns = [
        lead_days(),
        stay_nights(),
        "no_of_guests",
        "price_per_night",
        "host_rating",
    ]
    log_features = [F.log1p(F.greatest(column, F.lit(0))) for column in numeric_columns]
    null_flags = [F.isnull(column) for column in numeric_columns]
    is_verified = F.col("verification_status").eqNullSafe("Verified")
    log_lead_squared = log_features[0] * log_features[0]
    return F.array(
        *log_features,
        log_lead_squared,
        *(flag.cast("double") for flag in [is_verified, *null_flags]),
    )
