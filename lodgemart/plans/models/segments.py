"""Guest segmentation by booking behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import AS_OF
from lodgemart.plans.guests.loyalty import guest_activity
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables

RFM_COLUMNS = ["recency_days", "bookings", "spend"]


def guest_segments(
    spark: SparkSession, source: Source, as_of: date = AS_OF, segments: int = 5
) -> DataFrame:
    """Segment guests by recency, frequency and monetary value (RFM).

    Runs k-means on the log-scaled, standardised features. Segment 1 is the most valuable: its
    centroid has the best combined recency, frequency and spend.
    """
    positive_amount = F.when(F.col("total_amount") > 0, F.col("total_amount"))
    guests = checkpointed(
        guest_activity(open_tables(spark, source), as_of, positive_amount)
    )
    log_features = [F.log1p(column) for column in RFM_COLUMNS]
    moments = guests.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    )
    means, stddevs = moments.first()
    if not any(stddevs):
        return guests.withColumn("segment", F.lit(1))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = guests.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=segments, seed=1, tol=1e-2).fit(points)
    rfm_scores = [
        bookings + spend - recency
        for recency, bookings, spend in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(rfm_scores)), key=rfm_scores.__getitem__, reverse=True
    )
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return model.transform(points).select(*guests.columns, segment.alias("segment"))
