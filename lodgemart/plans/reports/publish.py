"""Publishing the ten standard reports in one job."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.calendar import AS_OF
from lodgemart.functions.filters import has_revenue_status
from lodgemart.model import BOOKING
from lodgemart.operators.tallies import row_count_metric, tally
from lodgemart.plans.reports import standard
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, open_tables

# Each report, and the column whose sum lets a recipient check that a copy of it is whole.
CONTROL_COLUMNS = {
    standard.top_rated_listings: "review_count",
    standard.host_revenue: "total_revenue",
    standard.listing_occupancy: "nights_booked",
    standard.guest_cancellations: "cancellations",
    standard.popular_amenities: "listing_count",
    standard.monthly_booking_trend: "revenue",
    standard.city_nightly_prices: "avg_price_per_night",
    standard.payment_status_breakdown: "total_amount",
    standard.unreviewed_stays: "booking_id",
    standard.best_value_listings: "price_per_night",
}
REPORTED_COLUMNS = [
    name for name in BOOKING.columns if name not in ("no_of_guests", "admin_id")
]


def run_reports(
    spark: SparkSession, source: Source, out: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write each standard report to its own folder; all ten replace their last edition at once.

    Returns each report's row count and control total, measured on the files written.
    """
    tables, store = open_tables(spark, source), Store(spark, out)
    with store.transaction() as edition:
        if "booking" in tables.with_copies:
            # Four reports read bookings, and only earning ones, so their copies are dropped once.
            earning = tables.once(
                "booking", *REPORTED_COLUMNS, where=has_revenue_status()
            )
            tables = tables.replace(booking=edition.stage(earning), distinct=True)

        def publish(report) -> None:
            options = {"as_of": as_of} if report is standard.listing_occupancy else {}
            edition.replace(report.__name__, report(spark, tables, **options))

        edition.together(*(partial(publish, report) for report in CONTROL_COLUMNS))

    controls = {
        report.__name__: edition.read(report.__name__).select(
            F.col(column).cast("decimal(28,2)").alias("control")
        )
        for report, column in CONTROL_COLUMNS.items()
    }
    return tally(
        controls,
        "report",
        row_count=row_count_metric(),
        control_total=coalesce_zero(F.sum("control")),
    )
