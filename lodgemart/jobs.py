"""Registry of all jobs. Each takes a session and a source and returns a DataFrame."""

from lodgemart.plans.audits.bookings import (
    booking_terms_audit,
    cancellation_consistency_audit,
    overlapping_stays,
    review_consistency_audit,
    stale_booked_listings,
)
from lodgemart.plans.audits.payments import (
    duplicate_charges,
    payment_reconciliation,
    payment_retry_recovery,
)
from lodgemart.plans.deletes.purges import (
    cascade_delete_bookings,
    cascade_delete_catalog,
    cascade_delete_users,
    cascade_feed_deletes,
    delete_blockers,
)
from lodgemart.plans.estimates.sketches import (
    approx_booking_heavy_hitters,
    approx_booking_value_quantiles,
    approx_distinct_guests,
)
from lodgemart.plans.feed.inserts import append_booking_batches, ingest_booking_feed
from lodgemart.plans.feed.lines import apply_defaults, conform_types
from lodgemart.plans.feed.merge import merge_booking_changes
from lodgemart.plans.guests.accounts import admin_workload, user_role_mix
from lodgemart.plans.guests.loyalty import (
    guest_booking_history,
    guest_cohort_retention,
    guest_value_scores,
)
from lodgemart.plans.integrity.checks import (
    check_admin_table,
    check_enums,
    check_foreign_keys,
    check_lengths,
    check_not_null,
    check_primary_keys,
    check_ranges,
    check_stay_dates,
    check_unique,
)
from lodgemart.plans.integrity.scorecard import integrity_scorecard
from lodgemart.plans.listings.amenities import (
    amenity_price_premium,
    frequent_amenity_bundles,
)
from lodgemart.plans.listings.browse import (
    listing_search,
    similar_listings,
    top_listings_per_city,
)
from lodgemart.plans.listings.calendars import (
    city_monthly_occupancy,
    listing_vacancy_gaps,
)
from lodgemart.plans.listings.prices import (
    nearby_price_comparison,
    relisting_price_history,
)
from lodgemart.plans.listings.ratings import rating_at_booking_time
from lodgemart.plans.loading.availability import mark_listings_booked
from lodgemart.plans.loading.exchange import export_import_csv
from lodgemart.plans.loading.extracts import split_marketplace_by_country
from lodgemart.plans.loading.history import track_snapshot_history
from lodgemart.plans.loading.increment import load_increment, load_next_delivery
from lodgemart.plans.loading.layout import write_table_layout
from lodgemart.plans.loading.marketplace import load_and_report, load_marketplace
from lodgemart.plans.loading.yearly import partition_bookings_by_year
from lodgemart.plans.models.anomalies import payment_anomaly_scores
from lodgemart.plans.models.cancellations import predict_cancellation
from lodgemart.plans.models.comments import rating_from_comment, review_themes
from lodgemart.plans.models.forecasts import forecast_city_bookings
from lodgemart.plans.models.pricing import predict_nightly_price
from lodgemart.plans.models.recommendations import recommend_listings
from lodgemart.plans.models.segments import guest_segments
from lodgemart.plans.networks.neighbourhoods import property_density_clusters
from lodgemart.plans.networks.standing import bias_adjusted_ratings, listing_pagerank
from lodgemart.plans.networks.trust import linked_account_clusters, review_rings
from lodgemart.plans.reports.publish import run_reports
from lodgemart.plans.reports.read_model import (
    active_listings_with_ratings,
    refresh_listing_read_model,
)
from lodgemart.plans.reports.standard import (
    best_value_listings,
    city_nightly_prices,
    guest_cancellations,
    host_revenue,
    listing_occupancy,
    monthly_booking_trend,
    payment_status_breakdown,
    popular_amenities,
    top_rated_listings,
    unreviewed_stays,
)
from lodgemart.plans.revenue.demand import booking_pace, cancellation_by_lead_time
from lodgemart.plans.revenue.facts import booking_fact_table
from lodgemart.plans.revenue.hosts import host_revenue_concentration, host_scorecard
from lodgemart.plans.revenue.places import city_revenue_growth, revenue_rollup
from lodgemart.plans.statements.deletes import apply_delete_statements
from lodgemart.plans.statements.inserts import apply_insert_statements
from lodgemart.streaming.availability import stream_listing_availability
from lodgemart.streaming.feed import stream_booking_changes, stream_booking_ingest
from lodgemart.streaming.followups import (
    stream_review_reminders,
    stream_unpaid_bookings,
)
from lodgemart.streaming.sessions import stream_guest_booking_sessions
from lodgemart.streaming.totals import (
    stream_host_revenue,
    stream_listing_ratings,
    stream_monthly_booking_trend,
    stream_payment_health,
)

__all__ = [
    "run_reports",
    "active_listings_with_ratings",
    "refresh_listing_read_model",
    "top_rated_listings",
    "host_revenue",
    "listing_occupancy",
    "guest_cancellations",
    "popular_amenities",
    "monthly_booking_trend",
    "city_nightly_prices",
    "payment_status_breakdown",
    "unreviewed_stays",
    "best_value_listings",
    "check_not_null",
    "check_unique",
    "check_enums",
    "check_ranges",
    "check_stay_dates",
    "check_lengths",
    "check_foreign_keys",
    "check_primary_keys",
    "check_admin_table",
    "integrity_scorecard",
    "mark_listings_booked",
    "export_import_csv",
    "write_table_layout",
    "load_marketplace",
    "load_and_report",
    "load_increment",
    "load_next_delivery",
    "track_snapshot_history",
    "split_marketplace_by_country",
    "partition_bookings_by_year",
    "ingest_booking_feed",
    "append_booking_batches",
    "apply_insert_statements",
    "apply_delete_statements",
    "conform_types",
    "apply_defaults",
    "merge_booking_changes",
    "cascade_delete_bookings",
    "cascade_feed_deletes",
    "delete_blockers",
    "cascade_delete_users",
    "cascade_delete_catalog",
    "overlapping_stays",
    "booking_terms_audit",
    "review_consistency_audit",
    "cancellation_consistency_audit",
    "stale_booked_listings",
    "payment_reconciliation",
    "duplicate_charges",
    "payment_retry_recovery",
    "amenity_price_premium",
    "frequent_amenity_bundles",
    "listing_search",
    "top_listings_per_city",
    "similar_listings",
    "listing_vacancy_gaps",
    "city_monthly_occupancy",
    "relisting_price_history",
    "nearby_price_comparison",
    "rating_at_booking_time",
    "booking_pace",
    "cancellation_by_lead_time",
    "booking_fact_table",
    "host_scorecard",
    "host_revenue_concentration",
    "revenue_rollup",
    "city_revenue_growth",
    "user_role_mix",
    "admin_workload",
    "guest_cohort_retention",
    "guest_value_scores",
    "guest_booking_history",
    "property_density_clusters",
    "listing_pagerank",
    "bias_adjusted_ratings",
    "linked_account_clusters",
    "review_rings",
    "approx_distinct_guests",
    "approx_booking_value_quantiles",
    "approx_booking_heavy_hitters",
    "payment_anomaly_scores",
    "predict_cancellation",
    "rating_from_comment",
    "review_themes",
    "forecast_city_bookings",
    "predict_nightly_price",
    "recommend_listings",
    "guest_segments",
    "stream_listing_availability",
    "stream_booking_changes",
    "stream_booking_ingest",
    "stream_unpaid_bookings",
    "stream_review_reminders",
    "stream_guest_booking_sessions",
    "stream_monthly_booking_trend",
    "stream_host_revenue",
    "stream_listing_ratings",
    "stream_payment_health",
]
