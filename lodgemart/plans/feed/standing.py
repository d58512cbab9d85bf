"""Reconcile a store with accept/reject outcomes that late-arriving lines can reverse.

Each function takes parsed lines with two flags: ``stands`` (accepted now) and ``stood`` (accepted
after the previous run). Only lines where the flags differ cause a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.model import LISTING, Table
from lodgemart.operators.availability import (
    get_confirmed_listing_ids,
    get_newly_booked_listings,
)
from lodgemart.sources.store import Transaction

GAINED = "stands AND NOT stood"
LOST = "stood AND NOT stands"


def store_standing_rows(change: Transaction, table: Table, lines: DataFrame) -> None:
    """Write the rows of newly accepted lines and delete those no longer accepted."""
    newly_accepted = lines.filter(GAINED)
    retracted = lines.filter(LOST).join(
        newly_accepted.select(*table.key), table.key, "left_anti"
    )
    if lines.filter(LOST).isEmpty():
        change.append(table.name, newly_accepted)
    else:
        change.upsert(
            table.name,
            newly_accepted.unionByName(retracted),
            table.key,
            remove=~F.col("stands"),
        )


def get_effective_keys(
    stored_keys: DataFrame, table: Table, lines: DataFrame
) -> DataFrame:
    """Return the ``stored_keys`` that ``store_standing_rows`` retains, plus the keys it adds."""
    retained_keys = stored_keys.join(lines.filter(LOST), table.key, "left_anti")
    return retained_keys.union(lines.filter(GAINED).select(*table.key))


def store_marks(
    change: Transaction, bookings: DataFrame, standing: DataFrame, unmarked: DataFrame
) -> None:
    """Mark the listings of newly accepted Confirmed ``bookings`` as Booked.

    A listing left with no Confirmed booking in ``standing`` (all accepted bookings) reverts to
    its original status from ``unmarked``.
    """
    listings = change.read(LISTING.name)
    status_column = "availability_status"
    released_ids = get_confirmed_listing_ids(bookings.filter(LOST)).subtract(
        get_confirmed_listing_ids(standing)
    )
    original_statuses = unmarked.select(*LISTING.key, status_column).join(
        released_ids, LISTING.key
    )
    restored = listings.drop(status_column).join(original_statuses, LISTING.key)
    newly_booked = get_newly_booked_listings(listings, bookings.filter(GAINED))
    change.upsert(LISTING.name, newly_booked.unionByName(restored), LISTING.key)
