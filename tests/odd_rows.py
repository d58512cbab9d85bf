"""A small marketplace dataset of edge cases. All names, passwords and payloads are synthetic.

Values are drawn from short lists, so ties and boundary values are common. Every non-key column
can be null, some foreign keys are orphaned, log tables contain duplicate rows, and id 1 is
always a hot key.
"""

import json
import random
from datetime import date, datetime, timedelta

from lodgemart.model import (
    ACCOUNT_STATUSES,
    AVAILABILITY_STATUSES,
    BOOKING_STATUSES,
    PAYMENT_STATUSES,
    get_table_definition,
)

USERS = 90
HOSTS = 25
PROPERTIES = 70
LISTINGS = 150
BOOKINGS = 700
INT_MAX, MONEY_MAX = 2**31 - 1, "99999999.99"
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "NULL",
    "\\N",
    'say "hi", twice',
    "a\r\nb\rc\n",
    "back\\",
    "🏠" * 60,
]
EDGE_CASE_DATES = [
    date(2021, 12, 30),
    date(2022, 12, 29),
    date(2024, 2, 26),
    date(2025, 3, 7),
]
EDGE_CASE_DATES += [date(2025, 11, 28), date(2025, 12, 22), date(2026, 1, 6)]
# The second and third timestamps fall in New York's DST gap and overlap, respectively.
EDGE_CASE_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2025, 3, 9, 2),
    datetime(2024, 11, 3, 1),
]
EDGE_CASE_TIMESTAMPS += [
    datetime(2024, 3, 9),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
]
AMENITIES = [
    "Wireless network",
    "Cooktop",
    "Sauna",
    "Sauna",
    "Wireless network",
    None,
    "é" * 101,
]


class RandomValueGenerator(random.Random):
    def mostly(self, common_values, *edge_cases):
        """Return a random common value or, 6% of the time, a null or an edge case."""
        return self.choice(
            [None, *edge_cases] if self.random() < 0.06 else common_values
        )

    def reference(self, max_id):
        return (
            1
            if self.random() < 1 / 3
            else self.mostly(range(1, max_id + 1), -5, 10**12)
        )

    def moment(self):
        minutes = self.choice([0, 0, 10, 20, 30, 60, 24 * 60, -24 * 60, 7 * 24 * 60])
        offset = timedelta(minutes=minutes, microseconds=self.choice([0, 0, 1, -1]))
        extremes = (
            datetime(1, 2, 1),
            datetime(1969, 12, 31, 23, 59),
            datetime(9999, 11, 30),
        )
        return self.mostly([self.choice(EDGE_CASE_TIMESTAMPS) + offset], *extremes)

    def money(self):
        return self.mostly([100, 100, 200, 300, "99.99", "0.01"], 0, -100, MONEY_MAX)

    def status(self, statuses, most_common):
        return self.mostly(
            [*statuses, *[most_common] * 3], most_common.upper(), f"{most_common} ", ""
        )

    def text(self):
        return self.mostly(["Loft", "Yurt"], *EDGE_CASE_TEXTS)


def generate_edge_case_tables(seed=1):
    """Generate rows for the landing tables, keyed by table name."""
    rng = RandomValueGenerator(seed)
    table_specs = {
        _generate_user: ("users", USERS),
        _generate_guest: ("guest", USERS - 5),
        _generate_host: ("host", HOSTS),
        _generate_property: ("property", PROPERTIES),
        _generate_listing: ("listing", LISTINGS),
        _generate_booking: ("booking", BOOKINGS),
        _generate_payment: ("payment", 900),
        _generate_review: ("review", 600),
        _generate_cancellation: ("cancellation", 150),
        _generate_feed_record: ("booking_feed", 700),
    }
    tables = {
        name: [
            {get_table_definition(name).key[0]: key, **generate_row(rng, key)}
            for key in range(1, n_rows + 1)
        ]
        for generate_row, (name, n_rows) in table_specs.items()
    }
    tables["amenity"] = [
        dict(amenity_id=i, amenity_name=n) for i, n in enumerate(AMENITIES, 1)
    ]
    tables["listing_amenity"] = [
        dict(
            listing_id=rng.randint(0, LISTINGS),
            amenity_id=rng.reference(len(AMENITIES)),
        )
        for _ in range(900)
    ]
    _add_erasable_host(tables)
    for name, rows in tables.items():
        if get_table_definition(name).log:
            rows += rng.sample(rows, 30) + [rows[0]] * 40
        rng.shuffle(rows)
    return tables


def _add_erasable_host(tables):
    tables["users"].append(dict(user_id=500, status="Deactivated"))
    tables["host"].append(dict(user_id=500))
    tables["property"].append(dict(property_id=500, host_id=500))
    tables["listing"].append(
        dict(listing_id=500, property_id=500, availability_status="Inactive")
    )
    tables["listing_amenity"] += [
        dict(listing_id=500, amenity_id=i) for i in (1, 3, None)
    ]


def _generate_user(dice, key):
    email = f"user{key}@example.invalid"
    return dict(
        full_name=dice.text(),
        email=dice.mostly(
            [email] * 9 + [f" USER{key - 1}@example.invalid"], "", "same@example"
        ),
        phone=dice.mostly(
            [f"+999 {dice.randrange(120):04}"], "(999) 0001", "12345", "9" * 21
        ),
        password=dice.mostly(["made-up-secret"], "x" * 256, "x" * 255 + "  "),
        gender=dice.mostly(["Male", "Female", "Other"], "other"),
        created_at=dice.moment(),
        status=dice.status(ACCOUNT_STATUSES, "Active"),
        admin_role="Support" if key <= 4 else None,
        access_level=dice.mostly([1, 5], 0, 6),
    )


def _generate_guest(dice, key):
    return dict(
        loyalty_points=dice.mostly([0, 50], -1, INT_MAX), travel_preferences=dice.text()
    )


def _generate_host(dice, key):
    return dict(
        host_since=dice.mostly(EDGE_CASE_DATES),
        host_rating=dice.mostly([0, "4.5", 5], "5.1", "-0.1"),
        verification_status=dice.status(["Pending", "Rejected"], "Verified"),
    )


def _generate_property(dice, key):
    lat_offset = dice.randint(0, 4) * 0.001
    lon_offset = dice.randint(0, 6) * 0.001
    coordinates = [(48 + lat_offset, 2 + lon_offset)] * 3 + [
        (lat_offset, 180 - lon_offset),
        (lat_offset, lon_offset - 180),
    ]
    coordinates += [(90 - lat_offset, dice.randint(-180, 180))]
    latitude, longitude = dice.mostly(coordinates, (0, 0), (91, 2), (0, 5)) or (None, 2)
    return dict(
        host_id=dice.reference(HOSTS),
        title=dice.text(),
        description=dice.choice(EDGE_CASE_TEXTS),
        property_type=dice.text(),
        country=dice.mostly(["Norland", "Norland", "Südland"]),
        state=dice.mostly(["East", "West"]),
        city=dice.mostly(["Ashby", "Ashby", "Brill"], "ASHBY", "Ashby ", ""),
        latitude=None if latitude is None else round(latitude, 6),
        longitude=round(longitude, 6),
    )


def _generate_listing(dice, key):
    return dict(
        property_id=dice.reference(PROPERTIES),
        created_at=dice.moment(),
        availability_status=dice.status(AVAILABILITY_STATUSES, "Available"),
        price_per_night=dice.money(),
        max_guests=dice.mostly([1, 2, 4], 0, INT_MAX),
        bedrooms=dice.mostly([0, 1, 3], -INT_MAX),
        bathrooms=dice.mostly([0, 1], -1),
        house_rules=dice.choice(EDGE_CASE_TEXTS),
    )


def _generate_booking(dice, key):
    check_in = dice.choice(EDGE_CASE_DATES) + timedelta(dice.randint(0, 6))
    return dict(
        guest_id=dice.reference(USERS // 2),
        listing_id=dice.reference(LISTINGS - 30),
        check_in_date=dice.mostly([check_in]),
        check_out_date=dice.mostly(
            [check_in + timedelta(nights) for nights in (1, 2, 3)],
            *(check_in + timedelta(nights) for nights in (0, -2, 400)),
        ),
        booking_date=dice.moment(),
        no_of_guests=dice.mostly([1, 2, 3], 0, INT_MAX),
        booking_status=dice.status(BOOKING_STATUSES, "Completed"),
        total_amount=dice.money(),
        admin_id=dice.mostly([1, 2, 3, None], 9),
    )


def _generate_payment(dice, key):
    return dict(
        booking_id=dice.reference(BOOKINGS // 3),
        amount=dice.money(),
        payment_date=dice.moment(),
        payment_method=dice.mostly(["Card", "Wallet"], "card", "x" * 51),
        payment_status=dice.status([*PAYMENT_STATUSES, "Failed"], "Completed"),
        transaction_ref=dice.mostly([f"T{key}"], "T1", "t1", ""),
    )


def _generate_review(dice, key):
    return dict(
        booking_id=dice.reference(BOOKINGS),
        guest_id=dice.reference(HOSTS),
        listing_id=dice.reference(LISTINGS - 30),
        rating=dice.mostly([1, 3, 4, 5, 5], 0, 6, INT_MAX),
        comment=dice.mostly(
            ["The bed was fine.", "THE BED WAS FINE.", "Noisy street!"],
            *EDGE_CASE_TEXTS,
        ),
        review_date=dice.moment(),
    )


def _generate_cancellation(dice, key):
    return dict(
        booking_id=dice.reference(BOOKINGS),
        cancelled_by=dice.reference(USERS // 2),
        cancellation_date=dice.moment(),
        refund_amount=dice.money(),
        reason=dice.choice(EDGE_CASE_TEXTS),
    )


def _generate_feed_record(dice, key):
    operation = dice.mostly(
        ["insert"] * 3 + ["update"] * 2 + ["delete"], "INSERT", "ping"
    )
    fields = {
        "check_in_date": dice.mostly(
            ["2026-02-01", " 2026-02-02 "], "2026-02-30", "2026-04"
        ),
        "check_out_date": dice.mostly(["2026-02-05"], "2026-02-01", "", 20260205),
        "booking_date": dice.mostly(
            ["2025-03-09 02:30:00", "2026-01-05 09:00:00.5"], "today"
        ),
        "no_of_guests": dice.mostly(
            ["2", "+2.5", 3, 1.5], "0.4", "two", "9999999999", True
        ),
        "booking_status": dice.status(BOOKING_STATUSES, "Pending"),
        "total_amount": dice.mostly(
            ["10.005", "-0.004", 12345678.5], "99999999.995", "NaN", "-1"
        ),
    }
    optional_fields = list(fields)[2:] if operation == "insert" else fields
    included_fields = {
        n: v
        for n, v in fields.items()
        if n not in optional_fields or dice.random() < 0.5
    }
    payload = json.dumps(
        {"note": 'said "booking_status": "Pending"', **included_fields}
    )
    return dict(
        batch_id=key // 3,
        sent_at=dice.moment(),
        operation=operation,
        booking_id=dice.mostly(range(BOOKINGS - 20, BOOKINGS + 130)),
        guest_id=dice.reference(USERS),
        listing_id=dice.reference(LISTINGS),
        admin_id=dice.mostly([1, 2, None], 9),
        payload=dice.mostly(
            [payload], payload[:-1], f"{payload} x", f"[{payload}]", "null", ""
        ),
    )
