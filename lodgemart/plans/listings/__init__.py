"""Guest- and host-facing listing jobs: search, calendars, prices, ratings and amenities."""
