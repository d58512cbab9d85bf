"""Booking feed jobs: parse payloads and apply inserts, updates and deletes."""
