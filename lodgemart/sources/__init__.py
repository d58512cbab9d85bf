"""I/O for landed tables, CSV files, the transactional store and shared scratch storage."""
