"""Jobs for loading raw tables into a constraint-enforcing store, table layout and CSV export."""
