"""Jobs that apply the statement feed: multi-row inserts and deletes on any table."""
