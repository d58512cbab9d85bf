"""Bulk deletes that enforce referential integrity with CASCADE and RESTRICT semantics."""
