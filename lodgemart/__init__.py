"""Analytics and data management for short-stay booking marketplaces, on Apache Spark.

Jobs are in ``lodgemart.jobs``. This module exports the API for loading and modifying their input
tables.
"""

from lodgemart.operators.availability import mark_booked
from lodgemart.operators.cascade import Deletion, cascade_delete
from lodgemart.operators.conform import conform, fill_defaults
from lodgemart.operators.inserts import append_batch
from lodgemart.operators.rules import ChangeRefused
from lodgemart.plans.reports.read_model import create_views
from lodgemart.session import build_session
from lodgemart.sources.store import Store
from lodgemart.sources.tables import SchemaMismatch, Tables, load_tables

__all__ = [
    "ChangeRefused",
    "Deletion",
    "SchemaMismatch",
    "Store",
    "Tables",
    "append_batch",
    "build_session",
    "cascade_delete",
    "conform",
    "create_views",
    "fill_defaults",
    "load_tables",
    "mark_booked",
]
