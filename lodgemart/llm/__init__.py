"""Operators that prepare text and embeddings for training language models.

Each module implements one DataFrame operator. ``lodgemart.llm.jobs`` applies them to stored tables.
Nothing else in the library depends on this package.
"""

from lodgemart.session import register_pickle_by_value_module

register_pickle_by_value_module(__name__)
