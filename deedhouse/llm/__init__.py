"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and sharding.

Documents are rows with `doc_id` and `text` columns. Nothing else in the library depends on this package.
"""

from deedhouse.session import register_module_by_value

register_module_by_value(__name__)
