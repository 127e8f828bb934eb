"""DataFrame building blocks shared by the audit jobs."""

from shipaudit.operators.aggregates import first_by, keep_first, key_counts
from shipaudit.operators.components import connected_components
from shipaudit.operators.joins import bounded_broadcast, enrich, row_count_at_most, set_apart
from shipaudit.operators.ordering import with_position, with_total_before
from shipaudit.operators.skew import MAX_GROUP_ROWS, hot_keys, replicate, salt_rows, salted_join

__all__ = [
    "MAX_GROUP_ROWS",
    "hot_keys",
    "replicate",
    "salt_rows",
    "salted_join",
    "bounded_broadcast",
    "connected_components",
    "enrich",
    "first_by",
    "keep_first",
    "key_counts",
    "row_count_at_most",
    "set_apart",
    "with_position",
    "with_total_before",
]
