"""Schema-independent DataFrame operators."""

from starward.operators.asof import as_of_intervals, in_force, point_in_time_join, rebuild_as_of, spans_cover
from starward.operators.graph import connected_components, star_edges
from starward.operators.keys import assign_surrogate_keys, bucket_numbers, sequence_numbers
from starward.operators.merge import (
    MergeError,
    any_changed,
    changed_columns,
    changed_ranges,
    classify,
    fact_merge,
    scd1_merge,
    scd2_merge,
    splice_snapshot,
)
from starward.operators.quality import dependency_profile, duplicate_keys, null_counts, orphans, reference_orphans, split_valid

__all__ = [
    "MergeError",
    "any_changed",
    "as_of_intervals",
    "assign_surrogate_keys",
    "bucket_numbers",
    "changed_columns",
    "changed_ranges",
    "classify",
    "connected_components",
    "dependency_profile",
    "duplicate_keys",
    "fact_merge",
    "in_force",
    "null_counts",
    "orphans",
    "point_in_time_join",
    "rebuild_as_of",
    "reference_orphans",
    "scd1_merge",
    "scd2_merge",
    "sequence_numbers",
    "spans_cover",
    "splice_snapshot",
    "split_valid",
    "star_edges",
]
