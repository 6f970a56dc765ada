"""Reusable DataFrame operators: projections, deduplication, joins and checks."""

from cinderlake.operators.dedup import dedup_by_key, first_per_key, row_number_per_key
from cinderlake.operators.joins import null_safe_anti_join, null_safe_condition, partition_scoped
from cinderlake.operators.transforms import (
    explode_days,
    file_lineage,
    rename_projection,
    required_fields,
    typed_projection,
)

__all__ = [
    "dedup_by_key",
    "explode_days",
    "file_lineage",
    "first_per_key",
    "null_safe_anti_join",
    "null_safe_condition",
    "partition_scoped",
    "rename_projection",
    "required_fields",
    "row_number_per_key",
    "typed_projection",
]
