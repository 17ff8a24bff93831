"""Relational operators and data-quality checks shared by the jobs."""

from marketlens.operators.quality import (
    Check,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    missing_keys,
    quality_report,
    reconcile_row_counts,
)
from marketlens.operators.relational import (
    BROADCAST_ROW_LIMIT,
    agg_multi_dataset,
    agg_subtotals,
    join_bounded,
    join_membership_flag,
    latest_per_key,
    top_k,
    union_all,
    unnest_array,
    unpivot_metrics,
)

__all__ = [
    "BROADCAST_ROW_LIMIT",
    "Check",
    "agg_multi_dataset",
    "agg_subtotals",
    "check_accepted_values",
    "check_not_null",
    "check_relationships",
    "check_unique",
    "join_bounded",
    "join_membership_flag",
    "latest_per_key",
    "missing_keys",
    "quality_report",
    "reconcile_row_counts",
    "top_k",
    "union_all",
    "unnest_array",
    "unpivot_metrics",
]
