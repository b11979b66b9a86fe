"""Relational building blocks: deduplication, checked broadcast lookups, unions and ordering."""

from farebox.operators.relational import (
    attach_zone,
    dedupe_by_key,
    join_both_ends,
    sort_desc,
    top_k,
    union_services,
    within_time_range,
)

__all__ = [
    "attach_zone",
    "dedupe_by_key",
    "join_both_ends",
    "sort_desc",
    "top_k",
    "union_services",
    "within_time_range",
]
