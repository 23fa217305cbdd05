"""DataFrame-level operators: lookups, counts, levels, positional cuts and state."""

from codebridge.operators.components import connected_components
from codebridge.operators.counts import grade_cardinality, one_to_one_status, with_cardinality, with_group_count
from codebridge.operators.hierarchy import (
    CNAE_LEVELS,
    explode_code_list,
    flag_codes,
    posexplode_list,
    with_exact_levels,
    with_prefix_levels,
)
from codebridge.operators.joins import lookup_join, mark_membership, natural_lookup
from codebridge.operators.positional import assert_unique_slugs, body_rows, header_cells
from codebridge.operators.state import latest_per_key, with_next

__all__ = [
    "CNAE_LEVELS",
    "assert_unique_slugs",
    "body_rows",
    "connected_components",
    "explode_code_list",
    "flag_codes",
    "grade_cardinality",
    "header_cells",
    "latest_per_key",
    "lookup_join",
    "mark_membership",
    "natural_lookup",
    "one_to_one_status",
    "posexplode_list",
    "with_cardinality",
    "with_exact_levels",
    "with_group_count",
    "with_next",
    "with_prefix_levels",
]
