"""Relational building blocks shared by the plans."""

from starloom.operators.filters import match_combinations, normalised_filter_codes
from starloom.operators.hierarchy import (
    COST_TREE,
    GL_TREE,
    PROFIT_TREE,
    TreeSpec,
    expand_tree,
    hierarchy_paths,
    path_levels,
    unreachable_nodes,
)
from starloom.operators.keys import (
    assign_dense_keys,
    first_wins,
    min_tuple,
    upsert_members,
)
from starloom.operators.sequences import change_versions

__all__ = [
    "COST_TREE", "GL_TREE", "PROFIT_TREE", "TreeSpec", "assign_dense_keys",
    "change_versions", "expand_tree", "first_wins", "hierarchy_paths",
    "match_combinations", "min_tuple", "normalised_filter_codes", "path_levels",
    "unreachable_nodes", "upsert_members",
]
