"""Relational building blocks that Spark has no single call for."""

from rillet.operators.asof import latest_of_other_kind
from rillet.operators.graph import connected_components
from rillet.operators.importance import node_importance
from rillet.operators.itemsets import cross_pairs, frequent_itemsets, pair_counts
from rillet.operators.ranking import dense_rank, global_positions, group_medians, numbered_top_k, top_k, top_k_per_group
from rillet.operators.sequences import consecutive_gaps

__all__ = [
    "connected_components",
    "consecutive_gaps",
    "global_positions",
    "cross_pairs",
    "dense_rank",
    "frequent_itemsets",
    "group_medians",
    "latest_of_other_kind",
    "node_importance",
    "numbered_top_k",
    "pair_counts",
    "top_k",
    "top_k_per_group",
]
