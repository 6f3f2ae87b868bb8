"""Generic DataFrame operators with column names as arguments."""

from omoplift.operators.ids import assign_ids, concept_id_base, id_base
from omoplift.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, join_hot_keys, new_rows, split_null_key_join
from omoplift.operators.ordering import By, Pick, first_by, first_by_many, link_previous
from omoplift.operators.validate import (
    LoadValidationError,
    key_violations,
    require_single_row_per_code,
    require_unique_key,
)

__all__ = [
    "BROADCAST_ROW_LIMIT",
    "By",
    "Pick",
    "LoadValidationError",
    "assign_ids",
    "bounded_broadcast",
    "concept_id_base",
    "first_by",
    "first_by_many",
    "id_base",
    "join_hot_keys",
    "key_violations",
    "link_previous",
    "new_rows",
    "require_single_row_per_code",
    "require_unique_key",
    "split_null_key_join",
]
