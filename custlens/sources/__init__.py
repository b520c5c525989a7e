"""Declared schemas and readers/writers for the shopper tables."""

from custlens.sources.schemas import (
    CATEGORY_ORDERS_SCHEMA,
    INCOME_CLASSES_SCHEMA,
    MODEL_SCORES_SCHEMA,
    SEGMENT_ASSIGNMENTS_SCHEMA,
    SEGMENT_FEATURES_SCHEMA,
    SHOPPERS_SCHEMA,
)
from custlens.sources.tables import read_table, table_path

__all__ = [
    "CATEGORY_ORDERS_SCHEMA",
    "INCOME_CLASSES_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "SEGMENT_ASSIGNMENTS_SCHEMA",
    "SEGMENT_FEATURES_SCHEMA",
    "SHOPPERS_SCHEMA",
    "read_table",
    "table_path",
]
