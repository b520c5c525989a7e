"""Column expressions shared by the operators."""

from custlens.functions.bins import cuts_below
from custlens.functions.hashing import unit_hash
from custlens.functions.text import fold_text

__all__ = ["cuts_below", "fold_text", "unit_hash"]
