"""Text folding for matching free-text categories against a canonical list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around category text: ASCII space and controls plus the
# no-break space that exports often leave behind.
_EDGE_SPACE = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"


def trim_text(col: Column) -> Column:
    """Remove surrounding white space, no-break space included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def fold_text(col: Column) -> Column:
    """Trimmed, lower-cased text; the key used to match category values."""
    return F.lower(trim_text(col))
