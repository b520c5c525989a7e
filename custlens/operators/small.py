"""Broadcasting small statistics tables under an explicit size bound.

Per-group statistics (cluster sums, mixture means, ROC offsets) are joined
back to the rows on keys with few distinct values. A shuffle join on such
keys would send every row to a handful of tasks, so these tables are
gathered (refusing anything over the bound) and broadcast instead; the rows
never move.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a statistics table may hold and still be broadcast.
MAX_BROADCAST_ROWS = 100_000


def gather_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """`df` rebuilt from its gathered rows and marked for broadcast, or None when it
    holds more than `max_rows` rows (the caller then joins it normally)."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join `big` to a statistics table, broadcasting the table when it is within the bound."""
    gathered = gather_small(small, max_rows)
    return big.join(gathered if gathered is not None else small, on, how)
