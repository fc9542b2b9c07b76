"""Helpers for joining large tables to per-title or per-user lookup tables of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    octet_length,
    struct,
    to_json,
)

from tastemill.session import materialize

# Maximum number of numeric values in a broadcast table (32 MB).
MAX_BROADCAST_VALUES = 4_000_000


def fits_broadcast(num_rows: int, values_per_row: int) -> bool:
    """Return whether a numeric table of this shape is small enough to broadcast."""
    return num_rows * values_per_row <= MAX_BROADCAST_VALUES


def text_fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized table with string columns is small enough to broadcast."""
    num_bytes = rows.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return fits_broadcast(num_bytes // 8, 1)


def splittable(rows: DataFrame) -> DataFrame:
    """Return the same rows with their partitioning hidden, so Spark can split skewed join keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join key needs no further shuffle, so all rows of a hot key would go to
    one task. Passing the rows through a generator hides their partitioning from the planner.
    """
    return rows.select(inline(array(struct("*"))))


def broadcast_if_small(rows: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Count a materialized numeric table and add a broadcast hint if it is small enough.

    A table over the limit falls back to a shuffle join with skewed keys split.
    """
    can_broadcast = fits_broadcast(rows.count(), values_per_row or len(rows.columns))
    return broadcast(rows) if can_broadcast else splittable(rows)


def prepare_lookup(rows: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Materialize a numeric lookup table and apply :func:`broadcast_if_small`.

    Spark estimates an aggregate's size from its input, so without a hint it would shuffle all
    ratings to join them with a few thousand per-title rows.
    """
    return broadcast_if_small(materialize(rows), values_per_row)
