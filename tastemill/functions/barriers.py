"""Optimizer barriers that prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection.
    Spark does not push these filters through a generator, so exploding a single-element array
    keeps expensive expressions such as parsing from being recomputed.
    """
    return explode(array(expr))
