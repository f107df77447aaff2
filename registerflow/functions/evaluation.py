"""Helper to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated once per row when selected.

    Catalyst pushes a filter on a derived column below its projection by duplicating the expression.
    A generator blocks this predicate pushdown, and this one yields exactly one row.
    """
    return explode(array(expr))
