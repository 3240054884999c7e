"""Numeric expressions that handle null and invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column


def is_finite(column: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < math.inf


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def truncate_to_int_or_null(
    column: ColumnOrName, min_value: int, max_value: int
) -> Column:
    """Truncate to an integer, returning null if the result is outside ``[min_value, max_value]``."""
    truncated = as_column(column).try_cast("double").try_cast("int")
    return F.when(truncated.between(min_value, max_value), truncated)


def is_not_true(condition: Column) -> Column:
    """Return true if the condition is false or null, so that null counts as a failed check."""
    return ~condition.eqNullSafe(True)
