"""Vector operations on short numeric arrays."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName

Matrix = Sequence[Sequence[float]]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product in double precision."""
    return _total(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def unit_vector(vector: ColumnOrName) -> Column:
    """Normalize a vector to unit length. A zero vector stays zero."""
    norms = F.array_repeat(norm(vector), F.size(vector))
    return F.zip_with(
        vector,
        norms,
        lambda value, l2_norm: F.coalesce(F.try_divide(value, l2_norm), F.lit(0.0)),
    )


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance."""
    return _total(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def matrix_literal(rows: Matrix) -> Column:
    """Build an ``array<array<double>>`` literal, passed to Spark as one JSON string instead of element by element."""
    return F.from_json(
        F.lit(json.dumps([[float(value) for value in row] for row in rows])),
        "array<array<double>>",
    )
