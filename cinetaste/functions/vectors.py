"""Column expressions for dense vectors stored as ``array<double>``.

Everything here builds JVM-side expressions (higher-order functions), so vector
math stays inside Spark's executors with no Python round trip.  Grouped vector
sums go through MLlib's ``Summarizer``, a typed aggregate with map-side partial
aggregation, so a hot group is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0.0), int(width))


def onehot(slot: Column, width: int) -> Column:
    """``width`` slots, 1.0 where the index equals ``slot`` and 0.0 elsewhere."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(int(width) - 1)),
        lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x * x))


def scale(a: Column, s: Column) -> Column:
    return F.transform(a, lambda x: x * s)


def add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def weighted_sum(pairs: list[tuple[float, Column]]) -> Column:
    """Element-wise ``sum(w_i * v_i)`` over equally long vectors."""
    out = None
    for w, v in pairs:
        term = scale(v, F.lit(float(w)))
        out = term if out is None else add(out, term)
    return out


def array_sum_agg(vec: Column) -> Column:
    """Aggregate: element-wise sum of equally long ``array<double>`` values."""
    return vector_to_array(Summarizer.sum(array_to_vector(vec)))


def guarded_cosine(u: Column, v: Column, eps: float = 1e-9) -> Column:
    """Cosine of ``u`` and ``v``: 0 when ``|u| < eps``; ``|v|`` is floored at ``eps``."""
    nu, nv = norm(u), norm(v)
    return F.when(nu < F.lit(eps), F.lit(0.0)).otherwise(
        dot(u, v) / (nu * F.greatest(nv, F.lit(eps)))
    )


def argmax_first(v: Column) -> Column:
    """Zero-based index of the largest element; ties go to the earliest slot."""
    return F.array_position(v, F.array_max(v)) - 1
