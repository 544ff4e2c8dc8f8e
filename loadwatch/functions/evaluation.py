"""Helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(expr: Column) -> Column:
    """Wrap `expr` so downstream filters don't recompute it. Use only as a top-level column.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference in the predicate. It cannot push a filter below the generator that produces its input.
    """
    return F.explode(F.array(expr))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
