"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that references it, which can repeat an
    expensive parse. A generator, here a single-row ``explode``, acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
