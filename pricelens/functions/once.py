"""Evaluate an expensive expression once per row.

Catalyst pushes a filter on a derived column below the projection that
derives it, substituting the expression into the filter. For cheap
expressions that is right; for a JSON parse or a trigram score it evaluates
the expression twice per surviving row, and it can move a costly score below
a selective join. Generating the value with a one-element ``explode`` makes it
an output of a Generate node, which filters cannot be pushed through, so the
expression runs exactly once, where it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df.withColumn(name, expr)``, evaluated once per row at this point of the plan."""
    cols = [F.col(c) for c in df.columns if c != name]
    return df.select(*cols, F.explode(F.array(expr)).alias(name))
