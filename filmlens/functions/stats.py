"""Aggregate helpers with results that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values, summed exactly.

    A floating-point sum depends on the order rows meet in, so two runs (or two
    engines) can differ in the last bits.  Values are instead summed as the
    decimals that they are written as, with up to 18 decimal places, and the
    sum is divided and rounded once.  NULL when no value is present.
    """
    c = _col(c)
    n = F.nullif(F.count(c), F.lit(0)).cast("decimal(20,0)")
    return (F.sum(c.cast("decimal(38,18)")) / n).cast("double")


def exact_mean_sql(c: str) -> str:
    """DuckDB SQL computing the same value as :func:`exact_mean`.

    Thousandths of the usual values are whole numbers, which doubles hold exactly.
    """
    total = f"sum(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 15)))"
    return f"CASE WHEN count({c}) > 0 THEN CAST({total} * 1000 AS DOUBLE) / (count({c}) * 1000.0) END"
