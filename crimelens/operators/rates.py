"""Conditional-rate aggregation: share of rows meeting a condition, per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` as a double, dividing first; NULL for a zero total."""
    return F.try_divide(part.cast("double"), total.cast("double")) * 100


def rate_by_group(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    total_col: str = "total_cases",
    hits_col: str = "closed_cases",
    rate_col: str = "closed_case_rate",
    keep_when: str | None = None,
) -> DataFrame:
    """Row count, sum of the 0/1 ``flag`` and their percentage per group.

    One hash aggregation with map-side partial counts, so a hot group costs one
    partial row per task before the shuffle. ``keep_when`` names a boolean
    column that is constant within each group; only groups where it is true
    are returned. The test runs on the aggregated rows, so the expressions
    behind it are not evaluated a second time in a filter before the scan.
    """
    aggs = [F.count(F.lit(1)).alias(total_col), F.sum(flag).cast("long").alias(hits_col)]
    if keep_when is not None:
        aggs.append(F.max(keep_when).alias("__keep"))
    agg = df.groupBy(*keys).agg(*aggs)
    if keep_when is not None:
        agg = agg.where(F.col("__keep")).drop("__keep")
    return agg.withColumn(rate_col, percent(F.col(hits_col), F.col(total_col)))
