"""Exact per-group median without holding a group's rows in one buffer.

Values are first counted per (group, value) with map-side combining, so a hot group costs
one row per distinct value, not per row. Cumulative counts over the sorted distinct values
then locate the two middle ranks; the median is their mean (the middle value for odd counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group: n_values (non-null count) and the exact median of `value_col`.

    Groups whose values are all null do not appear; callers left-join to keep them.
    """
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("_total", F.sum("_c").over(Window.partitionBy(*group_cols))))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    agg = cum.groupBy(*group_cols).agg(
        F.first("_total").alias("n_values"),
        F.min_by(value_col, F.when(F.col("_cum") >= lo, F.col("_cum"))).alias("_lo"),
        F.min_by(value_col, F.when(F.col("_cum") >= hi, F.col("_cum"))).alias("_hi"),
    )
    return agg.select(*group_cols, "n_values",
                      ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
