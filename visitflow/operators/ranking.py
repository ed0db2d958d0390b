"""Row numbers in a total order, per group, without a group in one task.

A window partitioned by a few groups (or by nothing) sends each group to a
single task. When the input is measured to be small that is harmless, and a
plain window is used. Otherwise the rows are range-partitioned by (group,
order), so every slice holds a contiguous run of the order; each slice
numbers its rows locally, and a small table of per-slice counts turns local
numbers into group-wide ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.sizing import materialize, materialize_counted

# Rows up to which a single window task per group is acceptable.
MAX_ROWS_IN_ONE_TASK = 1_000_000


def row_number_by(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank",
                  max_rows_in_task: int = MAX_ROWS_IN_ONE_TASK) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``groups`` (all rows when
    empty) following ``order``, which must be a total order."""
    groups = list(groups)
    done = materialize_counted(df)
    if done.rows <= max_rows_in_task:
        w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
        return done.df.withColumn(name, F.row_number().over(w))
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = done.df.repartitionByRange(slices, *groups, *order).withColumn("_slice", F.spark_partition_id())
    local = materialize(
        ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *groups).orderBy(*order)))
    )
    totals = local.groupBy(*groups, "_slice").agg(F.max("_local").alias("_n"))
    offsets = totals.select(
        *groups, "_slice",
        F.coalesce(
            F.sum("_n").over(
                (Window.partitionBy(*groups) if groups else Window.partitionBy())
                .orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_off"),
    )
    ranked = local.join(offsets, [*groups, "_slice"])
    return ranked.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_slice", "_local", "_off")
