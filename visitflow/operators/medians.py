"""Per-group medians that stay balanced when one group holds most rows.

Values are first counted per (group, value) with map-side combining, so a
hot group shrinks to its distinct values. When those counts are few, one
weighted exact percentile finishes the job. Otherwise they are
range-partitioned by (group, value), which splits a large group across many
tasks; each task ranks its slice locally, and a small table of per-slice
totals turns local ranks into global ones. The one or two middle values are
then picked by rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions.numeric import nan_to_null
from visitflow.operators.sizing import materialize, materialize_counted


def _values(df: DataFrame, group: str, value: str, within: Sequence[str] = ()) -> DataFrame:
    """(g, v) pairs; g is the group, or a struct of ``within`` columns and the
    group when medians are computed separately per batch."""
    v = nan_to_null(F.col(value))
    g = F.struct(*[F.col(c) for c in within], F.col(group).alias(group)) if within else F.col(group)
    return df.select(g.alias("g"), v.alias("v")).where(
        F.col(group).isNotNull() & F.col("v").isNotNull()
    )


def _unpack(df: DataFrame, group: str, within: Sequence[str], *rest: str) -> DataFrame:
    if within:
        return df.select(*[F.col("g").getField(c).alias(c) for c in within],
                         F.col("g").getField(group).alias(group), *rest)
    return df.select(F.col("g").alias(group), *rest)


# Distinct (group, value) pairs up to which one weighted percentile
# aggregation is used: its per-group state is bounded by this many entries.
MAX_EXACT_IN_ONE_PASS = 500_000


def exact_group_median(df: DataFrame, group: str, value: str, within: Sequence[str] = (),
                       max_one_pass: int = MAX_EXACT_IN_ONE_PASS) -> DataFrame:
    """Exact median per group; see :func:`exact_group_median_bounded`."""
    return exact_group_median_bounded(df, group, value, within, max_one_pass)[0]


def exact_group_median_bounded(df: DataFrame, group: str, value: str, within: Sequence[str] = (),
                               max_one_pass: int = MAX_EXACT_IN_ONE_PASS) -> tuple[DataFrame, int]:
    """Exact median of ``value`` per non-null ``group``: the middle value, or
    the mean of the two middle values for an even count. Nulls and NaN are
    ignored; groups without values give no row.

    The (group, value) counts are materialized once and measured. When there
    are at most ``max_one_pass`` of them, a weighted exact percentile over the
    counts finishes in one aggregation whose state is bounded by that number;
    otherwise the counts are range-partitioned and ranked slice by slice.

    Returns ``within`` columns, ``group``, ``n`` (values counted) and
    ``median``; ``within`` columns (such as a batch id) split the groups.
    Also returns the number of (group, value) pairs, an upper bound on the
    number of result rows.
    """
    counts = materialize_counted(
        _values(df, group, value, within).groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    )
    if counts.rows <= max_one_pass:
        med = counts.df.groupBy("g").agg(
            F.sum("c").alias("n"), F.percentile(F.col("v"), F.lit(0.5), F.col("c")).alias("median")
        )
        return _unpack(med, group, within, "n", "median"), counts.rows
    return _unpack(_ranked_median(counts.df), group, within, "n", "median"), counts.rows


def _ranked_median(counts: DataFrame) -> DataFrame:
    """Median per g from (g, v, c) counts without gathering a group in one
    task: range slices, local running counts, and per-slice offsets."""
    spark = counts.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(slices, "g", "v").withColumn("slice", F.spark_partition_id())
    local = materialize(
        ranged.withColumn(
            "cum",
            F.sum("c").over(
                Window.partitionBy("slice", "g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    # One row per (group, slice): at most slices + groups rows.
    slice_totals = local.groupBy("g", "slice").agg(F.max("cum").alias("tot"))
    offsets = slice_totals.select(
        "g", "slice",
        F.coalesce(
            F.sum("tot").over(
                Window.partitionBy("g").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("off"),
        F.sum("tot").over(Window.partitionBy("g")).alias("n"),
    )
    # The local side is already partitioned by (slice, g) from its window;
    # only the small offsets table moves for this join.
    ranked = local.join(offsets, ["slice", "g"])
    hi = F.col("off") + F.col("cum")
    lo = hi - F.col("c") + 1
    k1 = F.expr("(n + 1) div 2")
    k2 = F.expr("n div 2 + 1")
    in_k1 = (k1 >= lo) & (k1 <= hi)
    in_k2 = (k2 >= lo) & (k2 <= hi)
    return ranked.where(in_k1 | in_k2).groupBy("g").agg(
        F.first("n").alias("n"),
        ((F.max(F.when(in_k1, F.col("v"))) + F.max(F.when(in_k2, F.col("v")))) / 2).alias("median"),
    )


def approx_group_median(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per non-null group from a mergeable quantile sketch
    (rank error about n / accuracy). Returns ``group``, ``n``, ``median_estimate``."""
    vals = _values(df, group, value)
    return vals.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", 0.5, accuracy).alias("median_estimate"),
    ).select(F.col("g").alias(group), "n", "median_estimate")
