"""Telling when the curated sessions should be built anew.

Merging drop files batch by batch is cheap, but each batch is cleaned with its
own statistics and never corrects stored rows. A rebuild over all raw records
shows what that has left different."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.cleaning import clean_hits, clean_sessions
from visitflow.plans.loads import DROP_ORDER
from visitflow.schemas import KEY, ROW_ORDER


def rebuilt_sessions(raw_hits: DataFrame, exported: DataFrame, dropped: DataFrame) -> DataFrame:
    """Curated sessions from all raw records at once: the ``exported`` session
    rows in their order, then the ``dropped`` ones in the order of their files."""
    both = exported.withColumn("_part", F.lit(0)).unionByName(dropped.withColumn("_part", F.lit(1)), allowMissingColumns=True)
    sessions = clean_sessions(both, order=("_part", ROW_ORDER, *DROP_ORDER))
    return sessions.join(clean_hits(raw_hits).select(KEY), KEY, "left_semi")


def row_differences(loaded: DataFrame, rebuilt: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key whose row isn't the same in both tables: ``missing`` from
    the loaded one, ``extra`` in it, or ``changed``, with the names of the changed
    columns in the order of ``rebuilt``. Two nulls are the same. Keys must be
    unique and not null."""
    values = [c for c in rebuilt.columns if c != key]
    sides = [df.select(key, F.struct(*values).alias(side)) for df, side in ((loaded, "_loaded"), (rebuilt, "_rebuilt"))]
    in_loaded, in_rebuilt = F.col("_loaded").isNotNull(), F.col("_rebuilt").isNotNull()
    changed = F.concat_ws(",", *[F.when(~F.col(f"_loaded.{c}").eqNullSafe(F.col(f"_rebuilt.{c}")), F.lit(c)) for c in values])
    return sides[0].join(sides[1], key, "full_outer").select(
        key,
        F.when(~in_loaded, "missing").when(~in_rebuilt, "extra").when(changed != "", "changed").alias("difference"),
        F.when(in_loaded & in_rebuilt, changed).otherwise("").alias("changed_columns"),
    ).where("difference is not null")
