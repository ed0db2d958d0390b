"""Materializing derived tables, and size checks that decide between a
broadcast and a shuffle join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.session import shared_folder

# Largest lookup, in rows, that is broadcast to every task. Lookups here are
# a few short columns, so this stays in the tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


class Materialized:
    """A table written to the shared folder and read back, with its row count
    measured while it was written."""

    def __init__(self, df: DataFrame, rows: int):
        self.df = df
        self.rows = rows


def materialize_counted(df: DataFrame) -> Materialized:
    """As :func:`materialize`, with the row count (counted from the written
    files, not recomputed)."""
    written = materialize(df)
    return Materialized(written, written.count())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder
    and read it back. Cuts the lineage so later steps neither recompute it nor
    depend on lost executors, and fixes the rows even if their source changes."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the frame has at most ``max_rows`` rows. A plain count sends
    one number per partition (a limit would funnel up to ``max_rows`` rows
    from every partition into one task); callers pass materialized or small
    derived frames, so counting them is cheap."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, persist: bool = True) -> DataFrame:
    """Mark a derived lookup for broadcast only when its measured row count is
    within ``max_rows``; otherwise return it for an ordinary shuffle join,
    which adaptive execution can still re-plan (and split if skewed).

    With ``persist`` the lookup is materialized first and counted from the
    written files, so measuring it costs no second pass over its input; pass
    ``False`` when its input is already materialized and cheap to read again.
    """
    if persist:
        m = materialize_counted(df)
        return F.broadcast(m.df) if m.rows <= max_rows else m.df
    return F.broadcast(df) if is_small(df, max_rows) else df
