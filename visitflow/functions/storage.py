"""Coarse storage types of the raw warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def coarse_storage_types(df: DataFrame) -> DataFrame:
    """Store integer columns as bigint and every other column as text.

    Doubles become their shortest decimal text, which reads back as the same
    double; NaN becomes null. One projection, driven by the schema.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, _INTEGRAL):
            cols.append(c.cast("bigint").alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("string").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)
