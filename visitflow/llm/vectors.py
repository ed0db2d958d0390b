"""Reading embedding vectors inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` (long) and ``vector`` (array of doubles) of the rows that can
    be compared: not null, not zero, and without null or non-finite components.
    Shorter vectors are filled up with zeros to the length of the longest."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    longest = found.agg(F.max(F.size("vector"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    return found.withColumn("vector", F.when(F.size("vector") == longest, F.col("vector")).otherwise(F.concat("vector", missing)))


def matrix(column: pd.Series) -> np.ndarray:
    """Rows of a column of arrays as one matrix."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpacked(data: bytes, width: int = 0) -> np.ndarray:
    """Long ids, or with ``width`` a matrix of doubles with so many columns."""
    return np.frombuffer(data, dtype=np.float64).reshape(-1, width) if width else np.frombuffer(data, dtype=np.int64)
