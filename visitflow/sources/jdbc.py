"""Projected reads and plain writes over JDBC.

Reads select only the needed columns (Spark prunes them in the generated
query) and can be split into parallel range queries on a numeric or date
column. Spark commits JDBC writes per partition and has no upsert mode, so
merges are computed in Spark (see ``visitflow.operators.merge``) and the
changed rows are written to a staging table for one set-based statement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_projection(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                    properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read chosen columns of a database table, optionally as ``partitions``
    range queries over ``partition_column`` between ``lower`` and ``upper``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load().select(*columns)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: Mapping[str, str] | None = None) -> None:
    """Write rows to a database table (``append`` or ``overwrite``)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
