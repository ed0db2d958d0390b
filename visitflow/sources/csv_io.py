"""CSV import and export in the dialect of the warehouse's CSV dumps:
headered, quotes doubled inside quoted values, spaces kept, and an empty
field read as null.

Embedded line breaks need ``multiLine`` on read, which makes each file a
single split; exports write one file per partition so reads stay parallel
across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "emptyValue": "",
    "nullValue": "",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write every row and column, in table order, as a headered CSV folder."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV folder with every column as text."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, path_glob: str | None = None) -> DataFrame:
    """Read headered CSV with an explicit schema (preferred) or inferred types.
    ``path_glob`` selects files of a folder by name pattern."""
    reader = spark.read.options(**READ_OPTIONS)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
