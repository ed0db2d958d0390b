"""Column profiles of the raw exports: cardinality, nulls, shape, key
detection and value frequencies.

Null counts and shapes are one aggregation per table (one row per task
before the final merge). Distinct counts unpivot the table to
(column, value) pairs and group them, so each column's values are combined
map-side and spread over all tasks rather than counted per column in turn.
NaN counts as null throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.numeric import round_half_even
from visitflow.operators.ranking import row_number_by
from visitflow.schemas import RAW_HITS, RAW_SESSIONS, ROW_ORDER

_FLOATING = (T.DoubleType, T.FloatType)

# Sessions columns whose value frequencies are reported.
CATEGORY_COLUMNS = ("device_category", "device_os", "utm_medium", "device_brand", "geo_country")


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_text(df: DataFrame, name: str) -> Column:
    """Value as exact text for distinct counting: NaN becomes null and -0.0
    equals 0.0 for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c + F.lit(0.0))
    return c.cast("string")


def profiled_columns(df: DataFrame, exclude: Sequence[str] = (ROW_ORDER,)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def null_counts(df: DataFrame, table_name: str, exclude: Sequence[str] = (ROW_ORDER,)) -> DataFrame:
    """Rows where each column is null or NaN, with the table's row count."""
    cols = profiled_columns(df, exclude)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(c) for c in cols],
    )
    long = wide.unpivot(["_rows"], cols, "column_name", "n_null")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "n_null", F.col("_rows").alias("n_rows"))


def null_percent(null_table: DataFrame) -> DataFrame:
    """Percentage of null rows per column, 2 decimals, halves to even."""
    pct = F.try_divide(F.col("n_null").cast("double"), F.col("n_rows").cast("double")) * F.lit(100.0)
    return null_table.select("table_name", "column_name", round_half_even(pct).alias("null_percent"))


def table_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: 1-based position, type name, table rows and non-null
    (and non-NaN) count."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~_is_missing(df, c)).alias(c) for c in cols],
    )
    long = wide.unpivot(["_rows"], cols, "column_name", "n_non_null")
    meta = df.sparkSession.createDataFrame(
        [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "column_name string, position int, data_type string",
    )
    return long.join(F.broadcast(meta), "column_name").select(
        F.lit(table_name).alias("table_name"), "column_name", "position", "data_type",
        F.col("_rows").alias("n_rows"), "n_non_null",
    )


def _pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot to one (column_name, value) row per cell."""
    text = df.select(*[as_text(df, c).alias(c) for c in cols])
    return text.unpivot([], list(cols), "column_name", "value")


def column_cardinality(df: DataFrame, table_name: str, exclude: Sequence[str] = (ROW_ORDER,)) -> DataFrame:
    """Distinct values per column, counting null (and NaN) as one value."""
    cols = profiled_columns(df, exclude)
    distinct = _pairs(df, cols).distinct()
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    # an empty table has no cells, but its columns are reported all the same
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct")
    )


def approx_column_cardinality(df: DataFrame, table_name: str, exclude: Sequence[str] = (ROW_ORDER,),
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one
    pass with mergeable sketches; ``rsd`` is the relative standard deviation."""
    cols = profiled_columns(df, exclude)
    wide = df.agg(*[F.approx_count_distinct(as_text(df, c), rsd).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "n_distinct_estimate")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("n_distinct_estimate").cast("bigint"))


def detect_unique_key(df: DataFrame, table_name: str, exclude: Sequence[str] = (ROW_ORDER,)) -> DataFrame:
    """The first column, in schema order, whose distinct count (null counted
    as a value) equals the row count; null when none qualifies."""
    cols = profiled_columns(df, exclude)
    card = column_cardinality(df, table_name, exclude)
    n_rows = df.agg(F.count(F.lit(1))).scalar()
    pos = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(cols)], "column_name string, position int"
    )
    scored = card.join(F.broadcast(pos), "column_name").withColumn("n_rows", n_rows)
    best = scored.groupBy("table_name").agg(
        F.min(F.when(F.col("n_distinct") == F.col("n_rows"), F.struct("position", "column_name"))).alias("k"),
        F.first("n_rows").alias("n_rows"),
    )
    return best.select("table_name", F.col("k.column_name").alias("key_column"), "n_rows")


def value_counts(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per column and non-null value: rows holding it and its rank (1 for the
    most frequent, ties by value in binary order)."""
    counts = (
        _pairs(df, columns).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = row_number_by(counts, ["column_name"], [F.col("n").desc(), F.col("value").asc()])
    return ranked.select("column_name", "value", "n", F.col("rank").cast("int").alias("rank"))


# DuckDB statements of the same profiles over ga_hits and ga_sessions.
def _missing_sql(c: str, kind: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if kind == "double" else f"{c} IS NULL"


def null_counts_sql(tables: dict[str, list[tuple[str, str]]]) -> str:
    parts = []
    for t, cols in tables.items():
        for c, kind in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {_missing_sql(c, kind)})::BIGINT AS n_null FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def null_percent_sql(tables: dict[str, list[tuple[str, str]]]) -> str:
    parts = []
    for t, cols in tables.items():
        for c, kind in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"round_even((count(*) FILTER (WHERE {_missing_sql(c, kind)})::DOUBLE / count(*)::DOUBLE) * 100.0 * 100, 0) / 100"
                f" AS null_percent FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def column_cardinality_sql(tables: dict[str, list[tuple[str, str]]]) -> str:
    parts = []
    for t, cols in tables.items():
        for c, kind in cols:
            v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0 END" if kind == "double" else c
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"(count(DISTINCT {v}) + max(CASE WHEN {v} IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def value_counts_sql(table: str = "ga_sessions", columns: Sequence[str] = CATEGORY_COLUMNS) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in columns
    ]
    return (
        "SELECT column_name, value, n::BIGINT AS n, "
        "(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INTEGER AS rank FROM ("
        + " UNION ALL ".join(parts) + ")"
    )


def _profile_columns(schema: T.StructType) -> list[tuple[str, str]]:
    return [
        (f.name, "double" if isinstance(f.dataType, _FLOATING) else "other")
        for f in schema.fields if f.name != ROW_ORDER
    ]


def _raw_profile_tables() -> dict[str, list[tuple[str, str]]]:
    return {"ga_hits": _profile_columns(RAW_HITS), "ga_sessions": _profile_columns(RAW_SESSIONS)}


# DuckDB statements of the raw-export profiles (test oracles).
NULL_COUNTS_SQL = null_counts_sql(_raw_profile_tables())
NULL_PERCENT_SQL = null_percent_sql(_raw_profile_tables())
COLUMN_CARDINALITY_SQL = column_cardinality_sql(_raw_profile_tables())
CATEGORY_VALUE_COUNTS_SQL = value_counts_sql()
