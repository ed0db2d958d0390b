"""Daily drop files: date-keyed JSON documents of raw records.

Each file holds one object ``{"<date>": [record, ...], ...}``. Reading a
drop flattens it to one row per record, in document order, and keeps the
records that carry every required key. The whole document is parsed as
``map<string, array<string>>`` so that each record stays JSON text: a struct
parse could not tell a missing key from a null value, and a typed parse
would turn a quoted number into null.

Parallelism comes from the number of files; a single document is parsed by
one task, so each file must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.names import glob_matches
from visitflow.functions.numeric import decimal_text
from visitflow.schemas import (
    HIT_DROP_PATTERN,
    RAW_HITS,
    RAW_SESSIONS,
    SESSION_DROP_PATTERN,
    names,
)

ENVELOPE = "document map<string,array<string>>, after int"


def _envelope(content: Column) -> Column:
    """Parse the document; a malformed one fails the job, as does a date
    whose value is not an array. The parser stops where the document ends, so
    a field put after it is only found when no other text follows. Text that
    closes the document and adds fields of its own shows in the list of fields."""
    wrapped = F.concat(F.lit('{"document":'), content, F.lit(',"after":1}'))
    parsed = F.from_json(wrapped, ENVELOPE, {"mode": "FAILFAST"})
    m = parsed["document"]
    fields = F.json_object_keys(wrapped)
    bad = (fields != F.array(F.lit("document"), F.lit("after"))) | m.isNull() | parsed["after"].isNull() | F.exists(F.map_values(m), lambda a: a.isNull())
    return F.when(bad, F.raise_error(F.lit("drop file is not a date-keyed JSON object of arrays"))).otherwise(m)


def _stop_position(m: Column) -> Column:
    """1-based position of the first date with an empty array; 0 if none."""
    return F.array_position(F.transform(F.map_values(m), lambda a: F.size(a)), 0)


def _dates_read(m: Column, on_empty: str) -> Column:
    """Number of leading dates that are read."""
    if on_empty == "skip":
        return F.size(m)
    if on_empty != "stop":
        raise ValueError("on_empty must be 'stop' or 'skip'")
    stop = _stop_position(m)
    return F.when(stop == 0, F.size(m)).otherwise(stop - 1)


def _keys_checked(record: Column, required: Column) -> Column:
    """True when the record object holds every required key (a null value
    counts as present); a record that is not an object fails the job."""
    keys = F.json_object_keys(record)
    return F.when(
        keys.isNull(), F.raise_error(F.lit("drop record is not a JSON object"))
    ).otherwise(F.size(F.array_except(required, keys)) == 0)


def _required(keys: Sequence[str]) -> Column:
    return F.array(*[F.lit(k) for k in keys])


def _typed(field: T.StructField, text: Column) -> Column:
    """Convert a record value kept as text to the column type. A quoted number
    converts; a value that cannot convert gives null; strings are unchanged."""
    t = field.dataType
    if isinstance(t, T.StringType):
        return text.alias(field.name)
    if isinstance(t, T.NumericType):
        text = decimal_text(text)
    if isinstance(t, (T.IntegerType, T.LongType)):
        as_double = text.try_cast("double")
        integral = F.when(as_double == F.floor(as_double), as_double.try_cast(t))
        return F.coalesce(text.try_cast(t), integral).alias(field.name)
    return text.try_cast(t).alias(field.name)


def flatten_drops(
    files: DataFrame,
    schema: T.StructType,
    on_empty: str = "stop",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten drop documents to one row per kept record.

    ``files`` has ``file_name`` and ``content``. Dates are visited in document
    order; with ``on_empty='stop'`` the first date with an empty array ends its
    file, with ``'skip'`` it only contributes nothing. Records lacking a key of
    ``schema`` are dropped; extra keys are ignored. Output: the ``schema``
    columns typed, plus ``src_file``, ``date_pos`` and ``record_pos`` (0-based),
    which together give the input order, and any ``keep`` columns of the file
    row (such as its arrival time).
    """
    keep = list(keep)
    required = _required(names(schema))
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    docs = files.select(
        *keep,
        F.col("file_name").alias("src_file"),
        _envelope(F.col("content")).alias("m"),
    )
    read = docs.select(
        *keep, "src_file",
        F.slice(F.map_values("m"), 1, _dates_read(F.col("m"), on_empty)).alias("dates"),
    )
    per_date = read.select(*keep, "src_file", F.posexplode("dates").alias("date_pos", "records"))
    per_record = per_date.select(
        *keep, "src_file", "date_pos", F.posexplode("records").alias("record_pos", "record")
    )
    kept = per_record.where(_keys_checked(F.col("record"), required))
    parsed = kept.select(
        *keep, "src_file", "date_pos", "record_pos",
        F.from_json("record", text_schema, {"mode": "FAILFAST"}).alias("r"),
    )
    return parsed.select(
        *[_typed(f, F.col("r").getField(f.name)) for f in schema.fields],
        F.col("src_file"),
        F.col("date_pos").cast("int"),
        F.col("record_pos").cast("int"),
        *keep,
    )


def select_drop_files(files: DataFrame, pattern: str) -> DataFrame:
    """Keep the files whose whole name matches the shell pattern."""
    return files.where(glob_matches("file_name", pattern))


def ingest_hit_drops(files: DataFrame, on_empty: str = "stop", keep: Sequence[str] = ()) -> DataFrame:
    """Raw hit rows of the hit drop files, in the raw hit schema (plus any
    ``keep`` columns of the file row)."""
    rows = flatten_drops(select_drop_files(files, HIT_DROP_PATTERN), RAW_HITS, on_empty, keep)
    return rows.select(*names(RAW_HITS), *keep)


def ingest_session_drops(files: DataFrame, on_empty: str = "stop", keep: Sequence[str] = ()) -> DataFrame:
    """Raw session rows of the session drop files with their input order
    (src_file, date_pos, record_pos), plus any ``keep`` columns."""
    return flatten_drops(select_drop_files(files, SESSION_DROP_PATTERN), RAW_SESSIONS, on_empty, keep)


def drop_file_audit(files: DataFrame, schema: T.StructType, pattern: str, source: str) -> DataFrame:
    """Per file: whether its name matches, and how its records split into
    kept, lacking a key, and cut off after the first empty date.

    Counted with higher-order functions on each parsed document, so no record
    is exploded or shuffled. Every record of every file is checked to be an
    object, matched or not.
    """
    required = _required(names(schema))
    docs = files.select("file_name", "arrived_at", _envelope(F.col("content")).alias("m"))
    vals = F.map_values("m")
    stop = _stop_position(F.col("m"))
    read = F.slice(vals, 1, F.when(stop == 0, F.size("m")).otherwise(stop - 1))

    def count(arrays: Column, pred=None) -> Column:
        if pred is None:
            return F.aggregate(arrays, F.lit(0).cast("bigint"), lambda acc, a: acc + F.size(a))
        return F.aggregate(
            arrays, F.lit(0).cast("bigint"), lambda acc, a: acc + F.size(F.filter(a, pred))
        )

    objects_only = F.forall(vals, lambda a: F.forall(a, lambda r: F.json_object_keys(r).isNotNull()))
    records = F.when(objects_only, count(vals)).otherwise(
        F.raise_error(F.lit("drop record is not a JSON object"))
    )
    checked = docs.select(
        "file_name", "arrived_at", "m",
        records.alias("records"),
        count(read).alias("read"),
        count(read, lambda r: _keys_checked(r, required)).alias("kept"),
    )
    return checked.select(
        F.lit(source).alias("source"),
        "file_name",
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        glob_matches("file_name", pattern).alias("matched"),
        F.size("m").cast("int").alias("dates"),
        "records",
        "kept",
        (F.col("read") - F.col("kept")).alias("missing_keys"),
        (F.col("records") - F.col("read")).alias("after_stop"),
    )


def read_drop_folder(
    spark: SparkSession, path: str, pattern: str, stream: bool = False
) -> DataFrame:
    """Read a folder of drop files, not recursively, as one row per file with
    the drop-file schema; arrived_at is the file's modification time.

    Selects files by name with ``pathGlobFilter``; with ``stream=True`` the
    folder is read as a file stream instead.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.text(path, wholetext=True, pathGlobFilter=pattern)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("content"),
    )
