"""Load every table of a folder into a warehouse table named after it.

A table is a file or a folder of part files directly in the folder. Tables are
found with a Spark listing (the binary-file source, reading only paths). Each
becomes ``table_<name before the first dot>``. ``curated_hits*`` and
``curated_sessions*`` hold the keyed tables: they are loaded together through
the key check, hits before sessions, and published both or neither; every
other one replaces a raw table as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.plans.loads import HITS, SESSIONS, check_curated_keys
from visitflow.sources.warehouse import Warehouse

KEYED = {"curated_hits": HITS, "curated_sessions": SESSIONS}


def list_tables(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path, name) of the files and table folders directly in ``folder``,
    sorted by name. Only their names reach the driver."""
    place = re.compile("^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")
    inside = place.sub("", folder).rstrip("/") + "/"
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    name = F.element_at(F.split(F.substring_index("path", inside, -1), "/"), 1)
    return [(f"{folder.rstrip('/')}/{r.name}", r.name) for r in listing.select(name.alias("name")).distinct().orderBy("name").collect()]


def _reader(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        from visitflow.sources.csv_io import read_csv

        return read_csv(spark, path, infer=True)
    return spark.read.parquet(path)


def directory_load(spark: SparkSession, folder: str, wh: Warehouse, version: int = 0) -> DataFrame:
    """Load every table of ``folder`` into ``wh``; return one row per loaded
    table: table_name, source file, keyed flag and row count."""
    files = list_tables(spark, folder)
    keyed = {}
    loaded = []
    for path, name in files:
        stem = name.split(".", 1)[0]
        if stem in KEYED:
            keyed[KEYED[stem]] = (path, name)
            continue
        table = f"table_{stem}"
        wh.replace_raw(table, _reader(spark, path))
        loaded.append((table, name, False, wh.read_raw(table).count()))
    if keyed:
        if set(keyed) != {HITS, SESSIONS}:
            raise ValueError("keyed files must include both curated hits and curated sessions")
        hits_path, sessions_path = keyed[HITS][0], keyed[SESSIONS][0]
        wh.publish(
            {HITS: _reader(spark, hits_path), SESSIONS: _reader(spark, sessions_path)},
            version,
            validate=check_curated_keys,
        )
        for t in (HITS, SESSIONS):
            loaded.append((f"table_{t}", keyed[t][1], True, wh.read(t).count()))
    return spark.createDataFrame(loaded, "table_name string, source_file string, keyed boolean, n_rows bigint")
