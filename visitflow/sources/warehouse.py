"""Published tables: Parquet folders written by Spark, and a small list that
says which folders make up each table.

Every write goes to a new folder, as one that is being read must not be
overwritten. It becomes visible with one file of the list, which names all tables
that are published together: they appear at once or not at all, and a failed or
repeated run leaves what was there readable.

A table is a set of labelled folders. Curated tables are read at one label, a
version number; raw tables are read whole, and each appended batch has a label of
its own, so a batch that is repeated after a restart adds nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.merge import as_of
from visitflow.schemas import KEY

# Label of the rows that a raw table starts with; publishing it again starts over.
HISTORY = "history"
# In place of a day: the rows that nothing has replaced.
CURRENT = "current"

PLACES = "number bigint, name string, label string, path string, day string"


class Place(NamedTuple):
    """One published folder; without a path, the label is withdrawn. With a day,
    the folder holds row versions, to be read as of that day."""

    number: int
    name: str
    label: str
    path: str | None
    day: str | None = None


class Warehouse:
    """Curated and raw tables under one root folder.

    ``buckets``: publish tables that have the column ``bucket_key`` as that many
    hash buckets of it. Spark's catalog keeps the layout, so merges and joins on the
    key leave the stored table where it is. A session whose catalog does not know a
    table reads the same rows from its folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, bucket_key: str = KEY):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets, self.bucket_key = buckets, bucket_key
        self._published: list[Place] | None = None

    # -- the list of published folders ------------------------------------------
    def places(self, name: str) -> dict[str, Place]:
        """The published folders of a table by label, in order of publishing."""
        if self._published is None:
            try:
                rows = self.spark.read.schema(PLACES).json(f"{self.root}/_published").orderBy("number").collect()
            except AnalysisException:
                rows = []
            self._published = [Place(*r) for r in rows]
        found: dict[str, Place] = {}
        for place in self._published:
            if place.name == name:
                if place.label == HISTORY:
                    found.clear()
                found[place.label] = place
        return {label: p for label, p in found.items() if p.path}

    def _publish(self, entries: Iterable[tuple]) -> None:
        self.places("")
        number = len(self._published)
        new = [Place(number, *e) for e in entries]
        self.spark.createDataFrame(new, PLACES).coalesce(1).write.mode("append").json(f"{self.root}/_published")
        self._published += new

    # -- folders ------------------------------------------------------------
    def _write(self, name: str, df: DataFrame, bucketed: bool = False) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if bucketed and self.buckets and self.bucket_key in df.columns:
            # one task per bucket, or every task would write a file for each
            clustered = df.repartition(self.buckets, self.bucket_key).write.bucketBy(self.buckets, self.bucket_key)
            clustered.sortBy(self.bucket_key).format("parquet").option("path", path).saveAsTable(_catalog_name(path))
        else:
            df.write.parquet(path)
        return path

    def _open(self, path: str) -> DataFrame:
        table = _catalog_name(path)
        return self.spark.table(table) if self.spark.catalog.tableExists(table) else self.spark.read.parquet(path)

    # -- curated tables -----------------------------------------------------
    def versions(self, name: str) -> dict[int, str]:
        """Versions of a table that can be read, with their folders."""
        return {int(label): p.path for label, p in self.places(name).items()}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table at ``version``, or at its latest one."""
        place = self._place(name, version)
        table = self._open(place.path)
        if place.day is None:
            return table
        return as_of(table, None if place.day == CURRENT else dt.date.fromisoformat(place.day))

    def read_versions(self, name: str) -> DataFrame:
        """All row versions behind the latest version of a table."""
        return self._open(self._place(name).path)

    def _place(self, name: str, version: int | None = None) -> Place:
        places = self.places(name)
        if not places:
            raise LookupError(f"table {name!r} has no published version in {self.root}")
        return places[str(max(map(int, places)) if version is None else version)]

    def publish(self, tables: Mapping[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]],
                version: int, validate: Callable[[dict[str, DataFrame]], None] | None = None,
                bucketed: bool = True) -> dict[str, str]:
        """Write each table, in the given order, then make all of them visible at
        ``version`` together.

        A table may be given as a function of the tables already written, so that
        it need not compute them again. ``validate`` sees every written table and
        may raise; then nothing is published."""
        paths: dict[str, str] = {}
        written: dict[str, DataFrame] = {}
        for name, table in tables.items():
            paths[name] = self._write(name, table(dict(written)) if callable(table) else table, bucketed)
            written[name] = self._open(paths[name])
        if validate is not None:
            validate(written)
        self.register(paths, version)
        return paths

    def publish_versions(self, tables: Mapping[str, DataFrame], moments: Mapping[int, dt.date | None],
                         validate: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, str]:
        """Write tables of row versions (see ``merge.row_versions``) once, and
        publish them as they were at each of ``moments``: table versions with
        the day whose batch they follow, or None for the current rows."""
        paths = {name: self._write(name, df, bucketed=True) for name, df in tables.items()}
        if validate is not None:
            validate({name: as_of(self._open(path)) for name, path in paths.items()})
        self._publish([(n, str(v), p, str(day or CURRENT)) for v, day in moments.items() for n, p in paths.items()])
        return paths

    def register(self, tables: Mapping[str, str], version: int) -> None:
        """Publish existing Parquet folders or files as they are."""
        self._publish([(name, str(version), path, None) for name, path in tables.items()])

    def retire(self, name: str, versions: Iterable[int]) -> None:
        """Withdraw versions of a table; their folders stay."""
        gone = [(name, str(v), None, None) for v in versions]
        if gone:
            self._publish(gone)

    # -- raw tables ---------------------------------------------------------
    def replace_raw(self, name: str, df: DataFrame) -> None:
        """Let a raw table hold exactly ``df``."""
        self.register_raw(name, self._write(name, df))

    def register_raw(self, name: str, path: str) -> None:
        """Let a raw table hold existing Parquet files, which stay where they are."""
        self._publish([(name, HISTORY, path, None)])

    def append_raw(self, name: str, df: DataFrame, batch: str) -> str | None:
        """Append ``df`` as a named batch, cast to the table's types by name, and
        return its folder; None if the batch is there already."""
        places = self.places(name)
        if batch in places:
            return None
        if places:
            first = next(iter(places.values())).path
            df = df.select(*[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in self.spark.read.parquet(first).schema
            ])
        path = self._write(name, df)
        self._publish([(name, batch, path, None)])
        return path

    def raw_path(self, name: str, batch: str) -> str:
        """The folder of one batch of a raw table."""
        return self.places(name)[batch].path

    def read_raw(self, name: str) -> DataFrame:
        """All rows of a raw table."""
        paths = [p.path for p in self.places(name).values()]
        if not paths:
            raise LookupError(f"raw table {name!r} has no data in {self.root}")
        return self.spark.read.parquet(*paths)


def _catalog_name(path: str) -> str:
    """Name of a bucketed folder in Spark's catalog."""
    return f"visitflow_{hashlib.sha1(path.encode()).hexdigest()}"
