"""Removal of runs of lines that the corpus already holds.

Every document is a sequence of line ids. Equal runs get equal names by prefix
doubling: a run of 2k lines is named by the names of its halves. All suffixes
that begin with the same name form one interval of the suffix array, whose
common prefix is at least that run, so grouping by name finds every repeated
run of the length that matters. Overlapping ones make up the maximal repeated
runs, and all copies but the first are deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.common import WORD
from visitflow.operators.sizing import materialize

# Least words in a run of lines that counts as repeated.
MIN_WORDS = 5


def _line_ids(text: str) -> Column:
    """The lines that have words: place, words, and a 128-bit id in two parts.
    Each is a run of one line."""

    def line(x: Column, place: Column) -> Column:
        words = F.regexp_count(x, F.lit(WORD))
        return F.struct(
            place.alias("first"), place.alias("last"), words.alias("words"), words.alias("first_words"),
            words.alias("last_words"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"),
        )

    return F.filter(F.transform(F.split(text, "\n", -1), line), lambda x: x["words"] > 0)


def _followed(runs: str, shorter: str, by: int) -> Column:
    """Each run in ``runs`` with the run in ``shorter`` that begins ``by`` lines
    later; both arrays have one entry per line that such a run begins at."""

    def both(x: Column, y: Column) -> Column:
        return F.when(x.isNotNull() & y.isNotNull(), F.struct(
            x["first"].alias("first"), y["last"].alias("last"), (x["words"] + y["words"]).alias("words"),
            x["first_words"].alias("first_words"), y["last_words"].alias("last_words"),
            F.xxhash64(x["a"], y["a"]).alias("a"), F.xxhash64(x["b"], y["b"]).alias("b"),
        ))

    later = F.slice(shorter, F.lit(by + 1), F.greatest(F.size(shorter), F.lit(1)))
    return F.filter(F.zip_with(runs, later, both), lambda x: x.isNotNull())


def shortest_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All runs of lines with at least ``min_words`` words that would have fewer
    without their first or without their last line.

    Runs of 1, 2, 4, ... lines are named by doubling; a run of another length
    is a run of the next smaller power of two followed by a shorter one."""
    named = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _line_ids("text").alias("run_1"))
    for lines in range(2, min_words + 1):
        half = 1 << ((lines - 1).bit_length() - 1)
        named = named.withColumn(f"run_{lines}", _followed(f"run_{half}", f"run_{lines - half}", half))
    enough = lambda x: (x["words"] >= min_words) & (
        (x["words"] - x["first_words"] < min_words) | (x["words"] - x["last_words"] < min_words)
    )
    each = F.concat(*[F.filter(f"run_{n}", enough) for n in range(1, min_words + 1)])
    return named.select("doc_id", "text_hash", F.explode(each).alias("run")).select(
        "doc_id", "text_hash", "run.first", "run.last", "run.a", "run.b"
    )


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (``doc_id``, ``text_hash``) the places, from 0, of lines in
    runs that occur before: in a smaller document id (null last), or earlier
    in the same document. Where a run overlaps its own first copy, the lines of
    that copy are not among them."""
    runs = materialize(shortest_runs(docs, min_words))
    at = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id"), F.col("text_hash"), F.col("first"), F.col("last"))
    repeated = (
        runs.groupBy("a", "b").agg(F.min(at).alias("_earliest"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    copies = runs.join(repeated, ["a", "b"]).where(at != F.col("_earliest"))
    same = F.col("doc_id").eqNullSafe(F.col("_earliest.doc_id")) & (F.col("text_hash") == F.col("_earliest.text_hash"))
    start = F.when(same, F.greatest(F.col("first"), F.col("_earliest.last") + 1)).otherwise(F.col("first"))
    return copies.groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence(start, "last")))).alias("places")
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from ``text`` every later copy of a run of lines.

    ``docs`` has ``doc_id`` and ``text``; all columns are kept, and
    ``lines_removed`` is added (or replaced). A run counts as repeated from
    ``min_words`` words on; its first copy stays (see ``later_copies``). Lines
    are compared exactly. Rows with the same id and text are one document:
    both keep what either keeps. Null texts stay null, with 0 lines removed; a
    text whose lines are all copies becomes empty."""
    places = materialize(later_copies(docs, min_words)).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("places").alias("_places")
    )
    kept = docs.drop("lines_removed")

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_places"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # the array of one binds the split text, so that it is split once
    text = F.transform(F.array(F.split("text", "\n", -1)), without)[0]
    joined = kept.join(
        places.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left"
    )
    return joined.select(
        *[F.when(F.col("_places").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(f"`{c}`") for c in kept.columns],
        F.coalesce(F.size("_places"), F.lit(0)).alias("lines_removed"),
    )
