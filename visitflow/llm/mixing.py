"""Mixing sources to target weights.

The mix takes as many words as the sources hold together, shared out by
weight, but no source is repeated more than ``max_repeats`` times: what a small
source cannot supply goes to the others. A document is then emitted as often
as its source is repeated, the fraction decided by a hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.common import WORD
from visitflow.operators.sizing import materialize

# Weights dealt to the sources in their order, again and again.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20_240
# Parts of the range of document hashes that are told apart.
STEPS = 4_096


def words(text: str = "text"):
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources are
    ordered by code point, null last, and dealt ``weights`` in turn. The words
    of all sources are shared out by weight; a source's target stops at
    ``max_repeats`` times its size, and the rest is shared among the others.

    The common share per unit of weight is found in one pass: sources fill up
    in the order of size over weight, and running sums tell for each what
    would be left for it and those behind it. Only the table of sources, one
    row each, is ordered as a whole.
    """
    deal = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").isNull(), "source")
    dealt = sizes.withColumn(
        "weight", F.element_at(deal, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    shared = dealt.withColumn("share", left / F.sum("weight").over(later))
    # the first source that can hold its share sets the share of all behind it;
    # no later one computes a larger share
    level = F.max(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))).over(everything)
    return shared.withColumn(
        "target", F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    ).select("source", "source_size", "target")


def _cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the part of the hashes, in steps of 1 / ``STEPS``, whose
    documents get one more copy.

    By chance alone that part would be the fraction of the source's rate. A few
    long documents can then miss the target by far, so the part ends where the
    words of the documents below it come closest to what is wanted. Sums per
    step are taken before anything is ordered."""
    steps = sized.groupBy("source", "_step").agg(F.sum("size").alias("words"))
    wanted = F.col("target") - F.floor(F.col("rate")) * F.col("source_size")
    upto = Window.partitionBy("_source").orderBy("_step")
    miss = F.abs(F.sum("words").over(upto) - wanted)
    reached = steps.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select("_source", "_step", miss.alias("miss"), wanted.alias("wanted"))
    best = reached.groupBy("_source").agg(F.min(F.struct("miss", "_step")).alias("best"), F.first("wanted").alias("wanted"))
    return best.select(
        F.col("_source").alias("_of"), F.when(F.col("best.miss") < F.col("wanted"), F.col("best._step")).otherwise(-1).alias("cut")
    )


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are kept,
    except that columns named ``size``, ``source_size``, ``target`` or
    ``copies`` are replaced. A source repeated r times emits every document
    floor(r) times, and once more where a hash of the document and the seed
    falls into a part of the range that is as large as the fraction (see
    ``_cuts``). Runs agree; equal rows get equal decisions. Null texts have size
    0; null sources are one source; a source without words is left out.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    step = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), F.lit(STEPS)).cast("int")
    sized = kept.withColumn("size", words()).withColumn("_step", step)
    measured = materialize(sized.groupBy("source", "_step").agg(F.sum("size").alias("size")))
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, max_repeats).withColumn("rate", rate).withColumnRenamed("source", "_source")
    # written first, so that Spark knows its size when it chooses the join
    plan = materialize(targets.join(_cuts(measured, targets), F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.floor("rate") + (F.col("_step") <= F.col("cut")).cast("int")).cast("int"))
        .drop("_source", "_step", "rate", "cut")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")
