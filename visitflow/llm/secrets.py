"""Scan documents for credentials.

Fixed patterns find assignments of secrets, access key ids and long hex
strings. A looser pattern finds other opaque strings, which are reported only
when the corpus says that they belong to somebody: a string that many owners
have is a copied example, one that a single owner has looks live."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, group with the value, least characters of the value
BASE = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# At least 20 letters and digits in a row, with some of both.
OPAQUE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{20,}"
# A value that more owners or more repositories than this have is an example.
MAX_OWNERS = 1
MAX_REPOSITORIES = 20


def _found(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches, as an array of structs.

    The pieces between matches and the matches alternate, so that running
    lengths give every match's place in code points."""
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["between"])
        end = begin + F.length(x["whole"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))
    matches = F.slice(parts, F.lit(1), F.size(whole))
    spans = F.aggregate(matches, start, add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(start["spans"])


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Find credentials in every document.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (start, order, kind, end, value, owners, repositories) by start, then kind.
    ``owners`` and ``repositories`` tell how many distinct ones have the same
    value anywhere in the corpus; ``live`` is false for widely copied values.
    Spans of kind ``opaque`` do not overlap the others and are kept only when
    live. Null and empty texts have no spans; a null owner or repository counts
    as one of its own. Repeated rows are scanned like any other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[_found(text, kind, i, *rest) for i, (kind, *rest) in enumerate(BASE)])
    more = _found(text, "opaque", len(BASE), OPAQUE, 0, 20)
    scanned = docs.select(
        "doc_id", F.col(owner).alias("_owner"), F.col(repository).alias("_repository"),
        base.alias("_base"), more.alias("_more"),
    ).select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", "_owner", "_repository",
        F.concat("_base", F.filter("_more", lambda m: ~F.exists("_base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))).alias("_spans"),
    ).checkpoint()
    each = scanned.select("_row", "_owner", "_repository", F.explode("_spans").alias("_span")).withColumn("_key", F.sha2(F.col("_span.value"), 256))
    # distinct pairs first, so that a value copied everywhere is counted in parts
    spread = (
        each.select("_key", "_owner", "_repository").distinct()
        .groupBy("_key", "_owner").agg(F.count("*").alias("_n"))
        .groupBy("_key").agg(F.count("*").alias("owners"), F.sum("_n").alias("repositories"))
    )
    known = (
        each.join(spread, "_key")
        .withColumn("live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
        .where((F.col("_span.kind") != "opaque") | F.col("live"))
        .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("_span.*", "owners", "repositories", "live"))).alias("spans"))
    )
    return scanned.select("_row", "doc_id").join(known, "_row", "left").drop("_row")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per base kind, and the spans as text: kind:start:end, joined by
    commas, in code points with exclusive ends. ``base_sha256`` is the digest
    of the spans that the fixed patterns found."""
    spans = F.coalesce(F.col("spans"), F.array())
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter(spans, lambda s: s["order"] < len(BASE))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in BASE],
        F.sha2(F.array_join(F.transform(base, line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(spans, line), ",").alias("spans"),
    )
