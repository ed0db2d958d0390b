"""Allow or block web addresses.

Rules decide where one fits. Everything else is judged by a logistic regression
on hashed character n-grams of host and path, which a small table of labelled
addresses is enough to train. All of it is column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.sizing import materialize

ALLOW, BLOCK = "allow", "block"
# Verdict and rule: a host, which stands for its subdomains too, and a path.
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
# Words of addresses that training text should not come from: adult pages,
# gambling, drugs, doubtful loans, pirated goods, spam, adverts and tracking.
UNWANTED = (
    "adult porn xxx sex nude escort webcam casino poker slots jackpot roulette bets betting gambling lottery pills viagra pharmacy "
    "steroids diet payday loans replica warez keygen crack torrent spam phishing malware ads advert banner popup click track tracker "
    "tracking affiliate linkfarm doorway clickbait"
).split()
# Words of ordinary addresses.
ORDINARY = (
    "news blog library school museum garden weather travel recipes kitchen music history science nature river mountain city council "
    "health doctor hospital research journal letters books author review sports football cycling theatre cinema family parents animals "
    "farm market bakery furniture software python database network hardware camera photo gallery painting design forum wiki docs help "
    "support university college student teacher language english german french spanish better other these their nation station "
    "reading writing cooking hiking gardening building teaching knitting running thing that what"
).split()
BUCKETS = 1 << 16
SIZES = (3, 4, 5)
# Strength of the pull towards zero, half of it towards weights of exactly zero.
STRENGTH = 0.0005


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table that the filter learns from by default: ``url`` and
    ``blocked`` (0 or 1), made of the two word lists in the usual forms."""

    def urls(words: Sequence[str]) -> list[str]:
        other = [ORDINARY[(7 * i + 3) % len(ORDINARY)] for i in range(len(words))]
        return [u for w, o in zip(words, other) for u in (
            f"https://{w}.example/{o}/1", f"http://www.{w}-{o}.example/de/{o}.html", f"https://m.{o}-{w}.example/en/20/",
            f"http://blog.{o}{w}.example/es/{o}", f"https://{o}.example/fr/{w}/3",
        )]

    def rows(words: Sequence[str], blocked: int) -> DataFrame:
        return spark.range(1, numPartitions=1).select(F.explode(F.split(F.lit(" ".join(urls(words))), " ")).alias("url"), F.lit(blocked).alias("blocked"))

    return rows(UNWANTED, 1).unionAll(rows(ORDINARY, 0))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, A-Z in lower case, and the path
    without query and fragment. Both are empty for null and other texts."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Verdict and rule, as a struct, of the longest rule that fits; null if none
    does. Of equally long rules the one with the longer host wins, then the one
    listed first."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name.lower()) | host.endswith("." + name.lower())) & path.startswith(slash + rest)

    ranked = sorted(rules, key=lambda r: (-len(r[1]), -len(r[1].partition("/")[0])))
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule"))) for v, r in ranked], none)


def url_features(host: Column, path: Column) -> Column:
    """Distinct buckets of the n-grams of both parts; bucket 0 is in each."""

    def grams(text: Column, part: int) -> Column:
        def sized(letters: Column, n: int) -> Column:
            starts = F.sequence(F.lit(0), F.greatest(F.size(letters) - n, F.lit(0)))
            run = lambda i: F.xxhash64(F.lit(part), *[F.get(letters, i + k) for k in range(n)])
            return F.transform(starts, lambda i: F.pmod(run(i), F.lit(BUCKETS - 1)).cast("int") + 1)

        def of(letters: Column) -> Column:
            return F.concat(*[sized(letters, n) for n in SIZES])

        # the array of one binds the letters, so that the text is split once
        return F.transform(F.array(F.split(F.concat(F.lit("^"), text, F.lit("$")), "")), of)[0]

    return F.array_distinct(F.concat(F.array(F.lit(0)), grams(host, 1), grams(path, 2)))


def _chance(features: Column, weights: Sequence[float]) -> Column:
    """Chance that an address is unwanted."""
    # one literal that Spark turns into an array once, when it plans
    table = F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(features, F.lit(0.0), lambda s, i: s + F.get(table, i))
    return 1 / (1 + F.exp(-total))


def fit_url_filter(labelled: DataFrame) -> list[float]:
    """Weights of the logistic regression, one for each bucket.

    ``labelled`` has ``url`` and ``blocked`` (0 or 1; other rows are left out).
    It is read whole, and only the weights reach the Spark driver. Without
    addresses of both kinds all weights are 0, which blocks nothing."""
    weights = [0.0] * BUCKETS
    rows = materialize(labelled.where(F.col("blocked").isin(0, 1)).select(
        url_features(*host_and_path(F.col("url"))).cast("array<string>").alias("buckets"), F.col("blocked").cast("double").alias("label")
    ))
    if rows.select("label").distinct().count() == 2:
        words = CountVectorizer(inputCol="buckets", outputCol="features", binary=True, vocabSize=BUCKETS).fit(rows)
        model = LogisticRegression(regParam=STRENGTH, elasticNetParam=0.5, standardization=False, maxIter=60).fit(words.transform(rows))
        for bucket, weight in zip(words.vocabulary, model.coefficients.toArray()):
            weights[int(bucket)] = float(weight)
        weights[0] += model.intercept
    return weights


def judge_urls(pages: DataFrame, weights: Sequence[float], rules: Sequence[tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score``.

    ``pages`` has ``url``; its other columns are kept, except that columns with
    the new names are replaced. The verdict is that of the longest fitting rule;
    without one, addresses are blocked above a score of ``threshold``. A null
    url, or one without ``://``, has an empty host and path and is scored like
    any other."""
    kept = pages.drop("host", "path", "rule", "verdict", "blocked_score")
    host, path = host_and_path(F.col("url"))
    parts = kept.withColumn("host", host).withColumn("path", path)
    found = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "blocked_score", _chance(url_features(F.col("host"), F.col("path")), weights)
    )
    learned = F.when(F.col("blocked_score") > threshold, BLOCK).otherwise(ALLOW)
    return found.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", learned)).drop("_rule")
