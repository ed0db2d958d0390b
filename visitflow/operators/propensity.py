"""Conversion propensity: the probability that a session converts, from its
campaign, traffic and device attributes.

A Spark ML pipeline: categorical attributes, the organic flag and the visit
number are hashed into one vector of fixed length, and fitted with a
regularized logistic regression whose strength is chosen by held-out log-loss.
Hashing needs no list of the values, and training aggregates gradients across
partitions, so nothing that grows with the data is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.sizing import materialize
from visitflow.schemas import KEY

CATEGORICAL = ("utm_campaign", "utm_source", "utm_medium", "device_category", "device_brand",
               "device_os_y", "device_browser", "geo_country")
NUMERIC = ("organic_traff", "visit_number")
# Length of the feature vector; also bounds the model.
HASHED_FEATURES = 1 << 16


def features(af: DataFrame, categorical: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """Model inputs from the analysis frame: categorical text (null and the
    empty string as values of their own), numeric columns as doubles (null
    as 0), and the label."""
    return af.select(
        KEY,
        *[
            F.when(F.col(c).isNull(), F.lit("(null)")).when(F.col(c) == "", F.lit("(empty)"))
            .otherwise(F.col(c)).alias(c)
            for c in categorical
        ],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        F.col("target").cast("double").alias("label"),
    )


def fit(train: DataFrame, categorical: Sequence[str] = CATEGORICAL, numeric: Sequence[str] = NUMERIC,
        regs: Sequence[float] = (0.01, 0.1, 1.0), seed: int = 11) -> PipelineModel:
    """Fit the propensity pipeline on rows with a known label, choosing the
    regularization strength by held-out log-loss (a 75/25 split of ``train``),
    then refitting on all of ``train``."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    hasher = FeatureHasher(inputCols=[*categorical, *numeric], outputCol="features", numFeatures=HASHED_FEATURES)
    pipeline = Pipeline(stages=[hasher, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(regs)).build()
    chooser = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        trainRatio=0.75,
        seed=seed,
    )
    labelled = train.where(F.col("label").isNotNull())
    return chooser.fit(labelled).bestModel


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """session_id, the predicted probability of conversion, and the columns of
    ``rows`` named in ``keep``."""
    out = model.transform(rows)
    return out.select(KEY, vector_to_array("probability").getItem(1).alias("propensity"), *keep)


def conversion_propensity(af: DataFrame) -> DataFrame:
    """Fit on every labelled session of the analysis frame and score every
    session: session_id, propensity (0..1) and the observed target."""
    rows = materialize(features(af))
    scored = score(fit(rows), rows, keep=["label"])
    return scored.select(KEY, "propensity", F.col("label").cast("int").alias("target"))
