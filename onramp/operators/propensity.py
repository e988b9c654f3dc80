"""Propensity of a new user to first load the app within a week.

Features are what is known when a user signs up: the normalised channel and the
UTC weekday and hour of the first registration, each one-hot with a level for
unknown. The label is a first load within seven days after the first
registration; it is NULL while those days have not passed. A logistic regression
is fitted on a deterministic hash split of the labelled users and every user is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.functions import first_row_key, utc_date
from onramp.operators.audit import normalize_label

KEY = "initiator_id"
WEEK_MICROS = 7 * 86_400_000_000
# Share of users held out for evaluation, chosen by a hash of the id.
HOLDOUT_SHARE = 0.2


def propensity_features(registrations: DataFrame, app_loads: DataFrame, data_end: Column) -> DataFrame:
    """One row per non-NULL id: features and label. `data_end` is the time up to
    which events are known."""
    regs = (
        registrations.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("time").alias("rt"),
            F.min_by("channel", first_row_key("time", "channel")).alias("channel"),
        )
    )
    loads = app_loads.where(F.col(KEY).isNotNull() & F.col("time").isNotNull()).groupBy(KEY).agg(F.min("time").alias("at"))
    week_after = F.timestamp_micros(F.unix_micros("rt") + F.lit(WEEK_MICROS))
    in_week = F.col("at").between(F.col("rt"), week_after)
    hour = F.floor(F.pmod(F.unix_micros("rt"), F.lit(86_400_000_000)) / F.lit(3_600_000_000))
    return regs.join(loads, KEY, "left").select(
        KEY,
        F.coalesce(normalize_label("channel"), F.lit("(none)")).alias("channel_norm"),
        F.coalesce(F.dayofweek(utc_date("rt")), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(hour + 1, F.lit(0)).cast("double").alias("hour"),
        F.when(week_after <= data_end, F.coalesce(in_week, F.lit(False)).cast("double")).alias("label"),
        (F.abs(F.xxhash64(KEY)) % 1000 < int(HOLDOUT_SHARE * 1000)).alias("held_out"),
    )


def conversion_propensity_model(registrations: DataFrame, app_loads: DataFrame, data_end: Column) -> tuple[DataFrame, float | None]:
    """Fits on the training users and returns (scores, held-out ROC AUC).

    scores: initiator_id, held_out, label, probability. AUC is None when the
    held-out users have a single class.
    """
    features = propensity_features(registrations, app_loads, data_end)
    data = features.where(F.col("label").isNotNull()).persist()
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="channel_norm", outputCol="channel_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["channel_idx", "weekday", "hour"], outputCols=["channel_vec", "weekday_vec", "hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["channel_vec", "weekday_vec", "hour_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    try:
        model = pipeline.fit(data.where(~F.col("held_out")))
        test = model.transform(data.where(F.col("held_out")))
        auc = None
        if test.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    finally:
        data.unpersist()
    scored = model.transform(features).select(
        KEY, "held_out", "label", vector_to_array("probability")[1].alias("probability")
    )
    return scored, auc
