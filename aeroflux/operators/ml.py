"""Arrival-delay models trained with Spark ML on flights known at departure.

Models train on flights dated January to October and score November and
December. Only fields known before arrival are used as features (the
classifier may also use the taxi-out time, known at wheels-off). Training is
distributed (Spark ML aggregates gradients across tasks); scoring is a narrow
transformation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.operators.analytics import clean_flights
from aeroflux.session import materialize

LATE_MINUTES = 15
TRAIN_LAST_MONTH = 10


def _usable(flights: DataFrame) -> DataFrame:
    clean = clean_flights(
        flights, "FLIGHT_DATE", "CARRIER", "FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME", "IS_CANCELLED",
        "IS_DIVERTED", "DEP_DELAY_V", "ARR_DELAY_V", "TAXI_OUT_V", "DISTANCE_V")
    minutes = (lambda c: (F.col(c).try_cast("int") / 100).cast("int") * 60
               + F.pmod(F.col(c).try_cast("int"), F.lit(100)))
    return clean.filter(
        ~F.col("IS_CANCELLED") & ~F.col("IS_DIVERTED") & F.col("ARR_DELAY_V").isNotNull()
        & F.col("FLIGHT_DATE").isNotNull()
    ).withColumns({
        "F_DEP_DELAY": F.coalesce("DEP_DELAY_V", F.lit(0.0)),
        "F_TAXI_OUT": F.coalesce("TAXI_OUT_V", F.lit(0.0)),
        "F_DISTANCE": F.coalesce("DISTANCE_V", F.lit(0.0)),
        "F_DEP_MIN": F.coalesce(minutes("CRS_DEP_TIME"), F.lit(0)).cast("double"),
        "F_ARR_MIN": F.coalesce(minutes("CRS_ARR_TIME"), F.lit(0)).cast("double"),
        "F_WEEKDAY": F.dayofweek("FLIGHT_DATE").cast("double"),
        "F_CARRIER": F.coalesce("CARRIER", F.lit("")),
        "_TRAIN": F.month("FLIGHT_DATE") <= TRAIN_LAST_MONTH,
    })


def _features(numeric: list[str], cats: list[str]) -> list:
    index = StringIndexer(inputCols=cats, outputCols=[c + "_I" for c in cats], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[c + "_I" for c in cats], outputCols=[c + "_V" for c in cats],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=numeric + [c + "_V" for c in cats], outputCol="features")
    return [index, onehot, assemble]


def arrival_delay_classifier(flights: DataFrame) -> DataFrame:
    """Probability that a flight arrives 15+ minutes late, scored on Nov-Dec flights."""
    # written once to the checkpoint folder: the feature stages and the
    # optimizer each pass over the data, which must not redo the de-duplication
    data = materialize(_usable(flights).withColumn(
        "label", (F.col("ARR_DELAY_V") >= LATE_MINUTES).cast("double")))
    numeric = ["F_DEP_DELAY", "F_TAXI_OUT", "F_DISTANCE", "F_DEP_MIN", "F_ARR_MIN", "F_WEEKDAY"]
    # Airport one-hot columns overfit the late-arrival label; carrier is kept.
    model = Pipeline(stages=_features(numeric, ["F_CARRIER"]) + [
        LogisticRegression(maxIter=30, regParam=1e-4, standardization=True)
    ]).fit(data.filter(F.col("_TRAIN")))
    scored = model.transform(data.filter(~F.col("_TRAIN")))
    return scored.select(
        F.col("FLIGHT_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM", "ORIGIN", "DEST",
        F.col("label").cast("int").alias("LABEL"),
        vector_to_array("probability")[1].alias("PROB"),
    )


def arrival_delay_regression(flights: DataFrame) -> DataFrame:
    """Predicted arrival delay in minutes for Nov-Dec flights from departure-time fields."""
    data = materialize(_usable(flights).filter(F.col("DEP_DELAY_V").isNotNull()).withColumn(
        "label", F.col("ARR_DELAY_V")))
    numeric = ["F_DEP_DELAY", "F_DISTANCE", "F_DEP_MIN", "F_ARR_MIN", "F_WEEKDAY"]
    # Airport one-hot columns overfit when an airport has few training flights.
    model = Pipeline(stages=_features(numeric, ["F_CARRIER"]) + [
        LinearRegression(maxIter=50, regParam=1e-3)
    ]).fit(data.filter(F.col("_TRAIN")))
    scored = model.transform(data.filter(~F.col("_TRAIN")))
    return scored.select(
        F.col("FLIGHT_DATE").alias("FL_DATE"), "CARRIER", "FL_NUM", "ORIGIN", "DEST",
        F.col("ARR_DELAY_V").alias("ARR_DELAY"), F.col("prediction").alias("PRED"),
    )


# What is known of a flight at wheels-off, both in flight records and in messages.
_RISK_NUMBERS = ["F_DEP_DELAY", "F_TAXI_OUT", "F_WEEKDAY"]


def train_arrival_risk(flights: DataFrame, path: str) -> None:
    """Learn how likely a flight arrives late from what is known at wheels-off; store the model at ``path``.

    Training uses flights of January to October, as :func:`arrival_delay_classifier`
    does, and only fields that a wheels-off message holds, too.
    """
    data = materialize(_usable(flights).filter("_TRAIN").select(
        *_RISK_NUMBERS, F.upper("F_CARRIER").alias("F_CARRIER"), (F.col("ARR_DELAY_V") >= LATE_MINUTES).cast("double").alias("label")))
    stages = _features(_RISK_NUMBERS, ["F_CARRIER"]) + [LogisticRegression(maxIter=50, regParam=1e-4)]
    Pipeline(stages=stages).fit(data).write().overwrite().save(path)


def score_arrival_risk(events: DataFrame, path: str) -> DataFrame:
    """Add PROB, the probability of arriving 15 or more minutes late, with the model stored at ``path``.

    ``events`` (a stream or a table) has FL_DATE as a date, CARRIER, and DEP_DELAY and
    TAXI_OUT in minutes. Missing values count as on time, and an unknown carrier as
    an average one, so PROB is never NULL.
    """
    def minutes(c: str) -> F.Column:  # no delay is longer than a week
        return F.greatest(F.lit(-10_080.0), F.least(F.lit(10_080.0), F.coalesce(c, F.lit(0.0))))

    features = events.withColumns({
        "F_DEP_DELAY": minutes("DEP_DELAY"),
        "F_TAXI_OUT": minutes("TAXI_OUT"),
        "F_WEEKDAY": F.coalesce(F.dayofweek("FL_DATE"), F.lit(4)).cast("double"),
        "F_CARRIER": F.upper(F.trim(F.coalesce("CARRIER", F.lit("")))),
    })
    scored = PipelineModel.load(path).transform(features)
    return scored.select(*events.columns, vector_to_array("probability")[1].alias("PROB"))
