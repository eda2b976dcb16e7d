"""Next-hour outage forecast: a logistic regression over per-target hourly features.

Each (target, hour) row holds that hour's received, lost and other lines, outages started,
and the same counts of the previous hour; the label is whether an outage of the target
starts in the following hour. The model is trained with Spark ML on the earlier part of
the time span and scores every target-hour.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from ..sources.sinks import write_table

FEATURES = ["lines", "ok", "lost", "other", "starts", "lost_share", "prev_lost", "prev_starts"]


def hour_features(hourly_counts: DataFrame, outages: DataFrame) -> DataFrame:
    """Features and label per (target, hour) over hours whose stamp is a real time."""
    hours = hourly_counts.withColumn("at", wall_clock(F.concat(F.col("hour"), F.lit(":00:00")))).where(
        F.col("at").isNotNull()
    )
    starts = outages.where(F.col("start_ts").isNotNull()).groupBy(
        "target", F.substring("start_ts", 1, 13).alias("hour")
    ).agg(F.count(F.lit(1)).alias("starts"))
    base = hours.join(starts, ["target", "hour"], "left").withColumn(
        "starts", F.coalesce(F.col("starts"), F.lit(0))
    ).withColumn("lost_share", F.col("lost") / F.col("lines"))
    prev = base.select(
        "target",
        (F.col("at") + F.expr("INTERVAL 1 HOUR")).alias("at"),
        F.col("lost").alias("prev_lost"),
        F.col("starts").alias("prev_starts"),
    )
    nxt = starts.withColumn("at", wall_clock(F.concat(F.col("hour"), F.lit(":00:00")))).select(
        "target", (F.col("at") - F.expr("INTERVAL 1 HOUR")).alias("at"), F.lit(1.0).alias("label")
    ).where(F.col("at").isNotNull())
    return (
        base.join(prev, ["target", "at"], "left")
        .join(nxt, ["target", "at"], "left")
        .fillna(0, ["prev_lost", "prev_starts", "label"])
    )


def forecast_next_hour(features: DataFrame, train_share: float = 0.7) -> DataFrame:
    """Train on the earliest `train_share` of hours, score all. Output adds score and in_training.

    The features are written once as a table (cutting their lineage), because training
    passes over them many times.
    """
    features = write_table(features, "forecast_features")
    cutoff = features.select(F.percentile_approx(F.unix_micros(F.col("at").cast("timestamp")), train_share)).scalar()
    marked = features.withColumn(
        "in_training", F.unix_micros(F.col("at").cast("timestamp")) <= cutoff
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=20, regParam=0.01)]).fit(
        marked.where(F.col("in_training"))
    )
    scored = model.transform(marked)
    return scored.select(
        "target", "hour", *FEATURES, "label", "in_training",
        vector_to_array("probability")[1].alias("score"),
    )
