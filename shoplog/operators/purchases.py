"""Which users are likely to buy on a given day, learned from the days before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.config import KNOWN_BEHAVIORS
from shoplog.sources.workspace import new_run_dir

RECENT_DAYS = 3


def user_history(daily: DataFrame, first_day: dt.date, day: dt.date) -> DataFrame:
    """What each user did from first_day until the day before `day`: user_id and `features`,
    a vector of the daily rates of each behaviour over all those days and over the last three,
    the share of active days, and how lately the user was active and bought. Rates are taken
    as logarithms, so a crawler weighs no more than a busy person.

    daily: user_id, dt and the events of each behaviour in a column of its name."""
    span = (day - first_day).days
    ago = F.datediff(F.lit(day), "dt")
    earlier = daily.withColumn("ago", ago).where(F.col("ago").between(1, span))
    rates = {
        f"{behavior}_{days}": F.log1p(F.sum(F.when(F.col("ago") <= days, F.col(behavior)).otherwise(0)) / days)
        for behavior in KNOWN_BEHAVIORS
        for days in sorted({span, min(span, RECENT_DAYS)})
    }
    figures = rates | {
        "active": F.count("*") / span,
        "seen": 1 / F.min("ago"),
        "bought": F.coalesce(1 / F.min(F.when(F.col("buy") > 0, F.col("ago"))), F.lit(0.0)),
    }
    users = earlier.groupBy("user_id").agg(*[figure.alias(name) for name, figure in figures.items()])
    return VectorAssembler(inputCols=list(figures), outputCol="features").transform(users).select("user_id", "features")


def purchase_scores(detail: DataFrame, first_day: dt.date, day: dt.date) -> DataFrame:
    """For each user active from first_day until the day before `day`: user_id, score (the
    probability that the user buys on `day`) and bought (whether that came true). Rows without
    a user are left out.

    A logistic regression learns who bought on the day before `day` from what preceded it, so
    no score depends on `day` itself or later. Where nobody bought then, all score 0."""
    spark = detail.sparkSession
    folder = new_run_dir(spark, "purchases")
    counts = [F.count_if(F.col("behavior") == behavior).alias(behavior) for behavior in KNOWN_BEHAVIORS]
    detail.where("user_id is not null").groupBy("user_id", "dt").agg(*counts).write.parquet(f"{folder}/daily")
    daily = spark.read.parquet(f"{folder}/daily")

    def users(on: dt.date) -> DataFrame:
        buyers = daily.where((F.col("dt") == F.lit(on)) & (F.col("buy") > 0)).select("user_id", F.lit(True).alias("bought"))
        return user_history(daily, first_day, on).join(buyers, "user_id", "left").withColumn("bought", F.coalesce("bought", F.lit(False)))

    examples = users(day - dt.timedelta(days=1))
    if examples.where("bought").isEmpty():
        return users(day).select("user_id", F.lit(0.0).alias("score"), "bought")
    fitted = LogisticRegression(regParam=0.001).fit(examples.select("features", F.col("bought").cast("double").alias("label")))
    # A fitted model holds on to its session, which can't be sent to the tasks once
    # anything in it was observed. A stored one holds its coefficients only.
    fitted.save(f"{folder}/model")
    model = LogisticRegressionModel.load(f"{folder}/model")
    return model.transform(users(day)).select("user_id", vector_to_array("probability")[1].alias("score"), "bought")
