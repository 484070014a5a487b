"""Chance of a podium, learned from earlier seasons.

A logistic regression on the starting place and on how often the driver and
the team stood on the podium in *other* seasons, so that no race helps to
forecast itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Races of average luck that every driver and team is credited with.
PRIOR_RACES = 10.0
# Starting place assumed for pit-lane starts and unknown places.
LAST_PLACE = 24


def _starts(results: DataFrame, races: DataFrame) -> DataFrame:
    seasons = races.where("race_id IS NOT NULL").groupBy("race_id").agg(F.min("race_year").alias("season")).dropna()
    return results.where("driver_id IS NOT NULL").join(seasons, "race_id").groupBy("season", "race_id", "driver_id").agg(
        F.coalesce(F.max(F.col("position") <= 3), F.lit(False)).alias("podium"),
        F.min("constructor_id").alias("constructor_id"),
        F.coalesce(F.min(F.when(F.col("grid") > 0, F.col("grid"))), F.lit(LAST_PLACE)).cast("double").alias("grid"))


def _with_share(starts: DataFrame, learned: DataFrame, who: str, mean: float) -> DataFrame:
    """Add the log-odds of ``who``'s podium share over the learned seasons other than the row's own."""
    each = learned.groupBy(who, "season").agg(F.count("*").alias("n"), F.count_if("podium").alias("hits"))
    total = each.groupBy(who).agg(F.sum("n").alias("all_n"), F.sum("hits").alias("all_hits"))

    def number(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    share = (number("all_hits") - number("hits") + PRIOR_RACES * mean) / (number("all_n") - number("n") + PRIOR_RACES)
    return starts.join(total, who, "left").join(each, [who, "season"], "left").withColumn(
        f"{who}_odds", F.log(share / (1 - share))).drop("n", "hits", "all_n", "all_hits")


def podium_forecast(results: DataFrame, races: DataFrame) -> DataFrame:
    """Forecast for every start of the latest season, beside what happened.

    ``constant`` is the podium share of the earlier seasons, the forecast to
    beat.  If they hold no podium, or nothing else, it is the forecast, and 0.5
    where there is no earlier season.
    """
    starts = _starts(results, races)
    latest = starts.agg(F.max("season")).first()[0]
    learned = starts.where(F.col("season") < F.lit(latest))
    mean = learned.agg(F.avg(F.col("podium").cast("double"))).first()[0]
    constant = 0.5 if mean is None else mean
    wanted = starts.where(F.col("season") == F.lit(latest))
    if 0 < constant < 1 and mean is not None:
        rows = starts
        for who in ("driver_id", "constructor_id"):
            rows = _with_share(rows, learned, who, mean)
        rows = rows.withColumn("log_grid", F.log("grid")).withColumn("label", F.col("podium").cast("double"))
        rows = VectorAssembler(inputCols=["driver_id_odds", "constructor_id_odds", "grid", "log_grid"],
                               outputCol="features").transform(rows)
        model = LogisticRegression(regParam=0.001).fit(rows.where(F.col("season") < F.lit(latest)))
        wanted = model.transform(rows.where(F.col("season") == F.lit(latest))).withColumn(
            "probability", vector_to_array("probability")[1])
    else:
        wanted = wanted.withColumn("probability", F.lit(constant))
    return wanted.select("race_id", "driver_id", "podium", "probability", F.lit(float(constant)).alias("constant"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast and of the constant one, as one row."""
    happened = F.col("podium").cast("double")
    return forecast.agg(F.count("*").alias("starts"), *[
        F.avg(F.pow(F.col(c) - happened, F.lit(2))).alias(f"{c}_error") for c in ("probability", "constant")])
