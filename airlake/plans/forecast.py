"""Hourly AQI forecast: a random forest on (day_of_week, hour).

The training set is one cell in one calendar month of every year (at most
744 rows a year), so splitting and scoring it are bounded; the forest is
fitted with MLlib and stored as a PipelineModel.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.functions.timefns import day_of_week

FEATURES = ["day_of_week", "hour"]


@dataclass(frozen=True)
class ForestParams:
    """Forest settings: 100 trees, unlimited depth (MLlib's maximum of 30),
    every feature considered at every split, fixed seed."""

    num_trees: int = 100
    max_depth: int = 30
    max_bins: int = 32
    feature_subset: str = "all"
    seed: int = 42
    test_fraction: float = 0.2
    # Keep each row's current node per tree between levels instead of
    # walking every tree from the root again: cheaper for deep trees.
    cache_node_ids: bool = True


def split_rows(rows: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Tag rows ``train`` or ``test``: a seeded random order, the first
    round(test_fraction * n) rows are test, so the split is exact and the
    same on every run."""
    key = F.xxhash64(F.lit(params.seed), *[F.col(c) for c in rows.columns])
    w = Window.orderBy(key, *rows.columns)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = rows.withColumn("_r", F.row_number().over(w)).withColumn("_n", n)
    is_test = F.col("_r") <= F.round(F.col("_n") * F.lit(params.test_fraction))
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_r", "_n")


def fit_forest(train: DataFrame, params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the forest on (day_of_week, hour) -> aqi."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="aqi",
        predictionCol="prediction",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        featureSubsetStrategy=params.feature_subset,
        seed=params.seed,
        cacheNodeIds=params.cache_node_ids,
    )
    return Pipeline(stages=[assembler, forest]).fit(train)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Store the model and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` column (the feature vector dropped)."""
    return model.transform(rows).drop("features")


@dataclass
class TrainingRun:
    split: DataFrame
    model: PipelineModel
    scored: DataFrame


def train(train_set: DataFrame, params: ForestParams = ForestParams()) -> TrainingRun:
    """Split the training set, fit on the train rows, score every row."""
    rows = train_set.select(*FEATURES, "aqi").where(
        F.col("day_of_week").isNotNull() & F.col("hour").isNotNull() & F.col("aqi").isNotNull()
    )
    split = split_rows(rows, params).persist()
    model = fit_forest(split.where("split = 'train'"), params)
    scored = predictions(model, split).select("day_of_week", "hour", "aqi", "split", "prediction")
    return TrainingRun(split, model, scored)


def holdout_metrics(spark: SparkSession, scored: DataFrame, reloaded_equal: bool) -> DataFrame:
    """train_rows, test_rows, test MSE, MSE of the train-mean baseline, and
    whether a reloaded model reproduced the test predictions."""
    train_mean = F.avg(F.when(F.col("split") == "train", F.col("aqi"))).over(Window.partitionBy())
    with_mean = scored.withColumn("_m", train_mean)
    test = F.col("split") == "test"
    return with_mean.agg(
        F.count_if(~test).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(test, (F.col("prediction") - F.col("aqi")) ** 2)).alias("mse"),
        F.avg(F.when(test, (F.col("_m") - F.col("aqi")) ** 2)).alias("baseline_mse"),
    ).withColumn("reloaded_equal", F.lit(bool(reloaded_equal)))


def forecast_days(spark: SparkSession, model: PipelineModel, days: list[date | str]) -> DataFrame:
    """Predicted AQI for hours 0-23 of each date (24 rows per date)."""
    if not days:
        return spark.createDataFrame([], "date DATE, hour INT, day_of_week INT, predicted_aqi DOUBLE")
    dates = spark.createDataFrame([(date.fromisoformat(str(d)),) for d in days], "date DATE")
    grid = dates.select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "date", F.col("hour").cast("int").alias("hour"), day_of_week("date").alias("day_of_week")
    )
    scored = predictions(model, grid)
    return scored.select("date", "hour", "day_of_week", F.col("prediction").alias("predicted_aqi"))
