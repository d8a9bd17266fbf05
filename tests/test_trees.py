"""Tests that boosted trees match MLlib's while avoiding its shuffles. All data is synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from tillsight.operators.forecasting import boosting, trees
from tillsight.settings import ForecastSettings


def examples(spark, n_rows):
    features = spark.range(n_rows, numPartitions=3).selectExpr(
        "randn(1) AS a",
        "double(id % 5) AS b",
        "double(int(rand(2) * 90)) AS c",
        "1d AS d",
    )
    return features.selectExpr("*", "sin(a) * b + c / 50 + randn(3) AS label")


def weeks(spark, n_weeks, revenue_expr):
    return spark.range(n_weeks).selectExpr(
        "'total' AS series_key",
        "date '2023-01-02' + int(id * 7) AS week_start",
        "int(id) AS t",
        f"double({revenue_expr}) AS revenue",
    )


@pytest.mark.parametrize("n_rows", [20, 25_000])
def test_predictions_match_mllib(spark, n_rows):
    train_df = examples(spark, n_rows)
    features = train_df.drop("label")
    model = trees.fit(
        train_df, trees.bin_edges(features, n_rows, 42), n_trees=12, depth=3
    )
    vectors = VectorAssembler(
        inputCols=features.columns, outputCol="features"
    ).transform(train_df)
    mllib_model = GBTRegressor(maxIter=12, maxDepth=3, seed=42).fit(vectors)
    expected = mllib_model.transform(vectors).drop("features").toArrow()
    predicted = model.predict(expected[name].to_numpy() for name in features.columns)
    np.testing.assert_allclose(predicted, expected["prediction"], atol=1e-8)


def test_oversized_sample_adds_usable_extra_bin(spark):
    train_df = spark.range(330).selectExpr(
        "double(id + 1) AS a", "double(id >= 320) AS label"
    )
    edges = trees.bin_edges(train_df.select("a"), 320, 42)
    assert len(edges[0]) == trees.N_BINS
    assert list(trees.fit(train_df, edges, 1, 1).predict([np.array([320, 321])])) == [
        0,
        1,
    ]


def test_trees_are_independent_of_partitioning(spark, monkeypatch):
    train_df = examples(spark, 3000)
    edges = trees.bin_edges(train_df.drop("label"), 3000, 42)

    def fit_trees(df):
        return [
            (splits, list(values))
            for splits, values in trees.fit(df, edges, 6, 2).trees
        ]

    single_task_trees = fit_trees(train_df)
    monkeypatch.setattr(trees, "BLOCK_ROWS", 1000)
    assert fit_trees(train_df.repartition(5)) == single_task_trees


def test_training_runs_at_most_one_stage_per_tree_level(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_stages(n_trees):
        job_group = f"boosting {n_trees}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            settings = ForecastSettings(boosted_trees=n_trees)
            boosting.boosted_forecast(weeks(spark, 100, "1 + id * id % 17"), settings)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(stage.numCompletedTasks > 0 for stage in stages if stage)

    assert 0 < count_stages(4) - count_stages(1) <= 3 * 3


def test_recursive_forecast_uses_each_prediction_as_next_lag(spark, monkeypatch):
    # A single tree: predicts twice the mean after a low week and half the mean after a high week.
    lag_1_index = 9
    model = trees.BoostedTrees(
        [np.array([1.5])] * 13, [([(0, lag_1_index, 0)], np.array([2.0, 0.5]))]
    )
    monkeypatch.setattr(boosting, "_train", lambda *_: model)
    result = boosting.boosted_forecast(
        weeks(spark, 8, "10"), ForecastSettings(horizon_weeks=3)
    )
    forecast_df = result.filter("kind = 'forecast'").select(
        "t", "week_start", "predicted"
    )
    assert sorted(forecast_df.collect()) == [
        (8, date(2023, 2, 27), 20),
        (9, date(2023, 3, 6), 5),
        (10, date(2023, 3, 13), 20),
    ]
