"""Tests for the k-means operator against brute-force and MLlib baselines."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from studylake.operators import kmeans
from studylake.operators.kmeans import (
    fit_kmeans,
    nearest_center,
    refit_kmeans,
    weighted_mean,
    to_weighted_points,
)
from tests import brute_force

FEATURES = ["x", "y.z"]


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a DataFrame of thousands of distinct points, some with negative coordinates."""
    points = np.random.default_rng(1).lognormal(size=(6000, 2)).round(2) - 1
    return spark.createDataFrame(points.tolist(), "x double, `y.z` double")


def fit_model(spark, values: np.ndarray, k: int, **kwargs):
    assert len(np.unique(values, axis=0)) > 10_000
    features = [f"x{axis}" for axis in range(values.shape[1])]
    points_df = to_weighted_points(
        spark.createDataFrame(values.tolist(), features), features
    )
    return fit_kmeans(points_df, features, k, seed=1, **kwargs)


@pytest.mark.parametrize(("k", "bound"), [(2, 1.5), (3, 1.25), (6, 1.5)])
def test_single_feature_fit_is_near_optimal(spark, k, bound):
    values = np.random.default_rng(k).pareto(2.5, size=(12_000, 1)).round(5)
    model = fit_model(spark, values, k)
    assert model.squared_error <= bound * brute_force.min_range_partition_sse(values, k)
    assert list(model.centers) == sorted(model.centers) and len(model.clusters) == k


def test_three_feature_fit_is_near_optimal_range_partition_of_total(spark):
    components = np.random.default_rng(1).exponential(300, size=(12_000, 3)).round()
    values = np.column_stack([components[:, :2], components.sum(axis=1)])
    model = fit_model(spark, values, 3, along="x2")
    assert model.squared_error <= 1.25 * brute_force.min_range_partition_sse(values, 3)


def test_fit_on_proportions_converges_and_collects_only_aggregates(spark, monkeypatch):
    df_class, collect_sizes = type(spark.range(1)), []
    original_collect = df_class.collect

    def counting_collect(df):
        collect_sizes.append(len(rows := original_collect(df)))
        return rows

    monkeypatch.setattr(df_class, "collect", counting_collect)
    proportions = np.random.default_rng(1).dirichlet(
        [3, 2, 1, 1, 0.5, 0.2], size=12_000
    )
    model = fit_model(spark, proportions, 4, restarts=8)
    labels, updated_labels = (
        np.linalg.norm(proportions[:, None] - np.array(centers), axis=2).argmin(axis=1)
        for centers in (model.centers, model.moved_centers)
    )
    assert (labels == updated_labels).mean() >= 0.98
    assert max(collect_sizes) == 4 * 8


def test_fit_logs_non_convergence_at_max_passes(cloud, caplog):
    fit_kmeans(to_weighted_points(cloud, FEATURES), FEATURES, 4, seed=1, max_passes=1)
    assert "has not settled after 1 passes" in caplog.text


def test_fit_stops_before_cluster_becomes_empty(spark, monkeypatch, caplog):
    values = [(0.0,), *[(4.9,)] * 50, (9.0,), (19.0,), *[(20.1,)] * 50, (30.0,)]
    monkeypatch.setattr(
        kmeans, "_draw_centers", lambda *_: [[(0.0,), (10.0,), (30.0,)]]
    )
    model = fit_kmeans(
        to_weighted_points(spark.createDataFrame(values, "x double"), ["x"]),
        ["x"],
        3,
        1,
    )
    assert len(model.clusters) == 3 and "has not settled" in caplog.text


def test_fit_cost_and_silhouette_match_mllib(cloud):
    points_df = to_weighted_points(cloud, FEATURES)
    model = fit_kmeans(points_df, FEATURES, k=4, seed=1)
    predictions_df = cloud.withColumn("prediction", model.nearest()).toDF(
        "x", "y", "prediction"
    )
    vectors_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        predictions_df
    )

    mllib_model = KMeans(k=4, seed=1, predictionCol="theirs").fit(vectors_df)
    assert model.squared_error <= 1.05 * mllib_model.summary.trainingCost
    silhouette = points_df.agg(weighted_mean(model.silhouette())).first()[0]
    assert silhouette == pytest.approx(ClusteringEvaluator().evaluate(vectors_df))


def test_centers_are_independent_of_partitioning(cloud):
    points_df = to_weighted_points(cloud, FEATURES)
    repartitioned_dfs = (points_df.repartition(1), points_df.repartition(7))
    single_partition_model, multi_partition_model = (
        fit_kmeans(df, FEATURES, 3, seed=1, max_passes=4) for df in repartitioned_dfs
    )
    assert single_partition_model.centers == multi_partition_model.centers


def test_refit_assigns_ties_to_lower_center_and_keeps_empty_cluster_center(spark):
    points_df = to_weighted_points(
        spark.createDataFrame([(2,), (10,), (11,)], "n int"), ["n"]
    )
    model = refit_kmeans(points_df, ["n"], [(4,), (16,), (38,)], max_passes=1)
    assert model.moved_centers == ((6.0,), (11.0,), (38.0,))


def test_nearest_center_assigns_ties_to_lower_center_despite_rounding_error(spark):
    center_pairs = [[(low / 7,), ((140 - low) / 7,)] for low in range(1, 70)]
    assignments_df = spark.range(10, 11).select(
        *(nearest_center(["id"], centers) for centers in center_pairs)
    )
    assert set(assignments_df.first()) == {0}
