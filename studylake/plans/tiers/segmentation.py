"""Cluster users by access counts and evaluate cluster quality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
)

from studylake.operators import kmeans
from studylake.operators.combine import create_literal_df, union_all
from studylake.operators.kmeans import (
    WEIGHT_COLUMN,
    Clustering,
    weighted_mean,
    to_weighted_points,
)
from studylake.operators.outliers import OutlierSplit, split_outliers
from studylake.plans.features.accesses import TOTAL
from studylake.plans.tiers.model import TierModel
from studylake.session import run_concurrently
from studylake.sources.reports import Reports

# Round reported metrics to this precision to hide floating-point noise from summation order.
_DECIMALS = 12


@dataclass(frozen=True)
class Segmentation:
    """Result of splitting off outliers and clustering the remaining users."""

    split: OutlierSplit
    points: DataFrame
    clustering: Clustering

    @property
    def tiers(self) -> TierModel:
        """The clusters as a tier model. Requires total accesses to be the only feature."""
        if self.clustering.features != (TOTAL,):
            raise ValueError(f"tiers are fitted to {TOTAL} alone")
        centers = tuple(center for (center,) in self.clustering.centers)
        return TierModel(centers, self.split.limits[TOTAL] or 0.0)

    def assignments(self) -> DataFrame:
        """Return non-outlier users with their cluster index as ``prediction``. Clusters are ordered
        by ascending mean of total accesses, or of the last feature if the total is not a feature.
        """
        feature_index = self.clustering.features.index(
            _primary_feature(self.clustering.features)
        )
        prediction = self.clustering.numbered_by(
            lambda cluster: cluster.mean[feature_index]
        )
        return self.split.kept.withColumn("prediction", prediction)

    def report(self, reports: Reports) -> float | None:
        """Save the cluster centers and mean silhouette score, and return the score."""
        score = F.round(weighted_mean(self.clustering.silhouette()), _DECIMALS)
        silhouette = self.points.agg(score).first()[0]
        features = self.clustering.features
        centers = self.clustering.centers
        reports.add(
            "segmentation", features=features, centers=centers, silhouette=silhouette
        )
        return silhouette

    def tier_profile(self) -> DataFrame:
        """Return each tier's center, user count and minimum, mean and maximum accesses."""
        model = self.tiers
        return self.points.groupBy(
            model.prediction().alias("prediction"),
            model.tier().alias("tier"),
            model.center().alias("center"),
        ).agg(
            F.sum(WEIGHT_COLUMN).alias("users"),
            F.min(TOTAL).alias("min_accesses"),
            weighted_mean(col(TOTAL)).alias("mean_accesses"),
            F.max(TOTAL).alias("max_accesses"),
        )


def segment(
    users: DataFrame,
    features: Sequence[str] = (TOTAL,),
    k: int = 3,
    seed: int = 1,
    factor: float = 2,
    center: str = "zero",
) -> Segmentation:
    """Exclude outliers and fit k-means on the unscaled features of the remaining users.

    The fit scans ``users`` once. ``factor`` and ``center`` are passed to :func:`split_outliers`.
    """
    points = _split_outlier_points(users, features, factor, center)
    clustering = kmeans.fit_kmeans(
        points.kept, features, k, seed, _primary_feature(features)
    )
    return Segmentation(OutlierSplit(users, points.limits), points.kept, clustering)


def _split_outlier_points(
    users: DataFrame,
    features: Sequence[str] = (TOTAL,),
    factor: float = 2,
    center: str = "zero",
) -> OutlierSplit:
    """Aggregate users into far fewer weighted points and split them at the outlier thresholds."""
    return split_outliers(
        to_weighted_points(users, features), features, factor, center, WEIGHT_COLUMN
    )


def _primary_feature(features: Sequence[str]) -> str:
    return TOTAL if TOTAL in features else features[-1]


def compare_tier_counts(
    users: DataFrame, k_values: Sequence[int], seed: int = 1
) -> DataFrame:
    """Fit each tier count in ``k_values`` and flag the best silhouette score as ``chosen``.

    Tier counts greater than the number of distinct access counts are omitted.
    """
    points = _split_outlier_points(users).kept

    def fit_and_score(k: int) -> DataFrame:
        clustering = kmeans.fit_kmeans(points, [TOTAL], k, seed, along=TOTAL)
        return points.filter(lit(len(clustering.clusters) == k)).select(
            "*",
            lit(k).alias("k"),
            clustering.nearest().alias("tier"),
            clustering.squared_distance_to_mean().alias("error"),
            clustering.silhouette().alias("score"),
        )

    scored = union_all(run_concurrently(users.sparkSession, fit_and_score, k_values))
    tier_metrics = scored.groupBy("k", "tier").agg(
        F.min(TOTAL).alias("start"),
        weighted_mean(col("error")).alias("error"),
        weighted_mean(col("score")).alias("score"),
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
    )
    model_metrics = tier_metrics.groupBy("k").agg(
        sort_array(collect_list("start")).alias("tier_starts"),
        (weighted_mean(col("error")) * F.sum(WEIGHT_COLUMN)).alias("squared_error"),
        F.round(weighted_mean(col("score")), _DECIMALS).alias("silhouette"),
    )
    rank_window = Window.orderBy(desc("silhouette"), "k")
    return model_metrics.withColumn("chosen", row_number().over(rank_window) == 1)


def refit_tiers(
    users: DataFrame, model_path: str, max_iterations: int = 20
) -> DataFrame:
    """Refit the model at ``model_path`` from its current centers and overwrite it with the result.

    Warm-starting from the previous fit keeps each tier's meaning stable. Returns each tier's new
    center, its user count, and the iteration count as ``rounds``.
    """
    spark = users.sparkSession
    model = TierModel.load(spark, model_path)
    points = _split_outlier_points(users)
    fitted = kmeans.refit_kmeans(points.kept, [TOTAL], model.vectors, max_iterations)
    centers = tuple(center for (center,) in fitted.moved_centers)
    TierModel(centers, points.limits[TOTAL] or model.cutoff).save(spark, model_path)

    cluster_sizes = {index: cluster.size for index, cluster in fitted.clusters.items()}
    rows = [
        (name, center, cluster_sizes.get(index, 0), fitted.passes)
        for index, (name, center) in enumerate(zip(model.names, centers))
    ]
    return create_literal_df(
        spark, rows, "tier string, center double, users bigint, rounds int"
    )


def tier_silhouettes(users: DataFrame, model: TierModel) -> DataFrame:
    """Return the user count and mean silhouette score per tier, plus an ``All`` row across tiers."""
    points = to_weighted_points(model.tiered(users), [TOTAL])
    clusters = kmeans.summarize_clusters(points, [TOTAL], model.prediction())
    score = kmeans.silhouette([TOTAL], model.prediction(), clusters)
    tier_labels = explode(array(model.tier(), lit("All")))
    return (
        points.select(tier_labels.alias("tier"), score.alias("score"), WEIGHT_COLUMN)
        .groupBy("tier")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("users"),
            weighted_mean(col("score")).alias("silhouette"),
        )
    )
