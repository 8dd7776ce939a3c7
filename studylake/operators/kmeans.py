"""K-means clustering and silhouette scores as DataFrame aggregations over weighted points.

MLlib's estimator cannot warm-start from stored centers, and its result depends on the input
partitioning. Usage tiers must be stable across nightly runs, so each Lloyd iteration is implemented
as one aggregation with order-independent sums. Rows with identical features are first merged into
one weighted point. Only centers and per-cluster sums are collected to the driver.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from studylake.functions.columns import column, quoted
from studylake.workspace import checkpoint

log = logging.getLogger(__name__)

WEIGHT_COLUMN = "point_weight"

Vector = tuple[float, ...]

# Number of iterations that all restarts run before only the best one continues.
_TRIAL_PASSES = 2
# A fit has converged when a center update would reduce the squared error by at most this fraction.
_TOLERANCE = 1e-5
# A later center must be closer by this fraction, so rounding (e.g. of 10/3) does not decide ties.
_TIE_MARGIN = 1e-12
# Decimal sums are order-independent; double sums are not.
_EXACT_DECIMAL_TYPE = "decimal(38, 15)"
# The squared distance between the arrays ``point`` and ``center``.
_SQUARED_DISTANCE_SQL = "aggregate(zip_with(point, center, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)"


@dataclass(frozen=True)
class Cluster:
    """Summary statistics for one cluster. ``spread`` is the mean squared distance of its points
    from ``mean``."""

    size: int
    mean: Vector
    spread: float


@dataclass(frozen=True)
class Clustering:
    """The result of assigning every point to the nearest of ``centers``.

    Attributes:
        clusters: The non-empty clusters, keyed by center index.
        passes: The number of iterations run to reach this result.
    """

    features: tuple[str, ...]
    centers: tuple[Vector, ...]
    clusters: Mapping[int, Cluster]
    passes: int

    @property
    def moved_centers(self) -> tuple[Vector, ...]:
        """The centers updated to their cluster means. Centers of empty clusters are unchanged."""
        return tuple(
            self.clusters[index].mean if index in self.clusters else center
            for index, center in enumerate(self.centers)
        )

    @property
    def squared_error(self) -> float:
        """The sum of squared distances from the points to their cluster's mean."""
        return sum(cluster.size * cluster.spread for cluster in self.clusters.values())

    @property
    def separation(self) -> float:
        """A dataset-dependent constant minus the squared error. Unlike ``squared_error``, it is
        exactly reproducible across runs."""
        return sum(
            cluster.size * math.hypot(*cluster.mean) ** 2
            for cluster in self.clusters.values()
        )

    def nearest(self) -> Column:
        return nearest_center(self.features, self.centers)

    def numbered_by(self, key: Callable[[Cluster], float]) -> Column:
        """Return each row's cluster label, numbering clusters from 0 in ascending ``key`` order."""
        sorted_indices = sorted(
            self.clusters, key=lambda index: key(self.clusters[index])
        )
        return (
            array_position(lit(sorted_indices).cast("array<int>"), self.nearest()) - 1
        ).cast("int")

    def squared_distance_to_mean(self) -> Column:
        """Return the squared distance from each row to the mean of its cluster."""
        distances = (
            _squared_distance_sql(self.features, mean) for mean in self.moved_centers
        )
        return get(_double_array(distances), self.nearest())

    def silhouette(self) -> Column:
        return silhouette(self.features, self.nearest(), self.clusters)


def to_weighted_points(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per distinct feature vector, with its row count in ``WEIGHT_COLUMN``."""
    points_df = checkpoint(
        rows.groupBy(*map(column, features)).agg(count(lit(1)).alias(WEIGHT_COLUMN))
    )
    # This coalesce moves no data, but lets Spark skip shuffles when there is a single partition.
    return points_df.coalesce(max(points_df.rdd.getNumPartitions(), 1))


def weighted_mean(value: Column) -> Column:
    """Aggregate the weighted mean of ``value`` over points, or null if there are no values."""
    return try_divide(
        F.sum((value * col(WEIGHT_COLUMN)).cast(_EXACT_DECIMAL_TYPE)).cast("double"),
        F.sum(WEIGHT_COLUMN),
    )


def nearest_center(features: Sequence[str], centers: Sequence[Vector]) -> Column:
    """Return the index of the center nearest to each row. Ties go to the lowest index."""
    adjusted_distances = (
        f"{_squared_distance_sql(features, center)} * {1 + index * _TIE_MARGIN!r}D"
        for index, center in enumerate(centers)
    )
    distances = _double_array(adjusted_distances)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def summarize_clusters(
    points_df: DataFrame, features: Sequence[str], cluster: Column
) -> dict[int, Cluster]:
    """Aggregate weighted points by ``cluster``, a low-cardinality expression of small integers."""
    assigned_df = _with_moments(points_df, features).withColumns(
        {"fit": lit(0), "cluster": cluster}
    )
    return _aggregate_clusters(assigned_df, len(features))[0]


def refit_kmeans(
    points_df: DataFrame,
    features: Sequence[str],
    centers: Sequence[Vector],
    max_passes: int = 20,
) -> Clustering:
    """Run Lloyd's algorithm from ``centers`` until they stop changing, up to ``max_passes``."""
    if max_passes < 1:
        raise ValueError(f"a fit needs at least one pass, not {max_passes}")
    moments_df = _with_moments(points_df, features)
    centers = tuple(tuple(map(float, center)) for center in centers)
    for iteration in range(1, max_passes + 1):
        [clustering] = _run_lloyd_iteration(moments_df, features, [centers], iteration)
        if (centers := clustering.moved_centers) == clustering.centers:
            break
    return clustering


def fit_kmeans(
    points_df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int,
    along: str | None = None,
    restarts: int = 16,
    max_passes: int = 100,
) -> Clustering:
    """Fit ``k`` non-empty clusters to weighted points, or one per point if there are fewer.

    Each restart is initialized with k-means++ (Arthur and Vassilvitskii, 2007) over all points, and
    all restarts share each pass over the data. The result is deterministic for given points and
    seed. Logs a warning if the fit stops before converging, either at ``max_passes`` or because a
    cluster would become empty.

    Args:
        along: The feature to sort centers by, ascending. Defaults to the first feature. Ties are
            broken by the other features.
    """
    if min(k, restarts, max_passes) < 1:
        raise ValueError("a fit needs at least one cluster, one start and one pass")
    moments_df = _with_moments(points_df, features)
    sort_axis = list(features).index(along or features[0])
    if not (initial_centers := _draw_centers(moments_df, k, seed, restarts)):
        return Clustering(tuple(features), (), {}, 0)

    def run_iteration(
        center_sets: Iterable[Sequence[Vector]], iteration: int
    ) -> list[Clustering]:
        sorted_sets = [
            tuple(sorted(centers, key=lambda c: (c[sort_axis], c)))
            for centers in center_sets
        ]
        return _run_lloyd_iteration(moments_df, features, sorted_sets, iteration)

    fits = run_iteration(initial_centers, 1)
    while not _has_converged(best := max(fits, key=lambda fit: fit.separation)):
        active_fits = fits if best.passes < _TRIAL_PASSES else [best]
        if best.passes < max_passes:
            updated_fits = run_iteration(
                (fit.moved_centers for fit in active_fits), best.passes + 1
            )
            if fits := [
                fit for fit in updated_fits if len(fit.clusters) == len(fit.centers)
            ]:
                continue
        log.warning("k-means with k=%d has not settled after %d passes", k, best.passes)
        break
    return best


def silhouette(
    features: Sequence[str], assigned_cluster: Column, clusters: Mapping[int, Cluster]
) -> Column:
    """Return each row's silhouette score in ``assigned_cluster``, using squared Euclidean distance.

    A row's mean squared distance to a cluster equals its squared distance to the cluster mean plus
    the cluster's spread, so no pairwise distances are needed. Rows in singleton clusters score 0.
    The score is null if there are fewer than two clusters.
    """
    score = lit(None).cast("double")
    if len(clusters) < 2:
        return score
    mean_distances = {
        index: expr(_squared_distance_sql(features, cluster.mean)) + cluster.spread
        for index, cluster in clusters.items()
    }
    for index, cluster in clusters.items():
        member_score = lit(0.0)
        if cluster.size > 1:
            intra_dist = mean_distances[index] * (cluster.size / (cluster.size - 1))
            inter_dist = array_min(
                array(*(mean_distances[i] for i in clusters if i != index))
            )
            member_score = try_divide(
                inter_dist - intra_dist, greatest(intra_dist, inter_dist)
            )
        score = when(assigned_cluster == index, member_score).otherwise(score)
    return score


def _draw_centers(
    moments_df: DataFrame, k: int, seed: int, restarts: int
) -> list[list[Vector]]:
    """Sample up to ``k`` initial centers per restart, each with probability proportional to its
    weight times its squared distance to the nearest center already chosen. Every point gets a
    hash-derived exponential variate with that rate, and the point with the smallest is selected.
    """
    center_sets: list[list[Vector]] = [[] for _ in range(restarts)]
    min_distance_sql = (
        f"coalesce(array_min(transform(centers, center -> {_SQUARED_DISTANCE_SQL})), 1)"
    )
    for center_index in range(k):
        uniform_sql = (
            f"((xxhash64({seed}L, fit, {center_index}, point) >>> 12) + 0.5D) / {2**52}"
        )
        rates_df = _replicate_per_fit(moments_df, center_sets).selectExpr(
            "*", f"{WEIGHT_COLUMN} * {min_distance_sql} AS rate"
        )
        sampled_point = expr(
            f"min_by(point, try_divide(-ln({uniform_sql}), rate)) AS winner"
        )
        samples = (
            rates_df.groupBy("fit")
            .agg(sampled_point)
            .filter("winner IS NOT NULL")
            .collect()
        )
        if not samples:
            break
        for fit_id, center in samples:
            center_sets[fit_id].append(tuple(center))
    return [centers for centers in center_sets if centers]


def _run_lloyd_iteration(
    moments_df: DataFrame,
    features: Sequence[str],
    center_sets: Sequence[tuple[Vector, ...]],
    iteration: int,
) -> list[Clustering]:
    """Assign every point to its nearest center in each center set, using a single aggregation."""
    candidate_sql = f"({_SQUARED_DISTANCE_SQL} * (1 + place * {_TIE_MARGIN}D) AS distance, place AS place)"
    nearest_sql = f"array_min(transform(centers, (center, place) -> {candidate_sql})).place AS cluster"
    clusters_by_fit = _aggregate_clusters(
        _replicate_per_fit(moments_df, center_sets).selectExpr("*", nearest_sql),
        len(features),
    )
    return [
        Clustering(tuple(features), centers, clusters_by_fit[fit_id], iteration)
        for fit_id, centers in enumerate(center_sets)
    ]


def _replicate_per_fit(
    points_df: DataFrame, center_sets: Sequence[Sequence[Vector]]
) -> DataFrame:
    """Replicate each point once per ``fit``, with that fit's ``centers``. Passing centers as data
    rather than generated code lets every iteration reuse the plan compiled for the first.
    """
    center_sets_sql = (
        f"from_json('{json.dumps(center_sets)}', 'array<array<array<double>>>')"
    )
    return points_df.selectExpr("*", f"posexplode({center_sets_sql}) AS (fit, centers)")


def _with_moments(points_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``point`` feature array and its weighted first- and second-moment terms."""
    moment_exprs = (
        f"CAST({quoted(name)} * {WEIGHT_COLUMN} AS {_EXACT_DECIMAL_TYPE}) AS moment_{axis}"
        for axis, name in enumerate(features)
    )
    squared_norm_sql = _squared_distance_sql(features, (0.0,) * len(features))
    point_sql = (
        f"CAST(array({', '.join(map(quoted, features))}) AS array<double>) AS point"
    )
    return points_df.selectExpr(
        "*",
        point_sql,
        *moment_exprs,
        f"{WEIGHT_COLUMN} * {squared_norm_sql} AS second_moment",
    )


def _aggregate_clusters(
    assigned_df: DataFrame, num_features: int
) -> dict[int, dict[int, Cluster]]:
    """Aggregate point moments into cluster statistics, keyed by ``fit`` and then ``cluster``."""
    moment_sums_sql = ", ".join(
        f"double(sum(moment_{axis}))" for axis in range(num_features)
    )
    sums = expr(
        f"struct(sum({WEIGHT_COLUMN}), sum(second_moment), array({moment_sums_sql}))"
    )
    clusters_by_fit = defaultdict(dict)
    rows = assigned_df.groupBy("fit", "cluster").agg(sums).collect()
    for fit_id, cluster_id, (size, sum_squares, moments) in sorted(rows):
        mean = tuple(moment / size for moment in moments)
        spread = sum_squares / size - sum(value * value for value in mean)
        clusters_by_fit[fit_id][cluster_id] = Cluster(size, mean, max(spread, 0.0))
    return clusters_by_fit


def _has_converged(clustering: Clustering) -> bool:
    error_reduction = sum(
        cluster.size * math.dist(cluster.mean, clustering.centers[index]) ** 2
        for index, cluster in clustering.clusters.items()
    )
    return error_reduction <= _TOLERANCE * clustering.squared_error + _TIE_MARGIN**2


def _squared_distance_sql(features: Sequence[str], center: Vector) -> str:
    """Build SQL for the squared distance to a center. Pairwise summation keeps the tree shallow."""
    midpoint = len(features) // 2
    if not midpoint:
        return f"pow({quoted(features[0])} - {center[0]!r}D, 2)"
    halves = (slice(midpoint), slice(midpoint, None))
    return f"({' + '.join(_squared_distance_sql(features[half], center[half]) for half in halves)})"


def _double_array(sql_exprs: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(sql_exprs)}) AS array<double>)")
