"""Cluster users by category mix: the share of their accesses in each page category."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt

from studylake.functions.columns import column
from studylake.operators.combine import create_literal_df
from studylake.operators.kmeans import (
    Cluster,
    Clustering,
    fit_kmeans,
    to_weighted_points,
)
from studylake.operators.pivot import Category, get_category_columns
from studylake.plans.features.accesses import TOTAL, USER
from studylake.sources.reports import Reports


@dataclass(frozen=True)
class CategoryMixSegments:
    """Category mix clusters, with ``segment`` numbered from 0 in descending order of size."""

    mixes: DataFrame
    categories: list[Category]
    clustering: Clustering

    @property
    def segments(self) -> list[Cluster]:
        return sorted(self.clustering.clusters.values(), key=_descending_size_key)

    def assignments(self) -> DataFrame:
        """Return each user's segment and the ``distance`` from their mix to the segment mean."""
        return self.mixes.select(
            USER,
            TOTAL,
            self.clustering.numbered_by(_descending_size_key).alias("segment"),
            sqrt(self.clustering.squared_distance_to_mean()).alias("distance"),
        )

    def mean_mixes(self) -> DataFrame:
        """Return each segment's user count and mean share per category."""
        rows = (
            (segment_id, category, segment.size, share)
            for segment_id, segment in enumerate(self.segments)
            for category, share in zip(self.categories, segment.mean)
        )
        schema = "segment int, page_category string, users bigint, mean_share double"
        return create_literal_df(self.mixes.sparkSession, rows, schema)

    def report(self, reports: Reports) -> None:
        """Save each segment's user count and mean mix, with shares in ``categories`` order."""
        segments = [
            {"users": segment.size, "mean_mix": segment.mean}
            for segment in self.segments
        ]
        reports.add("mix_segments", categories=self.categories, segments=segments)


def segment_by_mix(
    feature_table: DataFrame, k: int = 4, seed: int = 1
) -> CategoryMixSegments:
    """Fit k-means on the category mixes of all users in a stored feature table."""
    columns = get_category_columns(feature_table)
    shares = {
        f"share_{index}": column(name) / col(TOTAL)
        for index, name in enumerate(columns.values())
    }
    mixes = feature_table.select(
        USER, TOTAL, *(share.alias(name) for name, share in shares.items())
    )
    # Only an empty table has no categories, so the choice of fallback feature does not matter.
    features = list(shares) or [TOTAL]
    clustering = fit_kmeans(to_weighted_points(mixes, features), features, k, seed)
    return CategoryMixSegments(mixes, list(columns), clustering)


def _descending_size_key(cluster: Cluster) -> int:
    return -cluster.size
