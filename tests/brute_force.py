"""Brute-force reference implementations of the clustering metrics."""

from collections.abc import Sequence

import numpy as np


def squared_error(points: Sequence, labels: Sequence) -> float:
    points, labels = np.array(points, dtype=float), np.array(labels)
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def min_range_partition_sse(points: Sequence, k: int) -> float:
    """Return the minimum SSE over all partitions into ``k`` ranges of the last coordinate."""
    points = np.array(points, dtype=float).reshape(len(points), -1)
    points = points[np.argsort(points[:, -1])]
    splits = np.append(np.unique(points[:, -1], return_index=True)[1], len(points))
    sums = np.vstack([0 * points[:1], points.cumsum(axis=0)])[splits]
    sq_sums = np.append(0, (points**2).sum(axis=1).cumsum())[splits]

    min_sse = np.full((k + 1, len(splits)), np.inf)
    min_sse[0, 0] = 0
    for end in range(1, len(splits)):
        explained = ((sums[end] - sums[:end]) ** 2).sum(axis=1) / (
            splits[end] - splits[:end]
        )
        min_sse[1:, end] = (
            min_sse[:-1, :end] + sq_sums[end] - sq_sums[:end] - explained
        ).min(axis=1)
    return min_sse[k, -1]


def silhouette(points: Sequence, labels: Sequence) -> float:
    """Compute the mean silhouette score from all pairwise squared Euclidean distances."""
    points, labels = np.array(points, dtype=float).reshape(len(points), -1), np.array(
        labels
    )
    scores = []
    for point, label in zip(points, labels):
        distances = ((points - point) ** 2).sum(axis=1)
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if num_peers else 0
        )
    return float(np.mean(scores))
