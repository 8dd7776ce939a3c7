"""Choose how many documents of each length to select so that their total length meets a budget."""

from collections.abc import Iterator

import numpy as np

# Budget reserved for the dynamic programming step. The DP table size is on the order of this value.
RESERVED_BUDGET = 1 << 16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to select from the available ``counts``.

    All but ``RESERVED_BUDGET`` is filled by proportional sampling, which preserves the length
    distribution. The remainder is solved as a bounded subset sum problem, using the closest sum if
    there is no exact solution.
    """
    sampled = _sample_proportionally(
        lengths, counts, max(budget - RESERVED_BUDGET, 0), rng
    )
    return sampled + solve_closest_subset_sum(
        lengths, counts - sampled, budget - int(sampled @ lengths), rng
    )


def _sample_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the same fraction of each length without exceeding the budget. Rounding error is
    carried over from longer documents to shorter ones."""
    selected = np.zeros_like(counts)
    fraction = budget / max(int(counts @ lengths), 1)
    carry = 0.0
    for index, dither in zip(np.argsort(-lengths), rng.random(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        carry += fraction * count * length
        selected[index] = num_docs = max(
            min(int(carry / length + dither), count, budget // length), 0
        )
        carry -= num_docs * length
        budget -= num_docs * length
    return selected


def solve_closest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-length counts, bounded by ``counts``, whose total length is closest to
    ``budget``. Ties are broken in favor of the smaller total."""
    items = list(_binary_split_counts(lengths, counts, 2 * budget))
    weights = [int(lengths[index]) * num_docs for index, num_docs in items]
    reachable = np.zeros(min(2 * budget, sum(weights)) + 1, bool)
    reachable[0] = True
    last_item = np.zeros(len(reachable), np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[budget : budget + 1].any():
            break
        weight = weights[item_index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, num_docs = items[last_item[total]]
        selected[index] += num_docs
        total -= weights[last_item[total]]
    return selected


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, max_total: int
) -> Iterator[tuple[int, int]]:
    """Split each length's count into knapsack items of 1, 2, 4, ... documents. The items can be
    combined into any available count whose total length is at most ``max_total``."""
    for index, remaining in enumerate(
        np.minimum(counts, max_total // lengths).tolist()
    ):
        num_docs = 1
        while remaining:
            yield index, min(num_docs, remaining)
            remaining -= min(num_docs, remaining)
            num_docs *= 2
