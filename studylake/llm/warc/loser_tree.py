"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield all items in sorted order, buffering one item per run. Ties go to the earlier run.

    Run ``i`` is leaf ``k + i`` of a binary tree whose internal nodes store the loser of each
    comparison. When the winning run advances, only its path to the root is compared again.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
