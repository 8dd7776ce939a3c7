"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from a single state
with a self-loop for every byte, then applies each merge ``u v -> w`` in order:

* wherever ``u`` followed by ``v`` can be read, add an arc ``w`` to the same target state;
* redirect arcs ``u`` to a new copy of their target state that has no arc ``v``.

All arcs with the same label share a target state, so the transition table only stores each token's
target and each state's disallowed tokens. Every word corresponds to exactly one path. Encoding
finds that path, and decoding concatenates its arc labels.
"""

from array import array
from bisect import bisect_right, insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

_START_STATE = 0


@dataclass(frozen=True, slots=True)
class _Arc:
    """A token's transition table entry. ``shorter`` is the arc whose label is the longest proper
    prefix of this arc's label."""

    token: int
    length: int
    column: int
    next_row: array
    shorter: Self | None


@dataclass(frozen=True)
class TokenAutomaton:
    """A DFA in which the arc for token ``t`` has label ``labels[t]`` and target ``targets[t]``.

    The transition table is run-length encoded: state ``s`` has an arc for ``t`` if an even number
    of entries in ``rows[s]`` are less than or equal to ``columns[t]``.
    """

    labels: Sequence[bytes]
    targets: dict[int, int]
    columns: dict[int, int]
    rows: dict[int, array]

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], merges: Iterable[tuple[int, int, int]]
    ) -> Self:
        """Build the automaton from ``(left, right, merged)`` token ID triples in rank order.

        Raise ``ValueError`` unless each merge creates a new token from existing tokens, as BPE
        training does.
        """
        builder = _AutomatonBuilder(
            token for token, label in enumerate(labels) if len(label) == 1
        )
        known_tokens = set(builder.target)
        for left, right, merged in merges:
            if (
                merged in known_tokens
                or left not in known_tokens
                or right not in known_tokens
            ):
                raise ValueError(
                    f"the merge that makes {labels[merged]!r} is out of order"
                )
            known_tokens.add(merged)
            builder.add(left, right, merged)
        return cls(labels, builder.target, *builder.table())

    def encode(self, word: bytes) -> list[int]:
        """Encode ``word`` as token IDs using longest-match-first search with backtracking. At most
        one path reaches any byte offset, so the running time is linear in the word length.
        """
        trie, max_label_length = self._label_trie
        path: list[_Arc] = []
        offset, row = 0, self.rows[_START_STATE]
        while offset < len(word):
            node = trie
            for byte in word[offset : offset + max_label_length]:
                if byte not in node:
                    break
                node = node[byte]
            arc = node[None]
            while arc is None or bisect_right(row, arc.column) & 1:
                if arc is None:
                    arc = path.pop()
                    offset -= arc.length
                    row = path[-1].next_row if path else self.rows[_START_STATE]
                arc = arc.shorter
            path.append(arc)
            offset += arc.length
            row = arc.next_row
        return [arc.token for arc in path]

    @cached_property
    def _label_trie(self) -> tuple[dict, int]:
        """The label trie, as nested dicts keyed by byte, and the maximum label length. Each node's
        ``None`` key holds the arc for the longest label matched up to that node."""
        trie: dict = {None: None}
        for token in sorted(self.targets, key=lambda token: len(self.labels[token])):
            node, label = trie, self.labels[token]
            for byte in label:
                node = node.setdefault(byte, {None: node[None]})
            next_row = self.rows[self.targets[token]]
            node[None] = _Arc(
                token, len(label), self.columns[token], next_row, node[None]
            )
        return trie, max(map(len, self.labels))


class _AutomatonBuilder:
    """Build the automaton incrementally without copying arcs.

    Each applied merge creates a state ``s``, a copy of ``copied[s]`` with one more token excluded.
    The exclusion is inherited by later copies of that state and by later merges that start with
    that token. The states that introduce a token's exclusions form a linked list that starts at
    ``last_bar[token]`` and continues through ``earlier_bar``.
    """

    def __init__(self, byte_tokens: Iterable[int]) -> None:
        self.target = dict.fromkeys(byte_tokens, _START_STATE)
        self.last_bar = dict.fromkeys(self.target, 0)
        self.copied = [_START_STATE]
        self.earlier_bar = [0]

    def add(self, left: int, right: int, merged: int) -> None:
        if not self._can_follow(left, right):
            return
        new_state = len(self.copied)
        self.copied.append(self.target[left])
        self.earlier_bar.append(self.last_bar[right])
        # Order matters: when left == right, the merged token must inherit the new exclusion.
        self.last_bar[right] = new_state
        self.last_bar[merged] = self.last_bar[left]
        self.target[merged] = self.target[right]
        self.target[left] = new_state

    def _can_follow(self, left: int, right: int) -> bool:
        if left not in self.target or right not in self.target:
            return False
        state = self.target[left]
        exclusion = self.last_bar[right]
        while state and exclusion:
            if state == exclusion:
                return False
            if state > exclusion:
                state = self.copied[state]
            else:
                exclusion = self.earlier_bar[exclusion]
        return True

    def table(self) -> tuple[dict[int, int], dict[int, array]]:
        """Build the transition table, giving each exclusion a contiguous range of columns."""
        new_states = range(1, len(self.copied))
        widths = [1] * len(self.copied)
        for new_state in reversed(new_states):
            widths[self.earlier_bar[new_state]] += widths[new_state]

        starts = [0]
        next_free = [1]
        rows = [array("H" if widths[0] < 1 << 16 else "I")]
        for new_state in new_states:
            starts.append(next_free[self.earlier_bar[new_state]])
            next_free[self.earlier_bar[new_state]] += widths[new_state]
            next_free.append(starts[new_state] + 1)
            rows.append(rows[self.copied[new_state]][:])
            insort(rows[new_state], starts[new_state])
            insort(rows[new_state], starts[new_state] + widths[new_state])
        columns = {
            token: starts[exclusion] for token, exclusion in self.last_bar.items()
        }
        return columns, {
            state: rows[state] for state in {_START_STATE, *self.target.values()}
        }
