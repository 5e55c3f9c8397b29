"""Count-weighted decision diagrams over filter failure bitmasks, reordered by swapping adjacent levels.

Each level tests one filter. A node has a pass child and a fail child, both on the next level, and its weight counts
the documents whose masks lead through it. Nodes with identical children are merged. Swapping two adjacent levels
rebuilds only the lower one (Rudell, 1993).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from operator import add

Weight = tuple[int, ...]

# Node id reserved on every level for the empty set of documents.
_EMPTY_NODE = 0


class DecisionDiagram:
    """A decision diagram built from ``weights`` keyed by bitmask, where bit ``f`` is set if filter ``f`` fails.

    Level ``i`` tests filter ``order[i]``.
    """

    def __init__(self, weights: Mapping[int, Weight], n_filters: int):
        self.order = list(range(n_filters))
        leaf_ids = {(0,) * len(next(iter(weights.values()))): _EMPTY_NODE}
        node_by_mask = {
            mask: leaf_ids.setdefault(weight, len(leaf_ids))
            for mask, weight in weights.items()
        }
        self._children: list[list[tuple[int, int]]] = [[] for _ in self.order]
        self._weights: list[list[Weight]] = [*([] for _ in self.order), list(leaf_ids)]
        for level in reversed(self.order):
            children = defaultdict(lambda: [_EMPTY_NODE, _EMPTY_NODE])
            for mask, node in node_by_mask.items():
                children[mask % 2**level][mask >> level] = node
            node_ids = {(_EMPTY_NODE, _EMPTY_NODE): _EMPTY_NODE}
            node_by_mask = {
                mask: node_ids.setdefault(tuple(pair), len(node_ids))
                for mask, pair in children.items()
            }
            self._set_level(level, list(node_ids))
        self._root = node_by_mask[0]

    def swap(self, level: int) -> None:
        """Swap the filters at ``level`` and ``level + 1``. The upper nodes keep their ids and weights."""
        lower_children = self._children[level + 1]
        node_ids = {(_EMPTY_NODE, _EMPTY_NODE): _EMPTY_NODE}
        self._children[level] = [
            tuple(
                node_ids.setdefault(pair, len(node_ids))
                for pair in zip(lower_children[passed], lower_children[failed])
            )
            for passed, failed in self._children[level]
        ]
        self._set_level(level + 1, list(node_ids))
        self.order[level], self.order[level + 1] = (
            self.order[level + 1],
            self.order[level],
        )

    def all_pass_path(self) -> list[tuple[Weight, Weight]]:
        """Return the ``(passed, failed)`` weights at each level along the path where all filters pass."""
        node, steps = self._root, []
        for children, weights in zip(self._children, self._weights[1:]):
            node, failed = children[node]
            steps.append((weights[node], weights[failed]))
        return steps

    def every_order(
        self,
    ) -> Iterator[tuple[tuple[int, ...], list[tuple[Weight, Weight]]]]:
        """Yield each filter permutation once, with its ``all_pass_path``. Consecutive permutations differ by one swap."""
        yield tuple(self.order), self.all_pass_path()
        for level in generate_adjacent_swaps(len(self.order)):
            self.swap(level)
            yield tuple(self.order), self.all_pass_path()

    @property
    def widths(self) -> list[int]:
        """The number of non-empty nodes on each level."""
        return [len(children) - 1 for children in self._children]

    def _set_level(self, level: int, children: list[tuple[int, int]]) -> None:
        child_weights = self._weights[level + 1]
        self._children[level] = children
        self._weights[level] = [
            tuple(map(add, child_weights[passed], child_weights[failed]))
            for passed, failed in children
        ]


def generate_adjacent_swaps(n: int) -> Iterator[int]:
    """Yield the indices of the ``n! - 1`` adjacent swaps that visit every permutation of ``n`` items (Johnson, 1963).

    The last item sweeps back and forth. Each time it reaches an end, the other items advance by one swap.
    """
    if n < 2:
        return
    yield from reversed(range(n - 1))
    for sweep, swap_index in enumerate(generate_adjacent_swaps(n - 1)):
        is_at_front = sweep % 2 == 0
        yield swap_index + is_at_front
        yield from range(n - 1) if is_at_front else reversed(range(n - 1))
