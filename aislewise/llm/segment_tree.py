"""A sum segment tree, stored as a flat list so that it fits in an array column."""

from operator import add


class SegmentTree:
    """Node ``n`` holds the sum of nodes ``2n`` and ``2n + 1``. Leaves occupy the second half."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: list[int]) -> "SegmentTree":
        """Build a tree from a non-empty list of leaves, zero-padded to a power of two."""
        num_leaves = 1 << (len(leaves) - 1).bit_length()
        nodes = level = leaves + [0] * (num_leaves - len(leaves))
        while len(level) > 1:
            level = list(map(add, level[::2], level[1::2]))
            nodes = level + nodes
        return cls([0, *nodes])

    @property
    def total(self) -> int:
        """The sum of all leaves."""
        return self.nodes[1]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the nonzero leaf at or nearest to ``position``."""
        position = max(0, min(position, self.total - 1))
        num_leaves = len(self.nodes) // 2
        node = 1
        start = 0
        while node < num_leaves:
            node *= 2
            if position >= start + self.nodes[node] and self.nodes[node + 1]:
                start += self.nodes[node]
                node += 1
        return node - num_leaves, start, start + self.nodes[node]

    def replace(self, leaf_range: range, values: list[int]) -> None:
        """Replace the leaves in ``leaf_range`` with ``values`` and update their ancestors' sums.

        Unused leaves in the range are set to zero. If the range is too small, the tree is rebuilt.
        """
        num_leaves = len(self.nodes) // 2
        low = num_leaves + leaf_range[0]
        high = num_leaves + leaf_range[-1]
        if len(values) > len(leaf_range):
            trailing_leaves = filter(None, self.nodes[high + 1 :])
            self.nodes = self.over(
                [*self.nodes[num_leaves:low], *values, *trailing_leaves]
            ).nodes
            return

        self.nodes[low : high + 1] = values + [0] * (len(leaf_range) - len(values))
        while low > 1:
            low, high = low // 2, high // 2
            for node in range(low, high + 1):
                self.nodes[node] = self.nodes[2 * node] + self.nodes[2 * node + 1]
