"""Reference implementation of connected components."""

from collections.abc import Hashable, Iterable


def reachable_nodes(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted([components[left], components[right]], key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)
