"""Brute-force reference implementation of connected components."""

from collections.abc import Iterable


def label_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    component_by_node: dict[object, set] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
