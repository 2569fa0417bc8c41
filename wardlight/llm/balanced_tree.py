"""An ordered set backed by an AVL tree, with O(log n) insertion and ceiling-key removal."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """An AVL tree of mutually comparable keys, such as tuples of numbers."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The number of nodes on the longest root-to-leaf path."""
        return _height(self._root)

    def add(self, key: Any) -> None:
        """Insert a key."""
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is none."""
        self._root, key = _pop_at_least(self._root, lower_bound)
        return key


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_at_least(
    node: _Node | None, lower_bound: Any
) -> tuple[_Node | None, Any | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, key = _pop_at_least(node.right, lower_bound)
        return _rebalance(node.left, node.key, right), key
    left, key = _pop_at_least(node.left, lower_bound)
    if key is not None:
        return _rebalance(left, node.key, node.right), key
    right, successor = _pop_at_least(node.right, lower_bound)
    return left if successor is None else _rebalance(left, successor, right), node.key


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Build a node, rotating if the subtree heights differ by two (the maximum allowed)."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
