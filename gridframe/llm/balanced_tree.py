"""An ordered set with O(log n) operations, implemented as an AVL tree."""


class BalancedTree:
    """An ordered set of comparable keys that supports popping the smallest key at or above a lower bound."""

    def __init__(self):
        self._root = None

    def insert(self, key) -> None:
        """Insert a key, which must not already be in the tree."""
        self._root = _insert(self._root, key)

    def take_ceiling(self, lower_bound):
        """Remove and return the smallest key greater than or equal to ``lower_bound``, or None if there is none."""
        self._root, key = _pop_ceiling(self._root, lower_bound)
        return key

    @property
    def height(self) -> int:
        """The number of nodes on the longest path from the root."""
        return _height(self._root)


# A node is the tuple (left, key, right, height), and None is the empty tree.
def _height(node) -> int:
    return node[3] if node else 0


def _make_node(left, key, right):
    return left, key, right, 1 + max(_height(left), _height(right))


def _rebalance(left, key, right):
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner[0]),
            inner[1],
            _make_node(inner[2], key, right),
        )
    if balance_factor < -1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner[0]),
            inner[1],
            _make_node(inner[2], child_key, outer),
        )
    return _make_node(left, key, right)


def _insert(node, new_key):
    if not node:
        return _make_node(None, new_key, None)
    left, key, right, _ = node
    return (
        _rebalance(_insert(left, new_key), key, right)
        if new_key < key
        else _rebalance(left, key, _insert(right, new_key))
    )


def _pop_ceiling(node, lower_bound):
    if not node:
        return None, None
    left, key, right, _ = node
    if key < lower_bound:
        right, popped_key = _pop_ceiling(right, lower_bound)
        return (
            node if popped_key is None else _rebalance(left, key, right)
        ), popped_key
    left, popped_key = _pop_ceiling(left, lower_bound)
    if popped_key is not None:
        return _rebalance(left, key, right), popped_key
    right, successor = _pop_ceiling(right, lower_bound)
    return (left if successor is None else _rebalance(left, successor, right)), key
