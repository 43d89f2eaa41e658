"""Best-fit-decreasing bin packing over a histogram of item sizes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class Packing(NamedTuple):
    """Bin assignments for items indexed from 0, largest first: ``starts[i]`` up to the next start go in ``bins[i]``."""

    starts: list[int]
    bins: list[int]
    bin_count: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, roomier: int = 0
) -> Packing:
    """Assign each item, largest first, to the fullest bin it fits in, opening a new bin if necessary.

    ``histogram`` contains (size, count) pairs with positive sizes. An item's best-fit bin remains the best fit for
    items of the same size until it is full, so they are assigned as a batch. An item larger than ``capacity`` gets
    its own bin. The first ``roomier`` bins have one extra unit of capacity.

    The result is run-length encoded. Each run either exhausts a size or more than halves its bin's free space, so
    there is at most one run per size plus, for each bin, one per bit of the capacity, regardless of the item count.
    """
    open_bins: _Node | None = None
    starts, bins, num_placed, bin_count = [], [], 0, 0
    for size, count in sorted(histogram, reverse=True):
        end = num_placed + count
        while num_placed < end:
            open_bins, best_bin = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_bin or (
                capacity + (bin_count < roomier),
                bin_count,
            )
            bin_count = max(bin_count, bin_id + 1)
            num_to_place = min(max(free_space // size, 1), end - num_placed)
            if bins[-1:] != [bin_id]:
                starts.append(num_placed)
                bins.append(bin_id)
            num_placed += num_to_place
            if free_space > num_to_place * size:
                open_bins = _insert(
                    open_bins, (free_space - num_to_place * size, bin_id)
                )
    return Packing(starts, bins, bin_count)


def fit_into(histogram: Histogram, bin_count: int) -> Packing:
    """Pack into at most ``bin_count`` evenly sized bins, using a total capacity where one unit less would not fit."""

    def pack_with_capacity(total_capacity: int) -> Packing:
        return best_fit_decreasing(histogram, *divmod(total_capacity, bin_count))

    lower_bound = _balanced_bin_load(histogram, bin_count) * bin_count - 1
    step = 1
    while pack_with_capacity(lower_bound + step).bin_count > bin_count:
        lower_bound, step = lower_bound + step, 8 * step
    while step > 1:
        step //= 2
        if pack_with_capacity(lower_bound + step).bin_count > bin_count:
            lower_bound += step
    return pack_with_capacity(lower_bound + 1)


def _balanced_bin_load(histogram: Histogram, bin_count: int) -> int:
    """Return the average load per bin, excluding oversized items and their dedicated bins."""
    total = sum(size * count for size, count in histogram)
    for size, count in sorted(histogram, reverse=True):
        if size * bin_count <= total or count >= bin_count:
            break
        total = total - size * count
        bin_count = bin_count - count
    return max(total // bin_count, 1)


class _Node(NamedTuple):
    """An AVL tree node keyed by (free space, bin id)."""

    left: _Node | None
    entry: tuple[int, int]
    right: _Node | None
    height: int


def _insert(tree: _Node | None, entry: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, entry, None)
    if entry < tree.entry:
        return _rebalance(_insert(tree.left, entry), tree.entry, tree.right)
    return _rebalance(tree.left, tree.entry, _insert(tree.right, entry))


def _pop_ceiling(
    tree: _Node | None, bound: tuple[int, int]
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Remove the smallest entry >= ``bound``. Return the updated tree and that entry (None if not found)."""
    if tree is None:
        return None, None
    if tree.entry < bound:
        right, ceiling = _pop_ceiling(tree.right, bound)
        return _rebalance(tree.left, tree.entry, right), ceiling
    left, ceiling = _pop_ceiling(tree.left, bound)
    if ceiling:
        return _rebalance(left, tree.entry, tree.right), ceiling
    right, successor = _pop_ceiling(tree.right, bound)
    return _rebalance(left, successor, right) if successor else left, tree.entry


def _rebalance(
    left: _Node | None, entry: tuple[int, int], right: _Node | None
) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, entry, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.entry,
            _make_node(inner.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, entry, inner), pivot, outer)
        return _make_node(
            _make_node(left, entry, inner.left),
            inner.entry,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, entry, right)


def _make_node(
    left: _Node | None, entry: tuple[int, int], right: _Node | None
) -> _Node:
    return _Node(left, entry, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0
