"""Bin packing by bin completion (Korf, AAAI 2002): branch and bound on whole bins instead of single items.

Sets of item sizes are stored as integer bitmasks, with one bit per size.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

# While searching for a zero-waste completion, try the best queued candidate at this step interval.
STALL_LIMIT = 64

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items with sizes between 1 and `capacity` into bins.

    Best-fit decreasing provides the initial incumbent, so the result is never worse than that heuristic. It is optimal
    unless the search exhausts `max_steps`.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).improve(
        best_fit_decreasing(sizes, capacity), lower_bound(sizes, capacity)
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return list(map(tuple, bins))


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Bound the bin count using the total size plus the space beside large items that small items cannot fill."""
    counts, waste, carry = Counter(sizes), 0, 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste - min(carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._steps_left = max_steps
        self._total = sum(sizes)
        self._counts = Counter(sizes)
        self._unpacked = sum(1 << size for size in self._counts)

    def improve(self, incumbent: list[Bin], min_bins: int) -> list[Bin]:
        """Search depth-first for packings with fewer bins, replacing the incumbent whenever one is found."""
        packed_bins, waste = [], 0

        def waste_budget() -> int:
            return (len(incumbent) - 1) * self._capacity - self._total - waste

        stack = [self._completions(waste_budget())]
        while stack and len(incumbent) > min_bins and self._steps_left > 0:
            if len(packed_bins) == len(stack):
                waste -= self._move(packed_bins.pop(), 1)
            completion = next(stack[-1], None) if waste_budget() >= 0 else None
            if completion is None:
                stack.pop()
                continue
            packed_bins.append(completion)
            waste += self._move(completion, -1)
            if self._unpacked:
                stack.append(self._completions(waste_budget()))
            elif len(packed_bins) < len(incumbent):
                incumbent = list(packed_bins)
        return incumbent

    def _move(self, items: Bin, delta: int) -> int:
        """Mark a bin's items as packed (`delta` is -1) or unpacked (`delta` is 1), and return the bin's waste."""
        for size in items:
            self._counts[size] += delta
            self._unpacked = (
                self._unpacked & ~(1 << size) | (self._counts[size] > 0) << size
            )
        return self._capacity - sum(items)

    def _completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that hold the largest unpacked item within `max_waste`, roughly fullest first."""
        largest = self._unpacked.bit_length() - 1
        stack = [((), self._capacity, self._unpacked, largest)]
        candidates = []
        steps = 0
        while stack and self._steps_left > 0:
            self._steps_left, steps = self._steps_left - 1, steps + 1
            items, residual, unpacked_mask, size = stack.pop()
            if items and (smaller_size := _largest_within(unpacked_mask, size - 1)):
                stack.append((items, residual, unpacked_mask, smaller_size))
            items, residual = (*items, size), residual - size
            unpacked_mask ^= (items.count(size) == self._counts[size]) << size
            if next_size := _largest_within(unpacked_mask, min(size, residual)):
                stack.append((items, residual, unpacked_mask, next_size))
            elif residual <= max_waste and not _is_dominated(
                items[1:], residual, unpacked_mask
            ):
                heapq.heappush(candidates, (residual, len(items), items))
            if candidates and (candidates[0][0] == 0 or steps % STALL_LIMIT == 0):
                yield heapq.heappop(candidates)[-1]
        yield from (items for *_, items in sorted(candidates))


def _largest_within(size_mask: int, limit: int) -> int:
    """Return the largest size in the bitmask that is at most `limit`, or 0 if there is none."""
    return (size_mask & (2 << limit) - 1 | 1).bit_length() - 1


def _is_dominated(items: Bin, residual: int, unpacked_mask: int) -> bool:
    """Check whether one unpacked item fits in place of a subset of smaller total size, or of several that equal it."""
    subset_sums, multi_item_sums = 1, 0
    for size in items:
        multi_item_sums |= (subset_sums - 1) << size
        subset_sums |= subset_sums << size
    larger_sizes, covered_shift = (subset_sums << 1, 1) if residual else (0, 0)
    while shift := min(covered_shift, residual - covered_shift):
        larger_sizes |= larger_sizes << shift
        covered_shift += shift
    return bool((multi_item_sums | larger_sizes) & unpacked_mask)
