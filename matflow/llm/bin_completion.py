"""Bin packing by bin completion, based on Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at a time,
starting with the largest remaining item and trying its undominated completions from fullest to emptiest. A
branch is pruned as soon as its total waste exceeds that of a solution with one bin fewer than the incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, in descending order of size, into the fullest bin that can hold it."""
    bins: Bins = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(residuals, (size, 0))
        if best_fit_index == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(best_fit_index)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def min_bins_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus residual capacity no small item can fill."""
    remaining = deque(sorted(sizes))
    waste = 0
    small_items_total = 0
    while remaining:
        residual = capacity - remaining.pop()
        while remaining and remaining[0] <= residual:
            small_items_total += remaining.popleft()
        waste += max(residual - small_items_total, 0)
        small_items_total = max(small_items_total - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


def solve_bin_packing(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack `sizes`, each between 1 and `capacity`, into the fewest bins found within `max_steps` search steps.

    The result is optimal if the search finishes before the step limit, and never worse than best-fit decreasing.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps_left = max_steps
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._left = sorted(sizes)
        self._closed: Bins = []

    def run(self) -> Bins:
        lower_bound = min_bins_lower_bound(self._left, self._capacity)
        stack = [self._branches(0)]
        while stack and len(self._incumbent) > lower_bound and self._steps_left > 0:
            total_waste = next(stack[-1], None)
            if total_waste is None:
                stack.pop()
            elif self._left:
                stack.append(self._branches(total_waste))
            else:
                self._incumbent = list(self._closed)
        if self._closed:
            greedy_solution = self._closed + best_fit_decreasing(
                self._left, self._capacity
            )
            return min(self._incumbent, greedy_solution, key=len)
        return self._incumbent

    def _branches(self, total_waste: int) -> Iterator[int]:
        """Close the next bin with each viable completion in turn, yielding the total waste of all closed bins."""
        largest = self._left.pop()
        residual = self._capacity - largest
        for completion in self._fillings(residual):
            waste = residual - sum(completion)
            max_waste = (len(self._incumbent) - 1) * self._capacity - self._total
            if total_waste + waste > max_waste or self._steps_left <= 0:
                break
            for size in completion:
                del self._left[bisect_right(self._left, size) - 1]
            if not self._is_dominated(completion, waste):
                self._closed.append([largest, *completion])
                yield total_waste + waste
                self._closed.pop()
            for size in completion:
                insort(self._left, size)
            if completion == [residual]:
                break
        self._left.append(largest)

    def _fillings(self, residual: int) -> Iterator[list[int]]:
        """Yield each subset of remaining items that fits, by descending total, with larger items first on ties."""
        sums = self._subset_sums(residual)
        reachable_totals = sums[-1]
        while reachable_totals:
            total = reachable_totals.bit_length() - 1
            reachable_totals ^= 1 << total
            # Each entry is (partial subset, amount short of the total, number of smallest items still eligible).
            stack = [([], total, len(self._left))]
            while stack:
                self._steps_left -= 1
                subset, shortfall, end = stack.pop()
                if not shortfall:
                    yield subset
                    continue
                end = bisect_right(self._left, shortfall, 0, end)
                if sums[min(end, len(sums) - 1)] >> shortfall & 1:
                    size = self._left[end - 1]
                    stack.append(
                        (subset, shortfall, bisect_left(self._left, size, 0, end))
                    )
                    stack.append(([*subset, size], shortfall - size, end - 1))

    def _subset_sums(self, residual: int) -> list[int]:
        """Return bitsets where bit `s` of entry `n` is set if a subset of the `n` smallest items sums to `s`.

        The list stops once further items add no new sums, so the last entry also applies to any larger `n`.
        """
        full_mask = (2 << residual) - 1
        sums = [1]
        for size in self._left:
            if not (full_mask ^ sums[-1]) >> size:
                break
            sums.append((sums[-1] | sums[-1] << size) & full_mask)
        self._steps_left -= len(sums)
        return sums

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether one remaining item could replace a subset of the completion with equal or smaller total."""
        item_sizes: set[int] = set()
        multi_item_sums: set[int] = set()
        for size in completion:
            multi_item_sums |= {size + total for total in item_sizes | multi_item_sums}
            item_sizes.add(size)
            self._steps_left -= 1 + len(multi_item_sums) // 16
        # Swapping items of equal size changes nothing, so a single item must be replaced by a strictly larger one.
        spans = [(size + 1, size + waste) for size in (0, *item_sizes)] + [
            (total, total + waste) for total in multi_item_sums
        ]
        return any(
            bisect_left(self._left, low) < bisect_right(self._left, high)
            for low, high in spans
        )
