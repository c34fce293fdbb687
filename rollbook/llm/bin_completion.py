"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The branch-and-bound search fills one bin at a time: it takes the largest remaining item and branches on the
undominated completions of its bin, fullest first. A branch is pruned when its total wasted capacity is too
high to improve on the best solution so far. Best-fit decreasing provides the initial solution, and completes
the current branch if the step budget is exhausted.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

Bin = list[int]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough free space."""
    bins = []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        # Bit r of free_space_mask is set while some bin has exactly r free space.
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def complete_bins(sizes: list[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    The result is optimal if the search finishes within the budget, and is never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    total_size = sum(sizes)
    min_bins = -(-(total_size + _waste_lower_bound(sizes, capacity)) // capacity)
    remaining = _RemainingItems(sizes, capacity, max_steps)
    branch: list[Bin] = []
    completion_stack: list[Iterator[Bin]] = []
    while len(best) > min_bins:
        allowed_waste = (len(best) - 1 - len(branch)) * capacity - remaining.total
        if len(completion_stack) == len(branch):
            completion_stack.append(remaining.completions(allowed_waste))
        next_bin = next(completion_stack[-1], None)
        if remaining.steps_left <= 0:
            return min(
                best,
                branch + best_fit_decreasing(remaining.counts.elements(), capacity),
                key=len,
            )
        if next_bin and capacity - sum(next_bin) <= allowed_waste:
            branch.append(next_bin)
            remaining.change(next_bin, -1)
            if not remaining.total:
                best = list(branch)
        elif branch:
            completion_stack.pop()
            remaining.change(branch.pop(), +1)
        else:
            break
    return best


def _waste_lower_bound(sizes: list[int], capacity: int) -> int:
    """Return the space wasted in bins with an item over half the capacity, even if smaller items could be split."""
    sorted_sizes = sorted(sizes)
    waste = carry = next_index = 0
    for size in reversed(sorted_sizes):
        free_space = capacity - size
        if free_space >= size:
            break
        while sorted_sizes[next_index] <= free_space:
            carry = carry + sorted_sizes[next_index]
            next_index = next_index + 1
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return waste


class _RemainingItems:
    """Multiset of the items still to be packed. Sets of sizes and subset sums are stored as integer bitmasks."""

    def __init__(self, sizes: list[int], capacity: int, max_steps: int):
        self.counts = Counter(sizes)
        self.total = sum(sizes)
        self.steps_left = max_steps
        self._capacity = capacity
        self._present = sum(1 << size for size in self.counts)
        # Precompute the subset sums of the items up to each size. Removing items never makes a new sum reachable.
        self._sums_up_to = []
        subset_sums = 1
        capacity_mask = (2 << capacity) - 1
        for size in range(capacity + 1):
            for _ in range(self.counts[size]):
                subset_sums |= (subset_sums << size) & capacity_mask
            self._sums_up_to.append(subset_sums)

    def change(self, sizes: Bin, delta: int) -> None:
        """Remove items (``delta`` of -1) or restore them (``delta`` of +1)."""
        for size in sizes:
            self.counts[size] += delta
            self.total += delta * size
            if self.counts[size] == max(delta, 0):
                self._present ^= 1 << size

    def completions(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, fullest first."""
        if not self.total:
            return
        largest = self._present.bit_length() - 1
        free_space = self._capacity - largest
        for waste in range(
            max(self._capacity - self.total, 0), min(allowed_waste, free_space) + 1
        ):
            for completion in self._adding_up_to(free_space - waste, largest, largest):
                if not self._is_dominated(largest, completion, waste):
                    yield [largest, *completion]

    def _adding_up_to(self, target: int, max_size: int, largest: int) -> Iterator[Bin]:
        """Yield subsets of items up to ``max_size`` that sum to ``target``, reserving one item of size ``largest``."""
        if not target:
            yield []
            return
        candidates = self._present & ((2 << min(max_size, target)) - 1)
        while candidates and self.steps_left > 0:
            size = candidates.bit_length() - 1
            candidates ^= 1 << size
            if not self._sums_up_to[size] >> target & 1:
                return
            for count in range(
                min(self.counts[size] - (size == largest), target // size), 0, -1
            ):
                self.steps_left -= 1
                for smaller_items in self._adding_up_to(
                    target - count * size, size - 1, largest
                ):
                    yield [size] * count + smaller_items

    def _is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added, or replace a smaller item or several that sum to no more."""
        unpacked_mask = self._present
        for size, count in Counter([largest, *completion]).items():
            if count == self.counts[size]:
                unpacked_mask ^= 1 << size
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        subset_sums = 1 | single_item_sums | multi_item_sums
        return bool(multi_item_sums & unpacked_mask) or any(
            subset_sums << gain & unpacked_mask for gain in range(1, waste + 1)
        )
