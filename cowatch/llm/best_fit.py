"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

Best fit assigns each item to the open bin with the least free space that can hold it. That bin
remains the best fit until the next item of the same length no longer fits, and bins with equal
free space are interchangeable. A run of items can therefore be assigned to a range of bins in one
step, with the same result as assigning them individually. Each length adds at most two ranges,
and a range's free space halves whenever it is filled, so the number of steps depends only on the
capacity, not on the number of items.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """Items ``[first_item, end_item)``, assigned ``per_bin`` at a time to bins from ``first_bin``.

    Items are indexed from 0 by descending length. ``filled`` is the space already used in each bin.
    """

    length: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    filled: int


class OpenBins:
    """Ranges of open bins indexed by free space, backed by a segment tree of range counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._ranges: dict[int, deque[range]] = defaultdict(deque)

    def add(self, free_space: int, bins: range) -> None:
        """Add a range of bins with the given free space. Full bins are ignored."""
        if free_space and bins:
            self._ranges[free_space].append(bins)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fitting range for ``length`` as ``(free_space, bins)``; None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._ranges[free_space].popleft()

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Pack ``counts[length]`` items of each length into bins indexed from 0."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    open_bins = OpenBins(capacity)
    num_bins = 0
    num_placed = 0
    for length in sorted(counts, reverse=True):
        end_item = num_placed + counts[length]
        while num_remaining := end_item - num_placed:
            if best_fit := open_bins.take_tightest(length):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(
                    num_bins, num_bins + max(num_remaining // (capacity // length), 1)
                )
                num_bins = bins.stop
            per_bin = min(free_space // length, num_remaining)
            bins_used = min(len(bins), num_remaining // per_bin)
            yield PlacementRun(
                length,
                num_placed,
                num_placed + bins_used * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            num_placed += bins_used * per_bin
            open_bins.add(free_space - per_bin * length, bins[:bins_used])
            open_bins.add(free_space, bins[bins_used:])
