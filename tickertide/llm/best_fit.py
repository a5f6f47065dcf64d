"""Best-fit decreasing bin packing over a histogram of lengths.

Pieces of equal length are interchangeable, as are windows with equal remaining capacity. Both are
therefore processed in ranges. This produces the same placements as packing one piece at a time,
at a cost that depends on the window size rather than the number of pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of consecutive equal-length pieces to consecutive windows, ``per_window`` in each."""

    first_piece: int
    first_window: int
    per_window: int
    offset: int


class CapacityTree:
    """A segment tree that indexes ranges of open windows by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def put(self, remaining_capacity: int, windows: range) -> None:
        if remaining_capacity and windows:
            self._runs[remaining_capacity].append(windows)
            self._refresh(remaining_capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a window range with the smallest remaining capacity that fits ``length``, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining_capacity = node - self._leaves
        windows = self._runs[remaining_capacity].pop()
        self._refresh(remaining_capacity)
        return remaining_capacity, windows

    def _refresh(self, remaining_capacity: int) -> None:
        node = self._leaves + remaining_capacity
        self._most_room[node] = (
            remaining_capacity if self._runs[remaining_capacity] else 0
        )
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``counts[length]`` pieces of each length into windows. Pieces are numbered from 0, longest first.

    Each length adds at most two window ranges, and a window holds fewer than ``sqrt(2 * capacity)``
    distinct lengths, so there are at most ``(2 * capacity) ** 1.5`` placements.
    """
    tree = CapacityTree(capacity)
    num_placed = 0
    num_windows = 0
    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot be placed in a window of {capacity}"
            )
        num_pending = counts[length]
        while num_pending:
            best_fit = tree.take_tightest(length)
            if best_fit is None:
                num_new_windows = -(-num_pending // (capacity // length))
                best_fit = (capacity, range(num_windows, num_windows + num_new_windows))
                num_windows = num_windows + num_new_windows
            remaining_capacity, windows = best_fit
            # Once a window receives a piece, it remains the best fit as long as another piece fits.
            per_window = min(remaining_capacity // length, num_pending)
            used_windows = windows[: num_pending // per_window]
            yield Placement(
                num_placed,
                used_windows.start,
                per_window,
                capacity - remaining_capacity,
            )
            tree.put(remaining_capacity - per_window * length, used_windows)
            tree.put(remaining_capacity, windows[len(used_windows) :])
            num_placed += per_window * len(used_windows)
            num_pending -= per_window * len(used_windows)
