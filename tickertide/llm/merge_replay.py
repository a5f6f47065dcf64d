"""Apply byte-pair encoding (BPE) merges to all words of a corpus shard at once.

The words are concatenated into one doubly linked list of tokens. An inverted index maps each merge
to the positions where its pair occurs. Merges are replayed in rank order, each vectorised over all
of its positions, and only the pairs adjacent to a merged token are looked up again.
"""

import heapq
from collections.abc import Mapping

import numpy as np

_NONE = -1


class MergeTable:
    """A lookup table of all token pairs whose concatenation is a token. A merge's rank is that token's id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(sorted(merges), np.int64).reshape(-1, 3).T
        self.byte_ids = np.array(
            [ranks[bytes([code])] for code in range(256)], np.int32
        )
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._merged = np.append(merged, _NONE).astype(np.int32)
        # If a token is an input to a merge of lower rank than its own, that merge takes priority.
        self.interrupts = frozenset(
            left[merged < left].tolist() + right[merged < right].tolist()
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or a negative number if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


class _PairIndex:
    """An inverted index from merge rank to the positions of pending pairs. Entries may be stale."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        if not len(order):
            return
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.sort(np.concatenate(self._positions.pop(rank)))


def replay_merges(
    table: MergeTable, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the non-empty words that ``offsets`` delimits in ``data``, returning token ids and per-word offsets."""
    tokens = table.byte_ids[data]
    next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = _NONE
    pending_ranks = np.full(len(data), _NONE, np.int32)
    index = _PairIndex()

    def index_pairs(positions: np.ndarray) -> None:
        pending_ranks[positions] = ranks = table.rank_of(
            tokens[positions], tokens[next_pos[positions]]
        )
        index.add(positions, ranks)

    for positions in np.array_split(
        np.flatnonzero(next_pos != _NONE).astype(np.int32), 8
    ):
        index_pairs(positions)
    while index:
        rank, positions = index.pop_lowest()
        positions = positions[pending_ranks[positions] == rank]
        if not len(positions):
            continue
        if rank in table.interrupts:
            is_deferred = (
                np.diff(np.searchsorted(offsets, positions, "right"), prepend=_NONE)
                == 0
            )
            index.add(positions[is_deferred], pending_ranks[positions[is_deferred]])
            positions = positions[~is_deferred]
        positions = _drop_overlapping_pairs(positions, next_pos)

        removed = next_pos[positions]
        tokens[positions], tokens[removed] = rank, _NONE
        pending_ranks[positions] = pending_ranks[removed] = _NONE
        next_pos[positions] = right_pos = next_pos[removed]
        non_final = positions[right_pos != _NONE]
        left_pos = prev_pos[positions]
        prev_pos[next_pos[non_final]] = non_final
        # Skip left neighbours that were just removed: the token they were merged into already covers the pair.
        index_pairs(
            np.concatenate(
                [non_final, left_pos[(left_pos != _NONE) & (tokens[left_pos] != _NONE)]]
            )
        )

    remaining = np.flatnonzero(tokens != _NONE)
    return tokens[remaining], np.searchsorted(remaining, offsets)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of overlapping pairs such as ``aaaa``."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
