"""Collinear chaining and word-level alignment of matches between two word sequences."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

# Penalty per word skipped in either sequence. Each matched word adds one point to the chain's score.
_GAP_COST = 0.0625
# A gap with a larger edit distance is treated as new text and ends the passage.
_MAX_GAP_EDITS = 12
# X-drop threshold: stop extending once the score falls this many edits below the best score.
_X_DROP_EDITS = 3.5


class Match(NamedTuple):
    """A match of ``length`` words, at ``start`` in the document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Two aligned word ranges. ``identity`` is the fraction of the longer range that needs no edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int):
        self._best = [(-np.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._best):
            self._best[node] = max(self._best[node], entry)
            node += node & -node

    def best_of_first(self, prefix_length: int) -> tuple[float, int]:
        best = self._best[0]
        while prefix_length:
            best = max(best, self._best[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def find_collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Group matches into chains that advance in both sequences, highest-scoring chain first.

    The gap cost is linear, so it decomposes into one term for each of the two matches. A sweep along the
    document then finds each match's best predecessor with one prefix query over source positions.
    """
    matches = sorted(matches)
    if len(matches) == 1:
        return [matches]
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = _PrefixMaxTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            index = pending.pop()
            candidate = matches[index]
            adjusted_score = scores[index] + _GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best_of_first(
            bisect_right(source_ends, match.source_start)
        )
        gain = adjusted_score - _GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=lambda index: -scores[index]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
    reach: int,
) -> Iterator[Alignment]:
    """Yield the alignments along a chain that meet the ``min_words`` and ``min_identity`` thresholds.

    Gaps between exact matches are aligned by edit distance, and both ends are extended by up to
    ``reach`` words. If the best-scoring extensions leave a segment too short, it is extended to more
    distant matching words. A segment below ``min_identity`` is split at the gap with the most edits.
    """
    exact_matches = [
        exact_match
        for match in chain
        for exact_match in _iter_exact_matches(words, source, match)
    ]
    gap_edits = [
        edit_distance(
            words[left.end : right.start].tolist(),
            source[left.source_end : right.source_start].tolist(),
        )
        for left, right in pairwise(exact_matches)
    ]
    penalty = 1 / max(1 - min_identity, 1e-6)
    min_bigrams = min_shared_bigrams(min_words, min_identity)
    segments = [(0, len(exact_matches) - 1)] if exact_matches else []
    while segments:
        first, last = segments.pop()
        worst_gap = max(range(first, last), key=gap_edits.__getitem__, default=None)
        if worst_gap is None or gap_edits[worst_gap] <= _MAX_GAP_EDITS:
            head = exact_matches[first]
            tail = exact_matches[last]
            left_context = (
                words[: head.start][::-1][:reach],
                source[: head.source_start][::-1][:reach],
            )
            right_context = words[tail.end :][:reach], source[tail.source_end :][:reach]
            left_ext, right_ext = (
                (_dead_end(*left_context), _dead_end(*right_context))
                if penalty > 1
                else (None, None)
            )
            can_extend = not (left_ext and right_ext)
            if can_extend and tail.end - head.start < min_words:
                doc_window = words[
                    max(head.start - reach, 0) : tail.end + reach
                ].tolist()
                source_bigrams = set(
                    pairwise(
                        source[
                            max(head.source_start - reach, 0) : tail.source_end + reach
                        ].tolist()
                    )
                )
                if (
                    sum(map(source_bigrams.__contains__, pairwise(doc_window)))
                    < min_bigrams
                ):
                    continue
            edits = sum(gap_edits[first:last])
            best = _build_extended_alignment(
                head,
                tail,
                edits,
                left_ext or _find_best_extension(*left_context, penalty),
                right_ext or _find_best_extension(*right_context, penalty),
            )
            if can_extend and best.end - best.start < min_words:
                left_exts = (
                    [left_ext]
                    if left_ext
                    else list(_iter_candidate_extensions(*left_context))
                )
                right_exts = (
                    [right_ext]
                    if right_ext
                    else list(_iter_candidate_extensions(*right_context))
                )
                best = _select_best_alignment(
                    head, tail, edits, left_exts, right_exts, min_words
                )
            if best.end - best.start >= min_words and best.identity >= min_identity:
                yield best
                continue
        if worst_gap is not None:
            segments += [(first, worst_gap), (worst_gap + 1, last)]


def min_shared_bigrams(min_words: int, min_identity: float) -> int:
    """Return a lower bound on the bigrams a passage shares with its source. Each edit breaks at most two."""
    return int(min_words * (2 * min_identity - 1)) - 1


def edit_distance(
    one: Sequence[int], other: Sequence[int], limit: int = _MAX_GAP_EDITS
) -> int:
    """Return the Levenshtein distance between two sequences, or ``limit + 1`` if it exceeds ``limit``."""
    if abs(len(one) - len(other)) <= limit:
        for edits, wavefront in zip(range(limit + 1), _wavefronts(one, other)):
            if wavefront.get(len(one) - len(other)) == len(one):
                return edits
    return limit + 1


def _dead_end(words: np.ndarray, source: np.ndarray) -> tuple[int, int, int] | None:
    """Return the common prefix in ``_find_best_extension`` format, or None if a gap could lead to another match."""
    length = min(len(words), len(source))
    mismatches = (words[:length] != source[:length]).nonzero()[0]
    prefix_length = int(mismatches[0]) if len(mismatches) else length
    lookahead = slice(prefix_length, prefix_length + _MAX_GAP_EDITS + 1)
    return (
        (prefix_length, prefix_length, 0)
        if set(words[lookahead].tolist()).isdisjoint(source[lookahead].tolist())
        else None
    )


def _find_best_extension(
    words: np.ndarray, source: np.ndarray, penalty: float
) -> tuple[int, int, int]:
    """Return the best-scoring prefix alignment as ``(document length, source length, edits)``."""
    best_score, best = 0.0, (0, 0, 0)
    for edits, wavefront in zip(count(), _wavefronts(words.tolist(), source.tolist())):
        total_length, offset = max(
            (2 * offset - diagonal, offset) for diagonal, offset in wavefront.items()
        )
        score = total_length / 2 - edits * penalty
        if score > best_score:
            best_score = score
            best = (offset, total_length - offset, edits)
        if score < best_score - _X_DROP_EDITS * (penalty - 1):
            break
    return best


def _iter_candidate_extensions(
    words: np.ndarray, source: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield prefix alignments with a matching word after their last edit, in ``_find_best_extension`` format."""
    previous: dict[int, int] = {}
    for edits, wavefront in zip(
        range(_MAX_GAP_EDITS + 1), _wavefronts(words.tolist(), source.tolist())
    ):
        for diagonal, offset in wavefront.items():
            offset_after_edit = max(
                previous.get(diagonal + 1, 0),
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal - 1, -1) + 1,
            )
            if not edits or offset > offset_after_edit:
                yield offset, offset - diagonal, edits
        previous = wavefront


def _select_best_alignment(
    head: Match,
    tail: Match,
    edits: int,
    left_exts: list,
    right_exts: list,
    min_words: int,
) -> Alignment:
    """Return the highest-identity extended alignment of at least ``min_words`` words, or any if none qualifies."""
    ext_totals = np.array(left_exts)[:, None] + np.array(right_exts)
    length = tail.end - head.start + ext_totals[..., 0]
    max_length = np.maximum(
        length, tail.source_end - head.source_start + ext_totals[..., 1]
    )
    identity = np.where(
        length >= min_words,
        (max_length - edits - ext_totals[..., 2]) / max_length,
        -np.inf,
    )
    left_index, right_index = divmod(identity.argmax(), len(right_exts))
    return _build_extended_alignment(
        head, tail, edits, left_exts[left_index], right_exts[right_index]
    )


def _build_extended_alignment(
    head: Match,
    tail: Match,
    edits: int,
    left_ext: Sequence[int],
    right_ext: Sequence[int],
) -> Alignment:
    """Build the alignment from ``head`` to ``tail``, extended at both ends. ``edits`` excludes the extensions."""
    start = head.start - left_ext[0]
    end = tail.end + right_ext[0]
    source_start = head.source_start - left_ext[1]
    source_end = tail.source_end + right_ext[1]
    max_length = max(end - start, source_end - source_start)
    return Alignment(
        start,
        end,
        source_start,
        source_end,
        (max_length - edits - left_ext[2] - right_ext[2]) / max_length,
    )


def _wavefronts(one: Sequence[int], other: Sequence[int]) -> Iterator[dict[int, int]]:
    """Yield a wavefront for each edit count from 0, mapping each diagonal to its furthest offset in ``one``."""
    start_offsets = {0: 0}
    while start_offsets:
        wavefront = {}
        for diagonal, offset in start_offsets.items():
            while (
                offset < len(one)
                and offset - diagonal < len(other)
                and one[offset] == other[offset - diagonal]
            ):
                offset += 1
            wavefront[diagonal] = offset
        yield wavefront
        start_offsets = {}
        for diagonal, offset in wavefront.items():
            for next_diagonal, next_offset in (
                (diagonal - 1, offset),
                (diagonal, offset + 1),
                (diagonal + 1, offset + 1),
            ):
                if start_offsets.get(next_diagonal, -1) < next_offset <= len(
                    one
                ) and next_offset - next_diagonal <= len(other):
                    start_offsets[next_diagonal] = next_offset


def _iter_exact_matches(
    words: np.ndarray, source: np.ndarray, match: Match
) -> Iterator[Match]:
    doc_span = words[match.start : match.end]
    source_span = source[match.source_start : match.source_end]
    length = min(len(doc_span), len(source_span))
    for prev_mismatch, next_mismatch in pairwise(
        [-1, *(doc_span[:length] != source_span[:length]).nonzero()[0].tolist(), length]
    ):
        if next_mismatch - prev_mismatch > 1:
            yield Match(
                match.start + prev_mismatch + 1,
                match.source_start + prev_mismatch + 1,
                next_mismatch - prev_mismatch - 1,
            )
