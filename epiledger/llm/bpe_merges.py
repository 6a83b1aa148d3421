"""Task-local BPE merging of pre-token bytes into token ids.

The lowest-ranked adjacent pair is merged repeatedly, leftmost first on ties, until no pair is in
the vocabulary. Short pre-tokens are vectorized as the rows of a matrix. Long ones use a min-heap.
"""

from __future__ import annotations

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

_SHORT_PIECE_BYTES = 64
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

# Sentinel greater than any rank. It never merges, so it also pads both ends of each row of ids.
_NO_MERGE = 2**31 - 1


def build_pair_table(ranks: dict[bytes, int]) -> np.ndarray:
    """Build a two-row lookup table of sorted, packed id pairs (32 bits per id) and merge ranks."""
    pairs = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array([*sorted(pairs), (_NO_MERGE << 32 | _NO_MERGE, _NO_MERGE)]).T.copy()


class BpeMerger:
    """Applies BPE merges using a vocabulary's ``ranks`` and the output of ``build_pair_table``."""

    def __init__(self, ranks: dict[bytes, int], pairs: np.ndarray) -> None:
        self.ranks = ranks
        self._pairs, self._pair_ranks = pairs
        self._byte_ids = np.array([ranks[byte] for byte in SINGLE_BYTES], np.int32)

    def packed_ids(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each pre-token with its ids packed as 32-bit integers, in no particular order."""
        by_size = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks or len(raw) > _SHORT_PIECE_BYTES:
                yield piece, array("i", merge_bytes(raw, self.ranks)).tobytes()
            else:
                by_size[len(raw)].append(piece)
        yield from self._merge_together(by_size)

    def _merge_together(
        self, by_size: dict[int, list[str]]
    ) -> Iterator[tuple[str, bytes]]:
        """Apply vectorized merges to pre-tokens grouped by byte length, longest first.

        Each iteration appends the pre-tokens of the current length, then merges one pair per row.
        """
        max_size = max(by_size, default=0)
        pieces = np.empty(0, object)
        ids = np.empty((0, max_size + 2), np.int32)
        ranks = self._rank_of(ids[:, :-1], ids[:, 1:])
        for size in range(max_size, 0, -1):
            raw = np.frombuffer("".join(by_size[size]).encode(), np.uint8).reshape(
                -1, size
            )
            new_ids = np.pad(
                self._byte_ids[raw], [(0, 0), (1, 1)], constant_values=_NO_MERGE
            )
            pieces = np.append(pieces, np.array(by_size[size], object))
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank_of(new_ids[:, :-1], new_ids[:, 1:])])

            done = ranks.min(axis=1) == _NO_MERGE
            yield from zip(pieces[done], map(np.ndarray.tobytes, ids[done, 1:-1]))
            pieces = pieces[~done]
            ids = ids[~done]
            ranks = ranks[~done]

            rows = np.arange(len(pieces))
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ids[rows, merge_pos + 1] = ranks[rows, merge_pos]
            ranks[rows, merge_pos - 1] = self._rank_of(
                ids[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos + 1] = self._rank_of(
                merged_ids, ids[rows, merge_pos + 2]
            )
            mask = np.arange(size + 2) != merge_pos[:, None]
            ids = ids[mask].reshape(-1, size + 1)
            ranks = ranks[mask[:, :-1]].reshape(-1, size)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indexes = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indexes] == pairs, self._pair_ranks[indexes], _NO_MERGE
        )


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token in O(n log n) using a linked list of tokens and a min-heap of pairs."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        left, right = prev_pos[start], next_pos[end]
        if start and (rank := get_rank(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, start, end))
        if end < size and (rank := get_rank(piece[start:right])) is not None:
            heapq.heappush(heap, (rank, start, end, right))
    return [ranks[piece[start:end]] for start, end in enumerate(next_pos[:size]) if end]
