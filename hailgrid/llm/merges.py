"""Byte-pair encoding (BPE) merges, vectorized over batches of distinct words."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hailgrid.llm.arrays import to_list_array, find, flatten_bytes, chunk_slices

_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
_REPLAY_BYTES = 2 << 20


class _PairIndex:
    """An inverted index from a token pair's merge rank to the positions where that pair occurs."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, _NO_MERGE_RANK, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        order = ranks.argsort()[: np.count_nonzero(ranks != _NO_MERGE_RANK)]
        positions, ranks = positions[order], ranks[order]
        if not len(ranks):
            return
        run_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts, None]), strict=True
        ):
            if rank not in self._postings:
                heapq.heappush(self._waiting, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def forget(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = _NO_MERGE_RANK

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank with its sorted positions, skipping stale entries."""
        rank = heapq.heappop(self._waiting)
        positions = np.concatenate(self._postings.pop(rank))
        return rank, np.sort(positions[self._rank_at[positions] == rank])


class MergeRules:
    """A vocabulary's BPE rules: the token id of each byte, and ``(left id, right id, rank, merged id)`` per merge."""

    def __init__(
        self, byte_ids: Sequence[int], rules: Sequence[tuple[int, int, int, int]]
    ):
        self._byte_ids = np.array(byte_ids, np.int32)
        left, right, rank, merged = np.array(sorted(rules), np.int32).reshape(-1, 4).T
        self._pairs = np.append(self._pair(left, right), np.iinfo(np.int64).max)
        self._ranks = np.append(rank, np.int32(_NO_MERGE_RANK))
        self._merged = dict(zip(rank.tolist(), merged.tolist(), strict=True))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, equivalent to repeatedly merging its lowest-rank pair, leftmost first."""
        chunks = chunk_slices(np.diff(flatten_bytes(words)[1]), _REPLAY_BYTES)
        return pa.chunked_array(
            [self._replay(words[chunk]) for chunk in chunks], pa.list_(pa.int32())
        ).combine_chunks()

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices, found = find(self._pairs, self._pair(left, right))
        return np.where(found, self._ranks[indices], _NO_MERGE_RANK)

    def _replay(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges to a single linked list of all words, with separators between them.

        Each merge updates only its own positions and their neighbours.
        """
        data, offsets = flatten_bytes(words)
        tokens = np.insert(self._byte_ids[data], offsets, _NO_TOKEN)
        positions = np.arange(len(tokens), dtype=np.int32)
        prev_pos = positions - 1
        next_pos = positions + 1
        index = _PairIndex(len(tokens))
        index.file(positions[:-1], self._rank(tokens[:-1], tokens[1:]))
        separators = offsets + np.arange(len(offsets))
        while index:
            rank, matches = index.pop()
            if not len(matches):
                continue
            merge_pos, merged_id = _drop_overlapping_pairs(matches, next_pos), np.int32(
                self._merged[rank]
            )
            left_pos, right_pos = prev_pos[merge_pos], next_pos[next_pos[merge_pos]]
            follows_merge = np.append(False, merge_pos[1:] == right_pos[:-1])
            left_ranks = self._rank(
                np.where(follows_merge, merged_id, tokens[left_pos]), merged_id
            )

            # A new pair with a lower rank must be merged before later occurrences of this pair in the same word.
            preempts = (
                np.minimum(left_ranks, self._rank(merged_id, tokens[right_pos])) < rank
            )
            if preempts.any():
                deferred = _follows_in_word(matches, merge_pos[preempts], separators)
                index.file(matches[deferred], np.full(deferred.sum(), rank))
                ready = ~_follows_in_word(merge_pos, merge_pos[preempts], separators)
                merge_pos, left_pos, right_pos, follows_merge, left_ranks = (
                    column[ready]
                    for column in (
                        merge_pos,
                        left_pos,
                        right_pos,
                        follows_merge,
                        left_ranks,
                    )
                )

            tokens[merge_pos], tokens[next_pos[merge_pos]] = merged_id, _NO_TOKEN
            index.forget(next_pos[merge_pos])
            next_pos[merge_pos], prev_pos[right_pos] = right_pos, merge_pos
            index.file(
                np.concatenate([left_pos[~follows_merge], merge_pos]),
                np.concatenate(
                    [
                        left_ranks[~follows_merge],
                        self._rank(merged_id, tokens[right_pos]),
                    ]
                ),
            )
        token_pos = np.flatnonzero(tokens != _NO_TOKEN)
        return to_list_array(tokens[token_pos], token_pos.searchsorted(separators))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaaa"), starting with the first."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    return positions[
        (
            indices
            - np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
        )
        % 2
        == 0
    ]


def _follows_in_word(
    positions: np.ndarray, markers: np.ndarray, separators: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions preceded by one of the sorted ``markers`` in the same word."""
    return markers.searchsorted(positions) > markers.searchsorted(
        separators[separators.searchsorted(positions) - 1]
    )
