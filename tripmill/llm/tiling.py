"""Greedy string tiling of two token sequences with running Karp-Rabin hashes (Wise, 1993)."""

from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import RollingHash, distinct, sizes_to_offsets, find_true_runs


class Tile(NamedTuple):
    """A contiguous token sequence shared by an item and a document."""

    item_start: int
    doc_start: int
    length: int


def tiles_at_seeds(
    item: np.ndarray, document: np.ndarray, seed_starts: np.ndarray, min_match: int
) -> list[Tile]:
    """Run ``greedy_tiles`` given the document start positions of all shared n-grams of ``min_match`` tokens.

    Tiles consist of these n-grams, so other tokens are dropped first and the cost is independent of document length.
    """
    positions = distinct((seed_starts[:, None] + np.arange(min_match)).ravel())
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    # Insert 0 as a sentinel: no token hashes to 0, so no tile can span a gap.
    compacted, positions = np.insert(document[positions], gaps, 0), np.insert(
        positions, gaps, -1
    )
    return [
        tile._replace(doc_start=int(positions[tile.doc_start]))
        for tile in greedy_tiles(item, compacted, min_match)
    ]


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two sequences of token hashes by repeatedly marking the longest unmarked matches until none remain."""
    pattern = _UnmarkedTokens(item)
    text = _UnmarkedTokens(document)
    tiles, length = [], len(item)
    while (length := _longest_match(pattern, text, min_match, length)) >= min_match:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = pattern.windows(
            length
        ), text.windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[has_match], item_hashes[has_match]
        ):
            if not pattern.is_free(item_start, length):
                continue
            doc_start = next(
                (
                    pos
                    for pos in doc_starts[doc_hashes == item_hash]
                    if text.is_free(pos, length)
                ),
                None,
            )
            if doc_start is not None:
                pattern.mark(item_start, length)
                text.mark(doc_start, length)
                tiles.append(Tile(int(item_start), int(doc_start), length))
        length -= 1
    return tiles


class _UnmarkedTokens:
    """Tracks which tokens of a sequence are not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._rolling = RollingHash(tokens)
        self._free = np.ones(len(tokens), bool)

    def longest_run(self) -> int:
        starts, ends = find_true_runs(self._free)
        return int((ends - starts).max(initial=0))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of all unmarked windows of ``length`` tokens."""
        prefix_sums = sizes_to_offsets(self._free)
        starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
        return starts, self._rolling.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a window is unmarked. Checking its endpoints suffices, as no existing tile is shorter."""
        return self._free[start] and self._free[start + length - 1]

    def mark(self, start: int, length: int) -> None:
        self._free[start : start + length] = False


def _longest_match(
    pattern: _UnmarkedTokens, text: _UnmarkedTokens, min_length: int, max_length: int
) -> int:
    """Binary search for the longest unmarked match length within the bounds. Return ``min_length - 1`` if none.

    The upper bound is tried first, because verbatim copies are the common case.
    """
    best_length = min_length - 1
    max_length = min(max_length, pattern.longest_run(), text.longest_run())
    length = max_length
    while best_length < max_length:
        if np.isin(pattern.windows(length)[1], text.windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length
