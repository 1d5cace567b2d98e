"""Vectorised word splitting and hashing for batches of texts, using flat numpy arrays to avoid per-word objects."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes, ordered so that one comparison matches all letters, or all letters and digits.
WHITE, OTHER, DIGIT, LETTER, CAPITAL = range(5)

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_terminated_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffer``, but append a line feed to each text so that no word or line spans two texts."""
    return to_utf8_buffer(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else LETTER
    return DIGIT if character.isnumeric() else WHITE if character.isspace() else OTHER


_ASCII_CLASSES = bytes(
    _classify_character(chr(code)) if code < 0x80 else OTHER for code in range(256)
)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the Unicode class of the character that contains it."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points = distinct(code_points)
    class_lookup = np.array(
        [_classify_character(chr(code_point)) for code_point in unique_code_points],
        np.uint8,
    )
    classes[non_ascii_indices] = np.repeat(
        class_lookup[np.searchsorted(unique_code_points, code_points)],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes, followed by the total."""
    offsets = np.zeros(
        len(sizes) + 1, np.uint64 if sizes.dtype == np.uint64 else np.int64
    )
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def occurs_once(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur exactly once."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_unique = np.empty(len(values), bool)
    is_unique[order] = is_run_start & np.roll(is_run_start, -1)
    return is_unique


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)[
        np.repeat(starts, block_counts) + block_offsets
    ]
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    prefix_sums = sizes_to_offsets(
        splitmix64(blocks + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE))
    )
    return np.diff(prefix_sums[sizes_to_offsets(block_counts)])


class RollingHash:
    """Constant-time Karp-Rabin hashing of any window in a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = sizes_to_offsets(
            values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        )
        self._unshift = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the given windows. Equal windows have equal hashes regardless of position or source sequence."""
        return splitmix64(
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts]
        )


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Those of text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Hash the words in the output of ``to_terminated_utf8_buffer``, given a mask of the word bytes."""
        starts, ends = find_true_runs(word_mask)
        return cls(hash_bytes(data, starts, ends), np.searchsorted(starts, offsets))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Words":
        """Split the texts on whitespace and hash each word."""
        data, offsets = to_terminated_utf8_buffer(texts)
        return cls.of_bytes(data, offsets, non_whitespace_mask(data))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rolling(self) -> RollingHash:
        """A rolling hash over these words, for hashing n-grams."""
        return RollingHash(self.hashes)

    def in_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start in ``hashes`` of every sliding window of ``length`` words within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )
