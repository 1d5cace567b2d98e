"""Encode texts as serialized token ids with the ``tokenizers`` library.

A byte-level tokenizer pre-tokenizes text with a fixed regex and encodes each piece independently. Most pieces are
repeated words, so this module splits texts at boundaries where that regex always splits, caches the encoded
pieces, and calls the library only on cache misses. The ids are identical to those from encoding each full text.
"""

import json
import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmill.llm.arrays import (
    LETTER,
    WHITE,
    character_classes,
    sizes_to_offsets,
    to_utf8_buffer,
)

# Maximum pieces a worker caches between chunks. Arrow's hash table quadruples to 128 MB at 2 ** 20 entries.
PIECE_CACHE_SIZE = 750_000

# Uncached pieces are concatenated into runs and encoded in batches to bound the library's memory use and overhead.
_RUN_PIECES = 128
_BATCH_TEXTS = 64


class Encoder:
    """Encodes without special tokens, truncation or padding. Special-token strings are treated as ordinary text."""

    def __init__(self, definition: str) -> None:
        # A task has one core, but the library would otherwise start a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian unsigned 32-bit integers."""
        return _to_binary_array(*self._ids(texts))

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(batch, add_special_tokens=False)
            for batch in batched(texts.to_pylist(), _BATCH_TEXTS)
        )
        ids = [
            np.array(encoding.ids, "<u4") for encoding in chain.from_iterable(batches)
        ]
        return np.concatenate(ids), sizes_to_offsets(
            np.array([len(token_ids) for token_ids in ids])
        )


class PieceEncoder(Encoder):
    """An ``Encoder`` for plain byte-level BPE that caches the token ids of the most frequently used pieces."""

    def __init__(self, definition: str, capacity: int = PIECE_CACHE_SIZE) -> None:
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._capacity = capacity
        self._pieces = self._encodings = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether a tokenizer splits only by the byte-level regex and encodes every byte unmodified."""
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and model.get("type") == "BPE"
            and not any(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and all(character in model["vocab"] for character in ByteLevel.alphabet())
            and all(token["special"] for token in config.get("added_tokens", []))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        is_boundary = _split_boundary_mask(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, _to_binary_array(data, bounds)]
        ).dictionary_encode()
        cache_indices = dict_array.indices[n_cached:]
        if len(dict_array.dictionary) > n_cached:
            self._encodings = pa.concat_arrays(
                [self._encodings, self._encode_pieces(dict_array.dictionary[n_cached:])]
            )
            self._pieces = dict_array.dictionary
        serialized, serialized_offsets = to_utf8_buffer(
            self._encodings.take(cache_indices)
        )
        self._count_uses(cache_indices.to_numpy())
        return _to_binary_array(
            serialized, serialized_offsets[np.searchsorted(bounds, offsets)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode adjacent pieces together where the regex splits them anyway, then split the ids by byte offset."""
        data, offsets = to_utf8_buffer(pieces)
        is_run_boundary = ~_split_boundary_mask(data)[offsets]
        is_run_boundary[::_RUN_PIECES] = True
        ids, _ = self._ids(
            _to_binary_array(data, offsets[is_run_boundary]).cast(pa.large_string())
        )
        return _to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _count_uses(self, cache_indices: np.ndarray) -> None:
        """Update usage counts. If over capacity, evict the least frequently used pieces down to half capacity."""
        counts = np.bincount(cache_indices, minlength=len(self._pieces))
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if len(counts) > self._capacity:
            top_indices = np.argsort(-counts, kind="stable")[: self._capacity // 2]
            self._pieces, self._encodings = self._pieces.take(
                top_indices
            ), self._encodings.take(top_indices)
            self._uses = counts[top_indices] // 2


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in the same worker process."""
    return (
        PieceEncoder(definition)
        if PieceEncoder.suits(definition)
        else Encoder(definition)
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where the byte-level regex splits in any context.

    It always splits before ASCII whitespace that follows any other character, and before any ASCII character that
    ends a run of letters. The first and last offsets are never marked.
    """
    classes = character_classes(data)
    before, after = classes[:-1], classes[1:]
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = (data[1:] < 0x80) & (
        (before != WHITE) & (after == WHITE) | (before >= LETTER) & (after < LETTER)
    )
    return splits
