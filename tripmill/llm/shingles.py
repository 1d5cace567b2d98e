"""Build the document-by-shingle incidence matrix, and count the word shingles exclusive to each document."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    Words,
    distinct,
    occurs_once,
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
    splitmix64,
)
from tripmill.llm.workers import map_texts
from tripmill.session import get_shuffle_partitions

# Number of matrix entries that one task sorts at a time, at 12 bytes each.
ENTRIES_PER_TASK = 2_000_000

# Use larger chunks than the default to pack more entries into each shuffled row.
_SHUFFLE_CHUNK_BYTES = 3 * 1024 * 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words. A text with no words
    yields none.
    """
    words = Words.of_texts(pc.ascii_lower(texts))
    shingle_lengths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_lengths + 1
    hashes = words.rolling.of(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )
    return [
        distinct(doc_hashes)
        for doc_hashes in np.split(hashes, sizes_to_offsets(shingle_counts)[1:-1])
    ]


def compute_shingle_digests(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``n_shingles`` and a 128-bit ``digest`` of its shingle set."""

    def digest_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hash_sets = shingle_sets(chunk["text"], shingle_words)
        digests = [xxhash.xxh3_128_digest(doc_hashes) for doc_hashes in hash_sets]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": list(map(len, hash_sets)),
                "digest": digests,
            }
        )

    return map_texts(
        texts, digest_chunk, "doc_id bigint, n_shingles bigint, digest binary"
    )


def build_shingle_matrix(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with a ``shingles`` array of shingle hashes."""

    def shingle_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hash_sets = [
            doc_hashes.view(np.int64)
            for doc_hashes in shingle_sets(chunk["text"], shingle_words)
        ]
        return chunk.drop_columns("text").append_column(
            "shingles", pa.array(hash_sets, pa.list_(pa.int64()))
        )

    return map_texts(
        texts,
        shingle_chunk,
        f"{texts.drop('text').schema.toNullable().toDDL()}, shingles array<bigint>",
    )


def count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, share: float, num_entries: int
) -> DataFrame:
    """Return ``n_private`` per ``doc_id``: a lower bound on the number of shingles found in no other document.

    A missing row means 0. The bound counts only the fraction ``share`` of matrix columns with the smallest hashes;
    ``num_entries`` is the size of the full matrix. Entries are shuffled in packed column blocks, one block per
    task. Each chunk of texts emits at most two entries per column, enough to show that the shingle is shared, so
    frequent shingles do not cause skew.
    """
    blocks = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(num_entries * share / ENTRIES_PER_TASK),
    )
    partition_chunk = partial(
        _partition_shingles, shingle_words=shingle_words, share=share, blocks=blocks
    )
    return (
        map_texts(
            texts,
            partition_chunk,
            "block int, column array<int>, doc_id array<bigint>",
            _SHUFFLE_CHUNK_BYTES,
        )
        .repartitionById(blocks, "block")
        .mapInArrow(
            partial(_count_exclusive, blocks=blocks),
            "block int, doc_id array<bigint>, count array<int>",
        )
        .repartitionById(blocks, "block")
        .mapInArrow(_sum_counts, "doc_id bigint, n_private bigint")
    )


def _pack_blocks(blocks: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each run of equal ids in ``blocks`` into one row, with an array of values per column."""
    run_starts = np.flatnonzero(run_start_mask(blocks))
    offsets = np.append(run_starts, len(blocks)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"block": blocks[run_starts].astype(np.int32), **list_columns}
    )


def _unpack_column(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([batch[name].flatten().to_numpy() for batch in batches])


def _partition_shingles(
    chunk: pa.RecordBatch, shingle_words: int, share: float, blocks: int
) -> pa.RecordBatch:
    hash_sets = shingle_sets(chunk["text"], shingle_words)
    hashes = np.concatenate(hash_sets)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, hash_sets)))
    hash_threshold = max(math.ceil(share * 2**32), 1)
    indices = np.flatnonzero(hashes >> 32 < hash_threshold)
    indices = indices[np.argsort(hashes[indices])]
    is_run_start = run_start_mask(hashes[indices])
    indices = indices[is_run_start | np.roll(is_run_start, 1)]
    # The low bits identify the column within a block. A hash collision can only lower the bound.
    hashes = hashes[indices]
    return _pack_blocks(
        (hashes >> 32) * blocks // hash_threshold,
        column=hashes.astype(np.int32),
        doc_id=doc_ids[indices],
    )


def _count_exclusive(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        doc_ids = _unpack_column(batches, "doc_id")[
            occurs_once(_unpack_column(batches, "column"))
        ]
        doc_ids, counts = np.unique(doc_ids, return_counts=True)
        partition_ids = splitmix64(doc_ids.view(np.uint64)) % blocks
        order = np.argsort(partition_ids, kind="stable")
        yield _pack_blocks(
            partition_ids[order],
            doc_id=doc_ids[order],
            count=counts[order].astype(np.int32),
        )


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        doc_ids, inverse_indices = np.unique(
            _unpack_column(batches, "doc_id"), return_inverse=True
        )
        totals = np.bincount(inverse_indices, _unpack_column(batches, "count")).astype(
            np.int64
        )
        yield pa.record_batch({"doc_id": doc_ids, "n_private": totals})
