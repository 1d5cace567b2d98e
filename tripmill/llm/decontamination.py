"""Detect benchmark contamination with greedy string tiling, which also matches items whose parts were reordered."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.functions.columns import integer_divide
from tripmill.llm.arrays import (
    DIGIT,
    RollingHash,
    Words,
    character_classes,
    distinct,
    run_start_mask,
    concat_ranges,
    to_terminated_utf8_buffer,
)
from tripmill.llm.documents import (
    select_texts_with_id,
    deduplicate_by_id,
    sanitized_text,
    exclude_documents,
)
from tripmill.llm.tiling import tiles_at_seeds
from tripmill.llm.workers import map_texts, python_steps
from tripmill.operators.combine import union_all
from tripmill.operators.ordered import running_sum, with_running_aggregates
from tripmill.scratch import materialize

_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each benchmark item found in a document.

    Tokens are lowercased alphanumeric sequences. Tiles are matching spans of at least ``min_match`` tokens that do
    not overlap in either text. They are selected longest first, with ties broken by earliest position in the item
    and then in the document. ``coverage`` is the fraction of the item covered by tiles; only matches that reach
    ``min_coverage`` are returned.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts that are null, empty or shorter than
    ``min_match`` tokens never match. Items are deduplicated, as are rows with the same ``doc_id``. Documents with a
    null id are skipped and other columns are ignored. The result is empty if either input is empty.

    The documents are not shuffled. The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item,
    and the corpus is scanned once per block.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs at least one token, and the coverage must lie above 0 and at most at 1"
        )
    spark = docs.sparkSession
    texts = select_texts_with_id(deduplicate_by_id(docs))
    with python_steps(spark) as step:
        items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
        # An item's end byte offset in the benchmark serves as its surrogate key and determines its block.
        items = step(
            with_running_aggregates(
                items,
                [],
                ["item_id", "text"],
                item=running_sum(F.octet_length("text") + 1),
            )
        )
        matches = []
        for block_id in range(
            (items.agg(F.max("item")).first()[0] or 0) // block_bytes + 1
        ):
            block_items = (
                items.where(integer_divide("item", block_bytes) == block_id)
                .select("item", "text")
                .toArrow()
            )
            index = spark.sparkContext.broadcast(_SeedIndex.of(block_items, min_match))
            match_fn = partial(_match_chunk, index=index, min_coverage=min_coverage)
            matches.append(
                step(map_texts(texts, match_fn, from_arrow_schema(_MATCHES_SCHEMA)))
            )
            index.destroy()
        with_item_ids = union_all(matches).join(items.select("item", "item_id"), "item")
        return materialize(
            with_item_ids.select("doc_id", "item_id", "coverage", "tiles")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Deduplicate by id and drop documents flagged by ``find_contamination``. Rows with a null id are kept."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_contamination(docs, benchmark, min_match, min_coverage)
    )


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = to_terminated_utf8_buffer(pc.utf8_lower(texts))
    return Words.of_bytes(data, offsets, character_classes(data) >= DIGIT)


@dataclass(frozen=True)
class _SeedIndex:
    """Index of the seeds (n-grams of ``min_match`` tokens) in a block of benchmark items, sorted by hash."""

    min_match: int
    items: np.ndarray
    tokens: Words
    seeds: np.ndarray
    starts: np.ndarray
    low_bits_seen: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, min_match: int) -> "_SeedIndex":
        tokens = _tokenize(block["text"].combine_chunks())
        _, starts = tokens.windows(min_match)
        seeds = RollingHash(tokens.hashes).of(starts, min_match)
        prefilter = np.zeros(max(1 << 20, 8 << len(seeds).bit_length()), bool)
        prefilter[seeds & (len(prefilter) - 1)] = True
        order = np.argsort(seeds)
        return cls(
            min_match,
            block["item"].to_numpy(),
            tokens,
            seeds[order],
            starts[order],
            prefilter,
        )

    def shared_seeds(
        self, doc_tokens: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row index, sorted matching seeds and their token offsets for each document with an index hit."""
        rows, starts = doc_tokens.windows(self.min_match)
        seeds = doc_tokens.rolling.of(starts, self.min_match)
        hits = np.flatnonzero(
            self.low_bits_seen[seeds.view(np.int64) & (len(self.low_bits_seen) - 1)]
        )
        hits = hits[
            self.seeds.take(np.searchsorted(self.seeds, seeds[hits]), mode="clip")
            == seeds[hits]
        ]
        group_starts = np.flatnonzero(run_start_mask(rows[hits]))
        for row, doc_hits in zip(
            rows[hits[group_starts]], np.split(hits, group_starts[1:])
        ):
            sorted_hits = doc_hits[np.argsort(seeds[doc_hits])]
            yield row, seeds[sorted_hits], starts[sorted_hits] - doc_tokens.offsets[row]

    def candidates(
        self, seeds: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each item whose seed coverage reaches ``min_coverage``, along with its matching seeds.

        Seed coverage is an upper bound on tile coverage, so no match is missed.
        """
        entries = _find_positions(seeds, self.seeds)
        entries = entries[np.argsort(self.starts[entries])]
        starts = self.starts[entries]
        items = np.searchsorted(self.tokens.offsets, starts, "right") - 1
        group_starts = np.flatnonzero(run_start_mask(items))
        n_covered = np.add.reduceat(
            np.minimum(np.diff(starts, prepend=-self.min_match), self.min_match),
            group_starts,
        )
        is_candidate = (
            n_covered / self.tokens.counts[items[group_starts]] >= min_coverage
        )
        for start, end in zip(
            group_starts[is_candidate],
            np.append(group_starts[1:], len(items))[is_candidate],
        ):
            yield items[start], self.seeds[entries[start:end]]


def _find_positions(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return all indices of ``sorted_values`` whose value is in ``targets``."""
    targets = distinct(targets)
    starts = np.searchsorted(sorted_values, targets)
    ends = np.searchsorted(sorted_values, targets, "right")
    return concat_ranges(starts, ends - starts)


def _match_chunk(
    chunk: pa.RecordBatch, index: Broadcast, min_coverage: float
) -> pa.RecordBatch:
    seed_index: _SeedIndex = index.value
    doc_tokens = _tokenize(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    matches = []
    for row, seeds, starts in seed_index.shared_seeds(doc_tokens):
        for item, item_seeds in seed_index.candidates(seeds, min_coverage):
            seed_starts = starts[_find_positions(item_seeds, seeds)]
            tiles = tiles_at_seeds(
                seed_index.tokens.in_text(item),
                doc_tokens.in_text(row),
                seed_starts,
                seed_index.min_match,
            )
            coverage = (
                sum(tile.length for tile in tiles) / seed_index.tokens.counts[item]
            )
            if coverage >= min_coverage:
                matches.append(
                    {
                        "doc_id": doc_ids[row],
                        "item": seed_index.items[item],
                        "coverage": coverage,
                        "tiles": tiles,
                    }
                )
    return pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)
