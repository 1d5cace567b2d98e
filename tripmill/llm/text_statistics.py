"""Per-document character, word and repetition counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmill.llm.arrays import (
    CAPITAL,
    DIGIT,
    OTHER,
    Words,
    character_classes,
    hash_bytes,
    occurs_once,
    non_whitespace_mask,
    splitmix64,
    to_terminated_utf8_buffer,
    find_true_runs,
)
from tripmill.llm.workers import map_texts

# Characters that are typical of markup, tables and spam rather than of prose.
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

_REPEAT_NGRAM_SIZE = 3


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the following counts. Characters are counted as code points.

    - ``n_words`` and ``word_chars``: words and the characters in them.
    - ``n_symbols`` (characters in ``SYMBOLS``), ``n_capitals``, ``n_digits`` and ``n_punctuation`` (everything
      except letters, digits and whitespace).
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any occurrence of a word trigram that is repeated within the text.
    """
    counts_ddl = ", ".join(f"{name} bigint" for name in STATISTICS)
    return map_texts(
        texts,
        _compute_chunk_statistics,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {counts_ddl}",
    )


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = to_terminated_utf8_buffer(chunk["text"])
    in_word = non_whitespace_mask(data)
    classes = character_classes(data)
    is_char_start = data & 0xC0 != 0x80
    words = Words.of_bytes(data, offsets, in_word)

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            mask & is_char_start, offsets[:-1], dtype=np.int32
        ).astype(np.int64)

    n_lines, n_distinct_lines = _count_lines(data, offsets, in_word)
    counts = {
        "n_words": words.counts,
        "word_chars": count_chars(in_word),
        "n_symbols": count_chars(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_capitals": count_chars(classes == CAPITAL),
        "n_digits": count_chars(classes == DIGIT),
        "n_punctuation": count_chars(classes == OTHER),
    }
    return pa.record_batch(
        {name: chunk[name] for name in chunk.column_names if name != "text"} | counts
    )


def _per_document_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index, so keys match only for equal hashes within the same document."""
    return hashes + splitmix64(rows.view(np.uint64))


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per document."""
    starts, ends = find_true_runs(data != ord("\n"))
    has_word = np.logical_or.reduceat(in_word, starts)
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(offsets, starts, "right") - 1
    _, unique_idx = np.unique(
        _per_document_keys(hash_bytes(data, starts, ends), rows), return_index=True
    )
    return np.bincount(rows, minlength=len(offsets) - 1), np.bincount(
        rows[unique_idx], minlength=len(offsets) - 1
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    rows, starts = words.windows(_REPEAT_NGRAM_SIZE)
    repeated_starts = starts[
        ~occurs_once(
            _per_document_keys(words.rolling.of(starts, _REPEAT_NGRAM_SIZE), rows)
        )
    ]
    is_covered = np.zeros(len(words.hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.offsets))
