"""Tests that seed-and-extend deduplication removes the same words as a brute-force comparison of all windows."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tripmill.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(texts, min_words):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(min_words)
        }
        seen.update(windows)
        result[doc_id] = (
            [word for index, word in enumerate(words) if index not in removed_indices],
            len(words),
            len(removed_indices),
        )
    return result


def assert_matches_reference(spark, texts, min_words, **options):
    texts = dict(enumerate(texts, -5))
    deduplicated_df = remove_repeated_passages(
        add_edge_cases(documents(spark, texts)), min_words, **options
    )
    rows_by_id = collect_by_id(deduplicated_df, "text", "n_words", "n_removed")
    assert rows_by_id.pop(None) == (None, 0, 0)
    actual = {
        doc_id: (split_words(text), *counts)
        for doc_id, (text, *counts) in rows_by_id.items()
    }
    assert actual == reference_substring_dedup(texts, min_words)


def test_removes_50_word_duplicate_with_whitespace_but_keeps_49_words(spark):
    passage = generate_text(50, "shared")
    texts = {
        1: f"{passage} {passage}",
        2: " own\tstart\n" + passage.replace(" ", "\n ") + "  own end\n",
        3: passage.partition(" ")[2],
    }
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "text", "removed_words"
    ) == {
        1: (texts[1], []),
        2: (" own\tstart\nown end\n", [(2, 52)]),
        3: (texts[3], []),
    }


def test_matches_reference_on_near_duplicates_long_texts_and_edge_cases(
    spark, as_if_large
):
    near_duplicates = [generate_text(400, "ancestor")]
    for generation in range(25):
        near_duplicates.append(
            replace_random_words(
                random.Random(generation).choice(near_duplicates), 4, generation
            )
        )
    long_text = generate_text(20_000, "long")
    shared_quote_texts = [
        f"{generate_text(30, seed)} {generate_text(70, 'quoted')} {generate_text(seed, -seed)}"
        for seed in range(1, 30)
    ]
    repetitive_texts = ["x " * 70, "x " * 900]
    assert_matches_reference(
        spark,
        [
            *near_duplicates,
            *shared_quote_texts,
            long_text,
            replace_random_words(long_text, 100, 0),
            *repetitive_texts,
            *EDGE_CASE_TEXTS,
        ],
        50,
    )


@pytest.mark.parametrize(("min_words", "anchor_words"), [(9, 1), (9, 4), (1, 1)])
def test_matches_reference_on_small_vocabulary_with_ties_and_spurious_seeds(
    spark, min_words, anchor_words
):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    assert_matches_reference(spark, texts, min_words, anchor_words=anchor_words)


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
