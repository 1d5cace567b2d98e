"""Test the blocked Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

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
from tripmill.llm import jaccard
from tripmill.llm.jaccard import drop_near_duplicates, jaccard_join


def brute_force_jaccard(texts, shingle_words, threshold_pct):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    link_counts = dict.fromkeys(texts, 0)
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts[left_id], link_counts[right_id] = (
                link_counts[left_id] + 1,
                link_counts[right_id] + 1,
            )
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in texts
    }


def assert_matches_reference(spark, texts, shingle_words, threshold_pct, **join_kwargs):
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    result = jaccard_join(
        add_edge_cases(documents(spark, texts)),
        shingle_words,
        threshold_pct / 100,
        **join_kwargs,
    )
    assert collect_by_id(
        result, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard(texts, shingle_words, threshold_pct)


def test_matches_reference_on_large_cluster_chain_boilerplate_and_edge_cases(
    spark, as_if_large
):
    cluster = [
        replace_random_words(generate_text(150, "hot"), seed % 5, seed)
        for seed in range(90)
    ]
    chain = [
        " ".join(generate_text(400, "chain").split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    boilerplate_texts = [
        f"{generate_text(100, 'frame')} {generate_text(n_words, n_words)}"
        for n_words in range(5, 45, 2)
    ]
    long_texts = [
        replace_random_words(generate_text(20_000, "long"), n_edits, n_edits)
        for n_edits in (0, 300, 900)
    ]
    short_texts = [
        "Short TEXT",
        "short\ntext",
        "É b",
        "é b",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g i j",
    ]
    assert_matches_reference(
        spark,
        [
            *cluster,
            *chain,
            *boilerplate_texts,
            *long_texts,
            *short_texts,
            *EDGE_CASE_TEXTS * 2,
        ],
        5,
        75,
        block_rows=8,
    )


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_matches_reference_on_small_sets_with_ties_at_threshold(spark, percent):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 11))) for _ in range(120)
    ]
    assert_matches_reference(spark, texts, 1, percent, block_entries=100)


@pytest.fixture
def multiplied_rows(monkeypatch):
    """Record the input row count of each ``_multiply_tiles`` call during a test."""
    row_counts = []
    multiply_tiles = jaccard._multiply_tiles

    def multiply_tiles_spy(routed_df, ratio):
        row_counts.append(routed_df.count())
        return multiply_tiles(routed_df, ratio)

    monkeypatch.setattr(jaccard, "_multiply_tiles", multiply_tiles_spy)
    return row_counts


def test_counts_dense_cluster_links_without_tile_multiplication(spark, multiplied_rows):
    texts = {
        seed: replace_random_words(generate_text(300, "tight"), 2, seed % 500)
        for seed in range(600)
    }
    result = jaccard_join(documents(spark, texts))
    assert collect_by_id(result, "component_id", "n_links") == dict.fromkeys(
        texts, (0, 599)
    )
    assert multiplied_rows == [0]


def test_connects_sparse_cluster_via_hub_without_tile_multiplication(
    spark, multiplied_rows
):
    texts = {
        seed: replace_random_words(
            generate_text(300, "loose"), 0 if seed == 77 else 7, seed
        )
        for seed in range(300)
    }
    result = jaccard_join(documents(spark, texts), block_rows=8, count_links=False)
    assert "n_links" not in result.columns and collect_by_id(
        result, "component_id"
    ) == dict.fromkeys(texts, 0)
    assert multiplied_rows == [0]


def test_components_only_mode_keeps_outgoing_links_far_from_hub(spark, as_if_large):
    words = generate_text(400, "drift").split()
    cluster = [
        replace_random_words(" ".join(words[100:250]), seed % 6, seed)
        for seed in range(80)
    ]
    shifted_texts = [
        " ".join(words[start : start + 150])
        for start in (40, 55, 70, 85, 115, 130, 145, 200, 215)
    ]
    texts = dict(enumerate([*shifted_texts, *cluster, *EDGE_CASE_TEXTS]))
    result = jaccard_join(
        add_edge_cases(documents(spark, texts)), block_rows=8, count_links=False
    )
    expected = {
        doc_id: stats[:2] for doc_id, stats in brute_force_jaccard(texts, 5, 75).items()
    }
    assert collect_by_id(result, "n_shingles", "component_id") == expected


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    original = generate_text(200, 1)
    docs = add_edge_cases(
        documents(
            spark,
            {
                3: original,
                4: replace_random_words(original, 2, 0),
                6: original,
                9: generate_text(200, 2),
                10: "",
            },
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_by_id(deduped_df, "text")
    ) == {3, 9, 10, None}


def test_empty_input_returns_no_rows(no_documents):
    assert jaccard_join(no_documents).collect() == []
