"""Test greedy string tiling against a brute-force reference and on documents with injected benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
)
from tripmill.llm.arrays import splitmix64
from tripmill.llm.decontamination import drop_contaminated, find_contamination
from tripmill.llm.tiling import greedy_tiles, tiles_at_seeds
from tripmill.sources.literals import create_literal_df

tokens = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item, document, min_match):
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(document) - length + 1):
                ngram = item[item_start : item_start + length]
                if (
                    None not in ngram
                    and ngram == document[doc_start : doc_start + length]
                ):
                    item[item_start : item_start + length] = document[
                        doc_start : doc_start + length
                    ] = [None] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


@settings(deadline=None, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_tiles_match_brute_force_reference(item, document, min_match):
    hashed = [
        splitmix64(np.array(sequence, np.uint64)) for sequence in (item, document)
    ]
    ngrams = [
        item[start : start + min_match] for start in range(len(item) - min_match + 1)
    ]
    seeds = np.flatnonzero(
        [
            document[start : start + min_match] in ngrams
            for start in range(len(document))
        ]
    )
    expected = reference_tiles(item, document, min_match)
    assert (
        greedy_tiles(*hashed, min_match)
        == tiles_at_seeds(*hashed, seeds, min_match)
        == expected
    )


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("block_bytes", [300, 1_000_000])
def test_detects_injected_items_despite_reordering_case_and_punctuation(
    spark, block_bytes
):
    first_item = generate_text(40, "first")
    second_item = generate_text(20, "second")
    words = first_item.split()
    quarters = [" ".join(words[start : start + 10]) for start in (30, 10, 0, 20)]
    texts = [
        f"{generate_text(20_000, 1)} {first_item} {generate_text(50, 2)} {second_item}",
        " and meanwhile ".join(quarters),
        "“" + "”, “".join(words).upper() + "”",
        " ".join(words[:20]),
        " ".join(words[:19]),
        " ".join([quarters[0]] * 4),
        " ".join(reversed(words)),
        " ".join(
            " ".join(words[start : start + 4]) + " gap" for start in range(0, 24, 3)
        ),
        generate_text(500, "clean") + " too short",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    docs = add_edge_cases(documents(spark, dict(enumerate(texts))))
    matches_df = find_contamination(
        docs, make_benchmark(spark, items), block_bytes=block_bytes
    )
    expected = [(0, 1, 1.0), (0, None, 1.0), (1, 1, 1.0), (2, 1, 1.0), (3, 1, 0.5)]
    assert_same_rows(collect_rows(matches_df.drop("tiles")), expected)
    assert matches_df.filter("doc_id = 1").first().tiles == [
        (0, 24, 10),
        (10, 12, 10),
        (20, 36, 10),
        (30, 0, 10),
    ]


def test_drops_only_contaminated_documents(spark):
    item = generate_text(30, "item")
    docs = add_edge_cases(
        documents(spark, {3: f"see {item}", 6: generate_text(90, 6), 7: None})
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark, [(1, item)]))
    assert clean_df.columns == docs.columns and set(
        collect_by_id(clean_df, "text")
    ) == {6, 7, None}


def test_empty_corpus_or_benchmark_returns_no_rows(spark, no_documents):
    assert (
        find_contamination(
            no_documents, make_benchmark(spark, [(1, generate_text(9, 1))])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, {1: generate_text(9, 1)}), make_benchmark(spark, [])
        ).collect()
        == []
    )
