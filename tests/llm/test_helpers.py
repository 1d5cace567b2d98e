"""Test the helpers shared by the text operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import collect_by_id, documents, split_words, table
from tripmill.llm import documents as shared
from tripmill.llm.arrays import LETTER, Words, character_classes
from tripmill.llm.components import find_connected_components
from tripmill.llm.spans import merge_spans
from tripmill.llm.workers import BATCH_BYTES, python_steps, text_chunks
from tripmill.scratch import materialize
from tripmill.sources.literals import create_literal_df


@settings(deadline=None)
@given(st.lists(st.text("ab \n\x00é😀", max_size=40), min_size=1, max_size=6))
def test_word_and_bigram_hashes_match_iff_values_are_equal(texts):
    words = Words.of_texts(pa.array(["sliced off", *texts])[1:])
    words_by_doc = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in words_by_doc]
    bigrams = [
        bigram for doc_words in words_by_doc for bigram in zip(doc_words, doc_words[1:])
    ]
    for values, hashes in (
        (sum(words_by_doc, []), words.hashes),
        (bigrams, words.rolling.of(words.windows(2)[1], 2)),
    ):
        assert (
            len(set(values))
            == len(set(hashes))
            == len(set(zip(values, hashes, strict=True)))
        )


@settings(deadline=None)
@given(st.text())
def test_utf8_bytes_inherit_character_class(text):
    classes = character_classes(np.frombuffer(text.encode(), np.uint8))
    assert (classes >= LETTER).tolist() == [
        char.isalpha() for char in text for _ in char.encode()
    ]


def test_chunks_are_bounded_without_splitting_long_texts():
    texts = ["a" * 3, "b" * 25, "", "c" * 4, "d" * 9]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in text_chunks([batch[:0], batch], chunk_bytes=10)
    ]
    assert sum(chunks, []) == texts and all(
        chunk and len("".join(chunk[1:])) <= 10 for chunk in chunks
    )


def test_python_steps_limits_arrow_batch_size(spark):
    texts_df = spark.range(20_000, numPartitions=1).selectExpr("lpad(id, 1000) AS text")
    sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    with python_steps(spark) as materialize_step:
        assert max(collect_rows(materialize_step(sizes_df))) < (1.1 * BATCH_BYTES,)


def test_deduplicate_by_id_keeps_one_row_per_id_and_all_null_ids(spark):
    rows = [
        (1, "b", "en", "s"),
        (1, "a", "fr", "s"),
        (2, "c", None, None),
        *[(None, "d", None, None)] * 2,
    ]
    assert_same_rows(
        collect_rows(shared.deduplicate_by_id(table(spark, rows + rows[:3]))), rows[1:]
    )


@pytest.mark.parametrize("limit", [10, 1000])
def test_findings_are_broadcast_only_within_the_size_limit(
    spark, monkeypatch, configure, capsys, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(shared, "BROADCAST_BYTES", limit)
    findings_df = materialize(
        create_literal_df(spark, [(1, "new")], "doc_id bigint, lang string")
    )
    joined_df = shared.join_findings(documents(spark, {1: "a", 2: "b"}), findings_df)
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (limit == 1000)
    assert collect_by_id(joined_df, "lang") == {1: "new", 2: None}


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    spans = [
        (1, 0, 9),
        (1, 2, 3),
        (1, 2, 3),
        (1, 5, 6),
        (1, 9, 10),
        (1, 11, 12),
        (2, 4, 5),
    ]
    merged_df = merge_spans(
        create_literal_df(spark, spans, "doc_id bigint, start int, end int"), "spans"
    )
    assert collect_by_id(merged_df, "spans") == {1: [(0, 10), (11, 12)], 2: [(4, 5)]}


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 150)],
        (500, 500),
    ]
    roots_df = find_connected_components(
        create_literal_df(spark, edges, "doc_id bigint, other_id bigint"), materialize
    )
    assert collect_by_id(roots_df, "root") == dict.fromkeys(
        range(-19, 40), -20
    ) | dict.fromkeys([*range(101, 150), 199], 100)
