"""Tests for the corpus queries and pipeline on the sample tables."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_matches_sql, collect_rows, sample_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tripmill.llm import queries, sql
from tripmill.scratch import materialize
from tripmill.sources.literals import create_literal_df
from tripmill.sources.tables import read_table

SQL_BY_QUERY = {
    queries.line_dedup: sql.LINE_DEDUP,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.jaccard_components: sql.JACCARD_COMPONENTS,
}


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return collect_by_id(read_table(spark, data_dir, "documents"), "text")


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


def test_quality_filter_agrees_with_held_out_labels(spark, data_dir):
    labeled_df = queries.quality_outliers(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_df = (
        labeled_df.filter("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    retention_by_label = dict(collect_rows(retention_df))
    assert retention_by_label[1] > 0.98 and retention_by_label[0] < 0.1


def test_documents_containing_benchmark_items_are_flagged(spark, data_dir, texts):
    items = [
        text
        for (text,) in collect_rows(
            read_table(spark, data_dir, "benchmark").select("text")
        )
    ]
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    results = collect_by_id(
        queries.benchmark_contamination(spark, data_dir), "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in results.items() if contaminated}
    assert (
        set(results) == set(texts)
        and exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


def test_licence_scan_detects_licence_families(spark, data_dir, texts):
    phrases = {
        "apache": "Licensed under the Apache License, Version 2.0.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "gpl": "licensed under the GNU General Public License, version 3.",
        "mit": "Released under the MIT License.",
        "proprietary": "All rights reserved.",
    }
    expected = {
        (doc_id, family)
        for doc_id, text in texts.items()
        for family, phrase in phrases.items()
        if phrase in text
    }
    actual = set(
        collect_rows(
            queries.licence_scan(spark, data_dir).selectExpr(
                "doc_id", "explode(families)"
            )
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)


def test_source_mix_samples_each_source_to_target_size(spark, data_dir, texts):
    mixed_df = materialize(queries.source_mix(spark, data_dir))
    assert (
        set(collect_by_id(mixed_df, "taken")) == set(texts)
        and mixed_df.filter("taken > 3 * size").isEmpty()
    )
    source_totals = collect_rows(
        mixed_df.groupBy("source", "target", "source_size").sum("taken", "size")
    )
    assert all(
        abs(taken - target) <= 0.5 and size == source_size
        for _, target, source_size, taken, size in source_totals
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, tokenizer_file):
    benchmark_item = generate_text(30, "item")
    create_literal_df(
        spark, [(1, benchmark_item)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = {doc_id: generate_text(100 + doc_id, doc_id) for doc_id in range(80)}
    low_quality = dict(
        enumerate([generate_text(99, "loud").upper(), *EDGE_CASE_TEXTS], 100)
    )
    duplicates = {200: clean[5], 201: replace_random_words(clean[70], 1, 0)}
    contaminated = {300: f"{generate_text(70, 300)} {benchmark_item}"}
    texts = clean | low_quality | duplicates | contaminated
    docs = add_edge_cases(
        table(
            spark,
            [(doc_id, text, "en", "ab"[doc_id < 20]) for doc_id, text in texts.items()],
        )
    )
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs)

    ids = [
        sorted(doc_id for (doc_id,) in collect_rows(result.select("doc_id").dropna()))
        for result in results
    ]
    assert all(result.columns == columns for result in results[:-1])
    assert ids[:3] == [
        sorted(clean | duplicates | contaminated),
        sorted(clean | contaminated),
        sorted(clean),
    ]
    assert (
        ids[3] == ids[4]
        and ids[3][:60] == sorted([*range(20)] * 3)
        and set(ids[3]) < set(clean)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, checksum in collect_rows(docs.select("doc_id", "ids_crc32")):
        assert checksum == zlib.crc32(
            np.array([*tokenizer.encode(texts[doc_id]).ids, 0], "<u4")
        )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_df(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
