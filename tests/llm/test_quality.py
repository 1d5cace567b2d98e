"""Tests for text statistics (vs. plain Python), the MCD estimate (vs. brute force) and filtering of synthetic junk."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    split_words,
    table,
)
from tripmill.llm.covariance import chi_square_quantile, fit_mcd
from tripmill.llm.quality import drop_low_quality, evaluate_quality
from tripmill.scratch import materialize
from tripmill.sources.literals import create_literal_df


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_and_base_rules_match_reference_on_edge_cases(spark):
    repeated_line = generate_text(25, "half")
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a\n \na\n \na \na\r\n#*$%&|<>!",
        generate_text(49, 1),
        generate_text(50, 1),
        generate_text(200_000, 2),
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                f"{repeated_line}\n{generate_text(50, 3)}\n{repeated_line}",
                f"{repeated_line}\n{generate_text(49, 3)}\n{repeated_line}",
            ]
        )
    )
    quality_df = evaluate_quality(add_edge_cases(documents(spark, texts)))
    stats = collect_by_id(
        quality_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert stats == {
        doc_id: reference_statistics(text) for doc_id, text in texts.items()
    }
    assert quality_df.filter("kept = base_failed OR cohort IS NOT NULL").isEmpty()


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(0.5, 2),
        chi_square_quantile(0.975, 7),
        chi_square_quantile(0.999, 1),
    ]
    assert actual == pytest.approx([1.386, 16.013, 10.828], abs=1e-3)


def test_mcd_matches_brute_force_and_is_robust_to_outliers(spark, as_if_large):
    rng = np.random.default_rng(5)
    small_sample = np.vstack([rng.normal(0, 30, (9, 2)), rng.normal(600, 200, (6, 2))])
    covariance = np.array([[900.0, 500.0], [500.0, 400.0]])
    normal_sample = rng.multivariate_normal([100, -50], covariance, 6000)
    cohorts = {
        "few": small_sample,
        "normal": normal_sample,
        "spoiled": np.vstack([normal_sample, rng.normal([0, 300], 60, (3000, 2))]),
    }
    rows = [
        (name, vector)
        for name, vectors in cohorts.items()
        for vector in vectors.tolist()
    ]
    vectors_df = materialize(
        create_literal_df(spark, rows, "cohort string, vector array<double>")
    )
    estimates = {
        row.cohort: row for row in fit_mcd(vectors_df, 2, 0.6, materialize).collect()
    }

    best_subset = min(
        combinations(small_sample, 9),
        key=lambda subset: np.linalg.det(np.cov(np.array(subset).T)),
    )
    assert estimates["few"].centre == pytest.approx(np.mean(best_subset, axis=0))
    assert estimates["spoiled"].centre == pytest.approx([100, -50], abs=3)
    whitening = np.reshape(estimates["normal"].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_tabular_text(seed):
        return generate_text(120, seed).replace(" ", " | ")

    rows = [
        (doc_id, generate_text(60 + 9 * doc_id, doc_id), "en", "news")
        for doc_id in range(70)
    ]
    rows += [
        (doc_id, generate_tabular_text(doc_id), None, "tables")
        for doc_id in range(100, 170)
    ]
    rows += [
        (200, generate_text(300, 200), "en", None),
        (201, generate_text(20_000, 201), "en", "news"),
    ]
    junk_texts = [
        generate_tabular_text(0),
        generate_text(100, 1).upper(),
        generate_text(100, 2).replace(" ", "$$$ "),
        " ".join(map(str, range(900, 999))),
    ]
    rows += [
        (doc_id, text, "en", "news")
        for doc_id, text in enumerate([*junk_texts, *[junk_texts[1]] * 200], 1000)
    ]
    rows += [
        (2000, generate_text(120, 2000), None, "tables"),
        (2001, junk_texts[2], "en", None),
    ]
    results = collect_by_id(evaluate_quality(table(spark, rows)), "kept", "cohort")
    assert {doc_id for doc_id, (kept, _) in results.items() if kept} == {
        row[0] for row in rows if row[0] < 1000
    }
    assert [results[doc_id][1] for doc_id in (0, 100, 200)] == [
        '["en","news"]',
        '[null,"tables"]',
        '["en"]',
    ]


def test_drop_low_quality_filters_rows_and_preserves_columns(spark):
    docs = add_edge_cases(
        documents(spark, {3: generate_text(80, 3), 6: "too short", 7: None})
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and set(
        collect_by_id(filtered_df, "text")
    ) == {3, None}


def test_empty_input_returns_no_rows(no_documents):
    assert evaluate_quality(no_documents).collect() == []
