"""Test source mixing: targets against iterative redistribution, exact quotas, and the splitting tree's distribution."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_edge_cases,
    generate_text,
    split_words,
    table,
)
from tripmill.llm.mixing import assign_round_robin_weights, plan_mix
from tripmill.llm.splitting_tree import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    split_quotas,
)
from tripmill.sources.literals import create_literal_df

DOC_COUNTS_BY_SOURCE = {"Z": 150, "a": 2, "b": 14, "c": 30, "é": 40, None: 5}
ROWS = [
    (doc_id, generate_text(random.Random(doc_id).randint(1, 80), doc_id), "en", source)
    for doc_id, source in enumerate(Counter(DOC_COUNTS_BY_SOURCE).elements())
]
ROWS += [
    (1000 + i, text, None, "c")
    for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(3000, 0)])
]
ROWS += [(2000, None, None, "😀 no words")]
SOURCE_BY_DOC_ID = {row[0]: row[3] for row in ROWS}


def reference_targets():
    sources = [*sorted(set(SOURCE_BY_DOC_ID.values()) - {None}), None]
    sizes = {
        source: sum(len(split_words(row[1])) for row in ROWS if row[3] == source)
        for source in sources
    }
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in uncapped.items()
            if scale * weight > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def count_words_by_source(draws_df):
    word_counts = Counter()
    for doc_id, n_words in collect_rows(draws_df.select("doc_id", "words")):
        word_counts[SOURCE_BY_DOC_ID[doc_id]] += n_words
    return word_counts


@pytest.fixture(scope="module")
def mix(spark):
    docs = add_edge_cases(table(spark, ROWS))
    return plan_mix(
        docs, assign_round_robin_weights(docs), block_words=100, min_shards=3
    )


def test_source_word_counts_match_capped_targets(mix):
    targets = reference_targets()
    assert dict(collect_rows(mix.sizes.select("source", "target"))) == pytest.approx(
        targets
    )
    assert count_words_by_source(mix.draws) == Counter(
        {source: math.floor(target + 0.5) for source, target in targets.items()}
    )
    draws = collect_rows(mix.draws.select("doc_id", "epoch"))
    assert len(set(draws)) == len(draws) and {epoch for _, epoch in draws} == {0, 1, 2}


def test_documents_follow_the_plan_in_shuffled_order(mix):
    texts = {row[0]: row[1] for row in ROWS}
    plan = sorted(
        collect_rows(mix.draws.select("shard", "position", "doc_id", "words"))
    )
    expected = [
        (shard, doc_id, split_words(texts[doc_id])[:n_words], "mine")
        for shard, _, doc_id, n_words in plan
    ]
    mixed_rows = collect_rows(
        mix.documents().select("shard", "doc_id", "text", "words")
    )
    assert [
        (shard, doc_id, split_words(text), passthrough)
        for shard, doc_id, text, passthrough in mixed_rows
    ] == expected
    assert len({SOURCE_BY_DOC_ID[doc_id] for _, doc_id, _, _ in mixed_rows[:15]}) > 2


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, as_if_large):
    docs = table(spark, reversed(ROWS)).repartition(5)
    same_seed_mix, other_seed_mix = (
        plan_mix(
            docs,
            assign_round_robin_weights(docs),
            block_words=100,
            min_shards=3,
            seed=seed,
        )
        for seed in (0, 1)
    )
    assert_same_rows(collect_rows(same_seed_mix.draws), collect_rows(mix.draws))
    assert set(collect_rows(other_seed_mix.draws.select("doc_id"))) != set(
        collect_rows(mix.draws.select("doc_id"))
    )


def test_whole_document_mix_is_within_half_a_document_of_weighted_targets(spark):
    weights = [
        ("Z", 1.0),
        ("é", 1.0),
        ("é", 2.0),
        ("a", 0.0),
        ("b", math.nan),
        ("c", None),
        ("absent", 5.0),
    ]
    weights = create_literal_df(spark, weights, "source string, weight double")
    draws_df = plan_mix(
        table(spark, ROWS), weights, total_words=4000, whole_documents=True
    ).draws
    assert dict(count_words_by_source(draws_df)) == pytest.approx(
        {"Z": 1000, "é": 3000}, abs=40
    )
    assert draws_df.filter("words <> size").isEmpty()


@pytest.mark.parametrize("shards", [1, 77])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {1: 5000, 2: 1, 3: 0, 4: 333, 5: 2500}
    total = sum(quotas.values())
    sources_df = create_literal_df(
        spark, list(quotas.items()), "source_id int, blocks bigint"
    )
    shard_sizes, assigned_blocks = Counter(), []
    for shard, source, first_block, n_blocks in collect_rows(
        split_quotas(sources_df, total, shards, seed=1)
    ):
        shard_sizes[shard] += n_blocks
        assigned_blocks += [
            (source, block) for block in range(first_block, first_block + n_blocks)
        ]
        assert abs(n_blocks - quotas[source] / shards) < 25
    assert sorted(assigned_blocks) == [
        (source, block) for source, quota in quotas.items() for block in range(quota)
    ]
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sizes, trials = [3, 5, 2], 20_000
    sample_col = sample_multivariate_hypergeometric(
        F.lit(sizes), F.lit(10), F.lit(6), F.col("id")
    )
    outcomes = collect_rows(spark.range(trials).groupBy(sample_col).count())
    probabilities = [
        math.prod(map(math.comb, sizes, counts)) / math.comb(10, 6)
        for counts, _ in outcomes
    ]
    assert sum(probabilities) == pytest.approx(1)
    for (_, observed), probability in zip(outcomes, probabilities):
        assert abs(observed - trials * probability) < 4 * math.sqrt(
            trials * probability
        )


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    sample_col = sample_hypergeometric(
        F.lit(10**10), F.lit(10**5), F.lit(5 * 10**9), F.col("id")
    )
    counts = np.array(collect_rows(spark.range(400).select(sample_col)))
    assert counts.mean() == pytest.approx(
        50_000, abs=30
    ) and counts.std() == pytest.approx(158, rel=0.15)


def test_null_type_source_column_is_treated_as_one_source(spark):
    docs = table(spark, [(1, "a b", None, None), (2, "c", None, None)]).withColumn(
        "source", F.lit(None)
    )
    assert_same_rows(
        collect_rows(
            plan_mix(docs, assign_round_robin_weights(docs)).draws.select(
                "doc_id", "words"
            )
        ),
        [(1, 2), (2, 1)],
    )


def test_empty_input_returns_no_rows(no_documents):
    mix = plan_mix(no_documents, assign_round_robin_weights(no_documents))
    assert mix.sizes.collect() == mix.documents().collect() == []
