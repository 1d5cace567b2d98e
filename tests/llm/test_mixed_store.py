"""Test that a token store can preserve the shuffled order of a source mix."""

from tests.comparison import collect_rows
from tests.llm.corpus import generate_text, table
from tripmill.llm.mixing import assign_round_robin_weights, plan_mix
from tripmill.llm.token_store import read_token_store, write_token_store
from tripmill.scratch import materialize


def test_stores_tokens_in_sampling_order(spark, tmp_path, tokenizer_file):
    docs = table(
        spark,
        [
            (doc_id, generate_text(20 + doc_id, doc_id), "en", "ab"[doc_id < 15])
            for doc_id in range(60)
        ],
    )
    mix = plan_mix(docs, assign_round_robin_weights(docs), block_words=50)
    mixed_df = materialize(mix.documents(position_column="position"))
    write_token_store(
        mixed_df, str(tmp_path), tokenizer_file, order_by=["shard", "position"]
    )

    stored_rows = sorted(
        collect_rows(
            read_token_store(spark, str(tmp_path)).select("start", "n_tokens", "doc_id")
        )
    )
    sampled_ids = [
        doc_id
        for _, _, doc_id in sorted(
            collect_rows(mix.draws.select("shard", "position", "doc_id"))
        )
    ]
    assert (
        [doc_id for _, _, doc_id in stored_rows] == sampled_ids != sorted(sampled_ids)
    )
    assert [start for start, _, _ in stored_rows] == [
        0,
        *(start + n_tokens for start, n_tokens, _ in stored_rows[:-1]),
    ]
