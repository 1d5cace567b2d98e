"""Tests that token ids match the tokenizers library on full texts and round-trip through the token store."""

import hashlib
import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, add_edge_cases, documents, generate_text
from tripmill.llm.token_store import read_token_store, write_token_store
from tripmill.llm.tokenizer import PieceEncoder, encoder_for

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003'.,-1²éß日😀\u0301",
    "'s",
    "'ll",
    "the",
    "A",
    "  ",
    "<|endoftext|>",
]


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids: bytes, dtype: str = "<u4") -> list[int]:
    return np.frombuffer(ids, dtype).tolist()


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    return make_reference_encoder(tokenizer_file)


@pytest.fixture(scope="module")
def forgetful(tokenizer_file):
    return PieceEncoder(Path(tokenizer_file).read_text(encoding="utf-8"), capacity=40)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_piece_encoding_matches_full_text_encoding(forgetful, encode, texts):
    assert [
        unpack_ids(ids) for ids in forgetful.encode(pa.array(texts)).to_pylist()
    ] == list(map(encode, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    path = Path(tokenizer_file).with_name("word_bpe_49k.json")
    texts = ["It's  a Test.\n", ""]
    encoded = encoder_for(path.read_text(encoding="utf-8")).encode(pa.array(texts))
    assert [unpack_ids(ids) for ids in encoded.to_pylist()] == list(
        map(make_reference_encoder(path), texts)
    )


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, "long"),
        "<|endoftext|>",
        *[generate_text(30, seed) for seed in range(600)],
    ]
    return add_edge_cases(
        documents(spark, {500 - index: text for index, text in enumerate(texts)})
    )


@pytest.fixture(scope="module")
def store(docs, tmp_path_factory, tokenizer_file):
    store_dir = tmp_path_factory.mktemp("tokens") / "my store"
    write_token_store(docs, str(store_dir), tokenizer_file, sample_documents=300)
    return store_dir


def test_all_rows_round_trip_in_doc_id_order(spark, docs, store, encode):
    rows = sorted(
        collect_rows(docs.select("doc_id", "text")),
        key=lambda row: (row[0] is not None, row[0]),
    )
    ids = [[*encode(text), 0] for _, text in rows]
    expected = list(
        zip(
            accumulate(map(len, ids), initial=0),
            (row[0] for row in rows),
            map(len, ids),
            ids,
        )
    )
    stored_rows = collect_rows(
        read_token_store(spark, str(store)).select("start", "doc_id", "n_tokens", "ids")
    )
    assert [
        (*metadata, unpack_ids(ids)) for *metadata, ids in sorted(stored_rows)
    ] == expected


def test_document_decompresses_from_byte_range_and_dictionary(store, encode):
    dictionary = (store / "dictionary").read_bytes()
    manifest = json.loads((store / "manifest.json").read_text())
    assert manifest["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()
    index = pq.read_table(store / "index").sort_by(
        [("shard", "ascending"), ("offset", "ascending")]
    )
    assert (
        index["start"].to_pylist() == sorted(index["start"].to_pylist())
        and len(set(index["shard"])) > 1
    )

    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    size_with_dict = 0
    size_without_dict = 0
    for entry in index.to_pylist()[1:200]:
        frame = (store / "shards" / entry["shard"]).read_bytes()[entry["offset"] :][
            : entry["length"]
        ]
        ids = decompressor.decompress(frame)
        assert unpack_ids(ids, "<u2") == [
            *encode(generate_text(30, 490 - entry["doc_id"])),
            0,
        ]
        size_with_dict = size_with_dict + len(frame)
        size_without_dict = size_without_dict + len(zstandard.compress(ids))
    assert size_with_dict < 0.8 * size_without_dict


def test_filtered_read_returns_matching_documents_and_ignores_orphaned_shard(
    spark, store, encode
):
    (store / "shards" / "part-00000000-lost.zst").write_text(
        "made-up damage: half a shard of a lost executor"
    )
    filtered_df = read_token_store(
        spark, str(store), where=F.col("doc_id").isin(1, 4, 5)
    ).select("doc_id", "ids")
    expected = {
        doc_id: [*encode(generate_text(30, 490 - doc_id)), 0] for doc_id in (1, 4, 5)
    }
    assert {
        doc_id: unpack_ids(ids) for doc_id, ids in collect_rows(filtered_df)
    } == expected


def test_supports_32_bit_ids_and_rejects_overwrite_and_dictionary_mismatch(
    spark, tmp_path, tokenizer_file, encode
):
    docs = documents(spark, {1: "one text"})
    store_dir = str(tmp_path)
    write_token_store(docs, store_dir, tokenizer_file, end_id=70_000)
    assert unpack_ids(read_token_store(spark, store_dir).first().ids) == [
        *encode("one text"),
        70_000,
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, store_dir, tokenizer_file)

    # Simulate corruption by flipping one bit of the dictionary hash stored in the shard.
    (shard,) = (tmp_path / "shards").iterdir()
    content = bytearray(shard.read_bytes())
    content[10] ^= 1
    shard.write_bytes(content)
    with pytest.raises(Exception, match="another dictionary"):
        read_token_store(spark, store_dir).collect()


def test_empty_input_writes_empty_store(spark, no_documents, tmp_path, tokenizer_file):
    write_token_store(no_documents, str(tmp_path), tokenizer_file)
    assert read_token_store(spark, str(tmp_path)).collect() == []
