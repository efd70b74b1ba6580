"""Tests for token files and the range coder: lossless round trips, compression and checksums."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from tallymill.llm import tokenizing
from tallymill.llm.range_coder import MAX_VOCABULARY, decode_block, encode_block
from tallymill.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import edge_case_rows, generate_text, with_conflicting_columns


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.sampled_from([1, 2, 300, 65_536, MAX_VOCABULARY]),
    st.sampled_from([0, 1, 2, 511, 512, 513, 20_000]),
    st.floats(1.05, 4),
)
def test_blocks_round_trip(vocab_size, count, skew):
    ids = -np.random.default_rng(count).zipf(skew, count) % vocab_size
    assert np.array_equal(decode_block(encode_block(ids, vocab_size)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 64, 200_000)) < 6.5
    assert bits_per_id(np.resize(rng.permutation(61), 200_000)) < 0.5
    # Each ID has ten possible successors, so predicting the next one requires order-2 context.
    strides = np.concatenate([np.arange(61) * stride % 61 for stride in range(1, 11)])
    assert bits_per_id(np.resize(strides, 200_000)) < 1


def test_rejects_corrupted_or_truncated_block():
    # Simulate corruption with bit flips and truncation.
    block = encode_block(np.arange(1000), 1000)
    flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 5, 17, 600)
    ]
    for corrupted_block in [*flipped_blocks, block[:-4], b""]:
        with pytest.raises(ValueError, match="Damaged"):
            decode_block(corrupted_block)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="below 10"):
        encode_block(np.array([3, 10]), 10)


def test_per_word_encoding_matches_full_text_encoding(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    assert encoder.by_word
    common_fragments = [
        *"ab .,~'s\n1J",
        "\u030c",
        "\u0338",
        "\xa0",
        "Σ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments = st.one_of(
        st.sampled_from(common_fragments), st.characters(codec="utf-8")
    )

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=30).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_full_word_cache_does_not_affect_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOT_BITS", 6)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 900)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    rng = random.Random(4)
    for text in [
        "",
        *(generate_text(rng, rng.randint(1, 600)) for _ in range(30)),
        "the",
        "the",
    ]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_store_token_ids_in_document_order(
    spark, documents, tokenizer_file, tmp_path, as_if_large, name
):
    rng = random.Random(5)
    rows = [(i * 7 % 100, generate_text(rng, rng.randint(1, 300))) for i in range(100)]
    rows += edge_case_rows()
    output_dir = str(tmp_path / "tokens")
    input_df = with_conflicting_columns(documents(*rows))
    write_token_files(
        input_df, output_dir, tokenizer_file(name), end_id=2, block_tokens=3_000
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    actual = read_token_files(spark, output_dir).collect()
    actual = [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sorted(actual, key=lambda row: row[1]) == expected
    assert spark.read.parquet(output_dir).count() > 8


def test_reading_corrupted_file_raises(spark, documents, tokenizer_file, tmp_path):
    valid_dir = str(tmp_path / "sound")
    corrupted_dir = str(tmp_path / "damaged")
    write_token_files(
        documents((1, "a b")), valid_dir, tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    # Simulate corruption by truncating the block.
    truncated_df = spark.read.parquet(valid_dir).withColumn(
        "block", substring("block", 1, 20)
    )
    truncated_df.write.parquet(corrupted_dir)
    with pytest.raises(PythonException, match="Damaged token block"):
        read_token_files(spark, corrupted_dir).collect()


def test_empty_input_returns_no_rows(spark, documents, tokenizer_file, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(), output_dir, tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    assert read_token_files(spark, output_dir).count() == 0
