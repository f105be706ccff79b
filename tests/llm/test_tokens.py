"""Test token counts and token IDs against the reference tokenizer libraries."""

import unicodedata

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_rows, documents, edge_case_rows
from trailmart.llm import byte_bpe
from trailmart.llm.token_counts import count_tokens, find_single_token_strings
from trailmart.llm.vocabularies import (
    SPLIT_PATTERN,
    ByteRanks,
    SentencePieceTokenizer,
    get_vocabulary_path,
)

SENTENCEPIECE_PATH = get_vocabulary_path("piece_bpe_32k.model")
BPE_RANKS_PATH = get_vocabulary_path("byte_bpe_50k.tiktoken")
MULTILINGUAL_RANKS_PATH = get_vocabulary_path("byte_bpe_multi_50k.tiktoken")


def reference_encoder(path):
    if path == SENTENCEPIECE_PATH:
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    ranks = ByteRanks(path.read_bytes()).ranks
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def rows(samples):
    table = pq.read_table(samples / "sf0.001" / "documents.parquet").to_pydict()
    return [*zip(table["doc_id"], table["text"]), *edge_case_rows()]


@pytest.mark.parametrize(
    "path, kind",
    [(SENTENCEPIECE_PATH, SentencePieceTokenizer), (BPE_RANKS_PATH, ByteRanks)],
)
def test_per_word_merges_match_reference_encoder(path, kind):
    tokenizer = kind(path.read_bytes())
    encode = reference_encoder(path)

    @settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
    @given(st.text("aeht's1. \n\t▁\xa0\x1cé😀", max_size=40) | st.text(max_size=20))
    def assert_matches_reference(text):
        merged = (tokenizer.merge(word) for word in tokenizer.split(text))
        assert [token for tokens in merged for token in tokens] == encode(text)

    assert_matches_reference()


def test_pre_tokenization_matches_tiktoken_for_assigned_code_points():
    tokenizer = ByteRanks(BPE_RANKS_PATH.read_bytes())
    encode = reference_encoder(BPE_RANKS_PATH)
    # The contraction remains a single token only after a letter or a digit.
    characters = map(chr, range(0x40000))
    texts = [
        f"{c}'s" for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    contraction_id = tokenizer.ranks[b"'s"]
    mismatches = [
        text
        for text in texts
        if (tokenizer.split(text)[-1] == "'s") != (encode(text)[-1] == contraction_id)
    ]
    assert len(mismatches) == 0


def test_single_token_strings_exclude_special_and_byte_tokens():
    single_tokens = find_single_token_strings(
        SentencePieceTokenizer(SENTENCEPIECE_PATH.read_bytes())
    )
    assert "▁the" in single_tokens
    assert single_tokens.isdisjoint(["<s>", "<unk>", "<0x41>"])


@pytest.mark.parametrize("path", [SENTENCEPIECE_PATH, BPE_RANKS_PATH])
def test_token_counts_match_reference_encoder(spark, rows, path):
    encode = reference_encoder(path)
    counts_df = count_tokens(documents(spark, rows), path)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(counts_df.drop("n_whole_tokens"), expected)


def test_common_words_use_single_token_fast_path(spark):
    counts = count_tokens(
        documents(spark, [(1, "the house of zxqvzxqv")]), SENTENCEPIECE_PATH
    ).first()
    assert counts.n_whole_tokens == 3 < counts.n_tokens


@pytest.mark.parametrize(
    "path, block_words", [(BPE_RANKS_PATH, 500_000), (MULTILINGUAL_RANKS_PATH, 500)]
)
def test_token_ids_match_reference_and_round_trip(
    spark, rows, monkeypatch, path, block_words
):
    monkeypatch.setattr(byte_bpe, "_BLOCK_WORDS", block_words)
    encode = reference_encoder(path)
    decoded_df = byte_bpe.decode(byte_bpe.encode(documents(spark, rows), path), path)
    assert_rows(
        decoded_df,
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_each_distinct_word_is_merged_once(spark, monkeypatch):
    merge_count = spark.sparkContext.accumulator(0)

    class CountingByteRanks(ByteRanks):
        def merge(self, pre_token):
            merge_count.add(1)
            return super().merge(pre_token)

    monkeypatch.setattr(byte_bpe, "ByteRanks", CountingByteRanks)
    docs_df = documents(
        spark, [(doc_id, " one two one three") for doc_id in range(100)]
    ).repartition(5)
    assert len(byte_bpe.encode(docs_df, BPE_RANKS_PATH).collect()) == 100
    assert merge_count.value == 3


def test_decode_returns_null_for_invalid_token_ids(spark):
    token_id_lists = [None, [], [64, None], [64, 99_999], [-1], [64, 65], [127]]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(
        encoded_df.selectExpr("*", "1 AS decoded"), BPE_RANKS_PATH
    ).drop("token_ids")
    assert_rows(decoded_df, enumerate([None, b"", None, None, None, b"ab", b"\xc3"]))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_tables_and_empty_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert_rows(
        count_tokens(docs_df, SENTENCEPIECE_PATH),
        [(doc_id, 0, 0, 0) for doc_id, _ in rows],
    )
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(docs_df, BPE_RANKS_PATH), BPE_RANKS_PATH
    )
    assert_rows(decoded_df, [(doc_id, [], b"") for doc_id, _ in rows])
