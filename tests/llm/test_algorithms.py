"""Test executor-side algorithms against brute-force implementations on generated sequences."""

from itertools import chain, combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from trailmart.llm import factorisation, order_minhash
from trailmart.llm.fm_index import FMIndex, WaveletTree
from trailmart.llm.segments import maximal_segments
from trailmart.llm.tiling import greedy_tiles
from trailmart.llm.words import SLICE_BYTES, Words, slice_batches

property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def sequences(symbols=3, min_size=0, max_size=30):
    return st.lists(st.integers(0, symbols - 1), min_size=min_size, max_size=max_size)


def flatten_with_lengths(lists):
    return np.array(list(chain(*lists)), int), np.array(list(map(len, lists)))


def to_word_lists(words):
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@property_test_settings
@given(
    st.lists(st.none() | st.text("aÄ1.# \t\n\x0b\x0c\r\x1c\x85\xa0　\0😀", max_size=12))
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.split(pa.array(["left out", *texts]).slice(1))
    assert to_word_lists(words) == list(map(brute_force.words, texts))
    assert to_word_lists(words.folded()) == list(map(brute_force.folded_words, texts))


def test_slice_batches_preserves_rows_and_limits_size():
    batch = pa.record_batch({"text": ["x" * (SLICE_BYTES // 3), None, ""] * 10})
    slices = list(slice_batches([batch, batch.slice(0, 0)]))
    assert pa.concat_batches(slices).equals(batch)
    assert max(batch_slice.nbytes for batch_slice in slices) < 1.5 * SLICE_BYTES


@property_test_settings
@given(sequences(symbols=9, max_size=200))
def test_wavelet_tree_ranks(tail):
    sequence = np.array([8, *tail])
    symbols, positions = np.indices((9, len(sequence) + 1)).reshape(2, -1)
    ranks = WaveletTree(sequence, np.bincount(sequence)).rank(symbols, positions[None])
    assert ranks[0].tolist() == [
        (sequence[:p] == s).sum() for s, p in zip(symbols, positions)
    ]


def test_wavelet_tree_size_is_close_to_entropy():
    _, sequence = np.unique(
        np.random.default_rng(0).zipf(1.3, 50_000), return_inverse=True
    )
    counts = np.bincount(sequence)
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    assert WaveletTree(sequence, counts).bit_count < entropy + len(sequence)


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(-2, 3), sequences(min_size=1)), min_size=1, max_size=6
    ),
    st.integers(1, 4),
)
def test_matching_statistics_count_only_earlier_documents(docs, threshold):
    def longest_match(doc_id, prefix):
        earlier_docs = [
            bytes(other_tokens) for other_id, other_tokens in docs if other_id < doc_id
        ]
        lengths = range(threshold, len(prefix) + 1)
        return max(
            (n for n in lengths if any(prefix[-n:] in doc for doc in earlier_docs)),
            default=0,
        )

    doc_ids, token_lists = zip(*docs)
    columns = *flatten_with_lengths(token_lists), np.array(doc_ids)
    assert FMIndex(*columns).matching_statistics(*columns, threshold).tolist() == [
        longest_match(doc_id, bytes(tokens[: end + 1]))
        for doc_id, tokens in docs
        for end in range(len(tokens))
    ]


@property_test_settings
@given(sequences(4), sequences(4), st.sampled_from([1, 512]))
def test_banded_alignment_matches_brute_force(a, b, initial_band):
    lcs_length = brute_force.common_subsequence_length(a, b)
    with patch.object(order_minhash, "_FIRST_BAND", initial_band):
        for min_matches in range(max(len(a), len(b)) + 2):
            assert order_minhash.aligns(np.array(a), np.array(b), min_matches) == (
                min_matches <= lcs_length
            )


def key_collision_rate(a, b, shingles_per_key):
    words, lengths = flatten_with_lengths([a, b])
    keys = order_minhash.sketch(
        *order_minhash.hash_shingles(words, lengths, 1), 3_000, shingles_per_key
    )
    return (keys[0] == keys[1]).mean()


def test_sketch_collision_rate_reflects_overlap_order_and_repetition():
    text = list(range(1, 201))
    assert key_collision_rate(text, text[:160], 3) == pytest.approx(0.8**3, abs=0.04)
    assert key_collision_rate(text, text[100:] + text[:100], 2) == pytest.approx(
        0.5, abs=0.04
    )
    assert key_collision_rate(text, text[::-1], 2) == 0
    assert key_collision_rate(text, text * 2, 1) == pytest.approx(0.5, abs=0.04)
    assert key_collision_rate([7], [7], 3) == 1


@property_test_settings
@given(sequences(2, max_size=40), sequences(2, max_size=40), st.integers(1, 5))
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    actual = greedy_tiles(np.array(pattern, int), np.array(text, int), min_length)
    assert actual == brute_force.greedy_tiles(pattern, text, min_length)


@property_test_settings
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, int)) == brute_force.maximal_segments(
        scores
    )


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    indices, counts = flatten_with_lengths([[0, 2, 5], [1], [0, 1, 3, 4, 5]])
    return rng.normal(size=(4, 6)), factorisation.Features(
        indices, rng.normal(size=9), counts
    )


def test_logits_match_explicit_pairwise_interactions(machine):
    parameters, features = machine
    for row_index, logit in enumerate(
        factorisation.compute_logits(parameters, features)
    ):
        indices, values, _ = features.take(np.array([row_index]))
        terms = (parameters[:, indices] * values).T
        interactions = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        assert logit == pytest.approx(terms[:, 0].sum() + interactions)


def test_gradient_matches_finite_differences(machine):
    parameters, features = machine
    labels = np.array([1, 0, 1])

    def loss(weights):
        return np.logaddexp(
            0, (1 - 2 * labels) * factorisation.compute_logits(weights, features)
        ).mean()

    deltas = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    _, gradient = factorisation.compute_gradient(parameters, features, labels)
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)
