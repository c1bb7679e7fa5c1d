"""Test bucket boundaries against exhaustive search, and check that batches round-trip to the source texts."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywire.llm.packing import optimal_boundaries, plan_batches, build_token_batches
from tallywire.llm.tokenizer import Tokenizer
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.model.basics import group_by_key
from tests.support import assert_same_rows, collect_tuples

SIZE_OPTIONS = {"max_length": 32, "buckets": 4, "batch_tokens": 100}
ROWS = with_edge_case_rows(
    [
        *((seed, generate_text(seed, seed % 23)) for seed in range(1, 200)),
        (500, generate_text(0, 20_000, "south")),
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def whole_text_encoding(tokenizer):
    """Return a reference encoding with the tokenizer's vocabulary and the full split pattern."""
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {
        tokenizer.encoding.decode_single_token_bytes(rank): rank
        for rank in range(tokenizer.end)
    }
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _padded_size(histogram, boundaries):
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = lengths = sorted(histogram)
    boundaries = optimal_boundaries(
        np.array(lengths),
        np.array([histogram[length] for length in lengths]),
        num_buckets,
    )
    candidates = (
        (*edges, max_length)
        for edges in combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
    )
    assert len(boundaries) <= num_buckets
    assert _padded_size(histogram, boundaries) == min(
        _padded_size(histogram, candidate) for candidate in candidates
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("as'1 é 　\n\t\x1c\x85 .😀"), min_size=1))
def test_chunked_encoding_matches_whole_text_encoding(
    tokenizer, whole_text_encoding, texts
):
    expected = [
        [*whole_text_encoding.encode_ordinary(text or ""), tokenizer.end]
        for text in texts
    ]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert tokenizer.count(pa.array(texts, pa.string())).to_pylist() == list(
        map(len, expected)
    )


def test_encodes_long_texts_without_ascii_words_or_spaces(
    tokenizer, whole_text_encoding
):
    texts = [
        generate_text(1, 30_000, "east"),
        generate_text(1, 30_000).replace(" ", ","),
        generate_text(1, 30_000).replace(" ", ""),
    ]
    expected = [
        [*whole_text_encoding.encode_ordinary(text), tokenizer.end] for text in texts
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("character", "x\n")
def test_round_trips_over_a_million_repeated_characters(tokenizer, character):
    text = character * 1_200_000 + "é"
    assert (
        tokenizer.encoding.decode(tokenizer.encode(pa.array([text]))[0].as_py()[:-1])
        == text
    )


def test_round_trips_very_long_word(tokenizer):
    (tokens,) = tokenizer.encode(pa.array(["aé" * 100_000])).to_pylist()
    assert tokenizer.encoding.decode(tokens[:-1]) == "aé" * 100_000


def test_batches_are_full_within_budget_and_independent_of_partitioning(
    spark, tokenizer
):
    docs = documents(spark, ROWS)
    plan = collect_tuples(plan_batches(docs, tokenizer, **SIZE_OPTIONS))
    assert_same_rows(
        collect_tuples(plan_batches(docs.repartition(5), tokenizer, **SIZE_OPTIONS)),
        plan,
    )
    boundaries = {row[3] for row in plan}
    assert len(boundaries) == 4 and all(
        row[3] == min(b for b in boundaries if b >= row[2]) for row in plan
    )
    batches = group_by_key((row[3:5], row[5]) for row in plan)
    assert sorted(batch_id for _, batch_id in batches) == list(range(len(batches)))
    for (length, batch_id), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 100
        assert len(slots) == 100 // length or (length, batch_id + 1) not in batches


def test_batches_contain_every_token_exactly_once(spark, tokenizer):
    actual, expected = [], []
    for _, padded_length, sequences in collect_tuples(
        build_token_batches(documents(spark, ROWS), tokenizer, **SIZE_OPTIONS)
    ):
        for sequence in sequences:
            tokens, num_tokens = sequence["tokens"], sequence["n_tokens"]
            assert tokens[num_tokens:] == [tokenizer.end] * (padded_length - num_tokens)
            actual.append(
                (sequence["doc_id"], sequence["token_start"], tokens[:num_tokens])
            )
    for doc_id, text in ROWS:
        tokens = [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end]
        expected += [
            (doc_id, start, tokens[start : start + 32])
            for start in range(0, len(tokens), 32)
        ]
    assert_same_rows(actual, expected)


def test_handles_empty_corpus_and_rejects_budget_below_max_length(spark, tokenizer):
    assert collect_tuples(plan_batches(documents(spark, []), tokenizer)) == []
    with pytest.raises(ValueError, match="batch_tokens"):
        plan_batches(documents(spark, []), tokenizer, batch_tokens=10)
