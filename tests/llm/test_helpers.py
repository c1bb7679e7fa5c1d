"""Test rebatching, tokenization, shuffle routing, lookup joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywire.llm import frames
from tallywire.llm.arrays import factorize_keys
from tallywire.llm.components import connected_components
from tallywire.llm.ngram_shards import TokenBlock
from tallywire.llm.parcels import ShuffleRouter, pack, unpack
from tallywire.llm.text import chunks, apply_text_udf, split_words
from tests.llm.corpus import frame, spaced_words
from tests.support import assert_same_rows, collect_tuples

TEXTS = st.lists(st.none() | st.text("aB É\n\t 😀"), min_size=1)


@given(st.lists(TEXTS), st.integers(1, 400))
def test_rebatch_preserves_rows_in_order_and_splits_at_target_size(
    batches, target_bytes
):
    input_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    actual = [
        batch["text"].to_pylist() for batch in chunks(input_batches, target_bytes)
    ]
    assert sum(actual, []) == sum(batches, [])
    assert all(
        sum(len((text or "").encode()) for text in texts[:-1]) < target_bytes
        for texts in actual
    )


@given(TEXTS)
def test_split_words_matches_per_text_tokenization(texts):
    words = split_words(pa.array(texts, pa.string()))
    actual = [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.bounds[1:-1])
    ]
    assert actual == list(map(spaced_words, texts))


@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1) | st.integers(0, 1)] * 3)),
    st.integers(0, 3),
)
def test_pack_unpack_round_trip(rows, num_sorted_fields):
    for matrix in (
        np.array(records, np.int64).reshape(-1, 3).T for records in (rows, sorted(rows))
    ):
        assert np.array_equal(unpack(pack(matrix, num_sorted_fields)), matrix)


def test_invalid_utf8_is_replaced_before_text_udf(spark):
    # Synthetic text that ends with a truncated UTF-8 sequence.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61C3' AS STRING) AS text")
    assert collect_tuples(
        invalid_utf8_df.select(
            apply_text_udf(lambda texts: pa.array(texts.to_pylist()), "string")
        )
    ) == [("a\ufffd",)]


def test_shuffle_router_routes_records_in_order_with_bounded_fanout(spark):
    router = ShuffleRouter(1000, fanout=10)
    records = np.array([np.arange(5000) * 7 % 1000, np.arange(5000)])
    sent_batch = router.post(0, 1, records)
    received = collect_tuples(
        router.relayed(spark.createDataFrame(pa.Table.from_batches([sent_batch])))
    )
    assert len(sent_batch) == 10 and len(received) == 1000
    assert all(
        np.array_equal(unpack(payload), records[:, records[0] == dest])
        for dest, _, payload in received
    )


def test_skew_aware_lookup_spreads_hot_key_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(100).selectExpr("id AS key", "IF(id = 0, 1500, 1) AS uses")
    joined_df = frames.look_up(
        skewed_df, lookup_df, ["key"], weight="uses", spread=F.col("id")
    )
    actual = collect_tuples(joined_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (i, i, 1 if i < 100 else None) if i % 2 else (i, 0, 1500) for i in range(3000)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert np.bincount([row[3] for row in actual]).max() < 1000


def test_connected_components_on_shuffled_path_and_star_graphs(spark, either_join):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (500, 500),
        (None, 7),
    ]
    result_df = connected_components(
        frame(spark, edges * 2, "left_id long, right_id long")
    )
    assert_same_rows(
        collect_tuples(result_df),
        [*((i, 0) for i in range(1, 40)), *((i, 100) for i in (*range(101, 130), 150))],
    )


@pytest.mark.parametrize(
    "keys",
    [[], [0], [5, 3, 5, 0, 3], [2**61 - 1, 1, 1], [2**61, 1, 1], [-1, 2**63 - 1, -1]],
)
def test_factorize_keys_with_and_without_spare_bits_for_indices(keys):
    distinct, ranks = factorize_keys(np.array(keys, np.int64))
    assert distinct.tolist() == sorted(set(keys)) and distinct[ranks].tolist() == keys


def test_ngrams_are_indexed_and_counted_without_indirect_sort(monkeypatch):
    monkeypatch.delattr(np, "unique")
    block = TokenBlock(np.array([10, 11, 12]), np.array([0, 1, 2, 1, 2, 0, 0]))
    _, (bigrams, bigram_ids), (trigrams, _) = block.ngrams(3)
    assert bigrams.T[bigram_ids[1:]].tolist() == [
        [10, 11],
        [11, 12],
        [12, 11],
        [11, 12],
        [12, 10],
        [10, 10],
    ]
    assert trigrams.T.tolist() == [
        [10, 11, 12],
        [11, 12, 10],
        [11, 12, 11],
        [12, 11, 12],
    ]
    (_, unigram_counts), (counted_bigrams, bigram_counts) = block.counted(2)
    assert (
        unigram_counts.tolist(),
        counted_bigrams.tolist(),
        bigram_counts.tolist(),
    ) == ([2, 2, 2], bigrams.tolist(), [1, 1, 2, 1, 1])
