"""Test the sharded Katz model against an in-memory reference that sums probabilities to get backoff weights."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tallywire.llm.katz import (
    DISCOUNT_CUTOFF,
    RESERVED_MASS,
    KatzModel,
    fit_katz,
    good_turing_losses,
)
from tests.llm.corpus import documents, spaced_words, with_edge_case_rows
from tests.support import assert_same_rows, collect_tuples

END = b" "


def _text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(num_words)
    )


TRAINING_ROWS = with_edge_case_rows(
    [(seed, _text(seed, seed * 2)) for seed in range(3, 60)]
    + [(0, "always together")] * 9
)
HELD_OUT_ROWS = [
    (100, _text(100, 20_000)),
    (101, "always apart"),
    (102, "never seen before"),
]


def _ngrams(text, order):
    tokens = [END, *spaced_words(text), END]
    return [
        tuple(tokens[max(stop - order, 0) : stop]) for stop in range(2, len(tokens) + 1)
    ]


def _expected(training_rows, rows, order):
    counts = Counter(
        ngram[start:]
        for _, text in training_rows
        for ngram in _ngrams(text, order)
        for start in range(len(ngram))
    )
    successors = defaultdict(list)
    histograms = np.zeros((order + 1, DISCOUNT_CUTOFF + 3), int)
    for ngram, count in counts.items():
        successors[ngram[:-1]].append(ngram)
        histograms[len(ngram), min(count, DISCOUNT_CUTOFF + 2)] += 1
    discounts = list(map(good_turing_losses, histograms))
    total_tokens = sum(counts[ngram] for ngram in successors[()])
    vocab_size = len(successors[()])

    @cache
    def backoff_weight(context):
        leftover_mass = 1 - sum(map(probability, successors[context]))
        return leftover_mass / (
            1 - sum(probability(ngram[1:]) for ngram in successors[context])
            if context
            else vocab_size + 1
        )

    @cache
    def probability(ngram):
        if count := counts[ngram]:
            return (
                count - discounts[len(ngram)][min(count, DISCOUNT_CUTOFF + 2)]
            ) / sum(map(counts.get, successors[ngram[:-1]]))
        return backoff_weight(ngram[:-1]) * probability(ngram[1:]) if ngram else 1

    for doc_id, text in rows:
        unigram_counts = [counts[ngram] for ngram in _ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in _ngrams(text, order))
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, score


def test_good_turing_total_discount_equals_singleton_mass():
    histogram = np.array([0, 1000, 300, 150, 90, 60, 40, 500])
    discounts = good_turing_losses(histogram)
    assert discounts[1] == pytest.approx(1 - (2 * 300 / 1000 - 0.24) / (1 - 0.24))
    assert histogram[: DISCOUNT_CUTOFF + 1] @ discounts[
        : DISCOUNT_CUTOFF + 1
    ] == pytest.approx(1000)
    assert discounts[DISCOUNT_CUTOFF + 1 :].tolist() == [RESERVED_MASS, RESERVED_MASS]


def test_unusable_counts_of_counts_lower_the_cutoff_or_fall_back():
    assert (
        good_turing_losses(np.array([0, 1000, 300, 150, 90, 900, 40, 5]))[4]
        == RESERVED_MASS
    )
    assert good_turing_losses(np.array([0, 0, 3, 0, 0, 0, 0, 1])).tolist() == [
        0,
        *[0.5] * DISCOUNT_CUTOFF,
        RESERVED_MASS,
        RESERVED_MASS,
    ]


@pytest.mark.parametrize(
    ("order", "common_words", "fanout"),
    [(1, 5, 99), (2, 10_000, 99), (3, 5, 3), (4, 0, 99)],
)
def test_scores_match_reference_across_sharding_options(
    spark, order, common_words, fanout
):
    options = {
        "common_words": common_words,
        "shard_tokens": 400,
        "block_bytes": 3000,
        "fanout": fanout,
    }
    model = fit_katz(documents(spark, TRAINING_ROWS), order=order, **options)
    scores_df = model.score(
        documents(spark, TRAINING_ROWS + HELD_OUT_ROWS), block_bytes=2000
    )
    assert_same_rows(
        collect_tuples(scores_df),
        _expected(TRAINING_ROWS, TRAINING_ROWS + HELD_OUT_ROWS, order),
        tolerance=1e-7,
    )


def test_model_trained_on_empty_texts_can_be_reloaded(spark, tmp_path):
    training_rows = [(1, None), (2, "")]
    rows = [(1, None), (2, "a b")]
    fit_katz(documents(spark, training_rows), str(tmp_path), order=3)
    scores_df = KatzModel(spark, str(tmp_path)).score(documents(spark, rows))
    assert_same_rows(collect_tuples(scores_df), _expected(training_rows, rows, 3))


def test_empty_tables(spark):
    model = fit_katz(documents(spark, []))
    assert collect_tuples(model.score(documents(spark, []))) == []
    assert collect_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
