"""Test the additive model on known functions and the quality classifier on held-out texts."""

import math

import numpy as np
import pytest

from tallywire.llm.additive_model import fit_additive_model
from tallywire.llm.quality import (
    FEATURES,
    fit_quality_classifier,
    extract_text_features,
)
from tests.llm.corpus import documents, frame, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_tuples

# Synthetic corruptions used to generate low-quality examples.
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ## "),
    lambda text: (text[:30] + "\n") * 20,
]


def _make_example(seed):
    text = generate_text(seed, 20 + seed % 150) + "."
    return (seed, CORRUPTIONS[seed % 3](text), 0) if seed % 4 == 0 else (seed, text, 1)


def _make_labels_df(spark, rows):
    return frame(spark, rows, "doc_id long, quality int")


def _train_and_evaluate(label_fn, **options):
    x_train, x_test = np.random.default_rng(0).uniform(-1, 1, (2, 3000, 4))
    model = fit_additive_model(x_train, label_fn(x_train), **options)
    return model, np.mean((model.probabilities(x_test) > 0.5) == label_fn(x_test))


def test_main_effects_learn_nonlinear_function():
    model, accuracy = _train_and_evaluate(lambda x: np.abs(x[:, 2]) < 0.4, pairs=0)
    assert (
        accuracy > 0.97 and np.argmax([np.ptp(term.table) for term in model.terms]) == 2
    )


def test_learning_interaction_requires_pairwise_term():
    def label_fn(x):
        return x[:, 1] * x[:, 3] > 0

    model, accuracy = _train_and_evaluate(label_fn, pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.93
    assert _train_and_evaluate(label_fn, pairs=0)[1] < 0.6


def test_features_match_hand_computed_values(spark):
    features_by_id = dict(
        collect_tuples(
            extract_text_features(
                documents(spark, [(1, "Ab c é.\nAb c é.\n\n#1"), (2, None)]).coalesce(1)
            )
        )
    )
    byte_counts = {
        "upper_case": 2,
        "digit": 1,
        "full_stop": 2,
        "comma": 0,
        "exclamation": 0,
        "symbol": 1,
        "non_ascii": 2,
    }
    word_counts = {
        "short_word": 7,
        "long_word": 0,
        "letterless_start": 1,
        "distinct_word": 4,
        "top_word": 2,
    }
    assert dict(zip(FEATURES, features_by_id[1], strict=True)) == pytest.approx(
        {f"{name}_share": count / 22 for name, count in byte_counts.items()}
        | {f"{name}_share": count / 7 for name, count in word_counts.items()}
        | {
            "log_words": math.log(8),
            "mean_word_bytes": 2,
            "repeated_trigram_share": 1 / 7,
        }
        | {
            "log_line_bytes": math.log(7),
            "closed_line_share": 2 / 3,
            "repeated_line_share": 8 / 18,
        }
    )
    assert features_by_id[2] == [0] * len(FEATURES)


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    examples = list(map(_make_example, range(600)))
    corrupted_tail_row = (
        700,
        f"{generate_text(0, 3000)} {CORRUPTIONS[1](generate_text(1, 80_000))}",
    )
    rows = with_edge_case_rows(
        [*(example[:2] for example in examples), corrupted_tail_row]
    )
    features = extract_text_features(documents(spark, rows))
    labels = [
        *((seed, label) for seed, _, label in examples[:400]),
        (0, 0),
        (450, None),
        (None, 1),
        (8000, 0),
    ]
    actual = collect_tuples(
        fit_quality_classifier(
            features, _make_labels_df(spark, labels), max_rows=350
        ).score(features)
    )
    assert_same_rows(
        [(row[0], 0 <= row[1] <= 1) for row in actual], [(row[0], True) for row in rows]
    )
    scores = dict(actual)
    assert (
        np.mean([round(scores[seed]) == label for seed, _, label in examples[400:]])
        > 0.98
    )
    assert scores[700] < 0.5


def test_empty_tables(spark):
    empty_features = extract_text_features(documents(spark, []))
    untrained = fit_quality_classifier(empty_features, _make_labels_df(spark, []))
    assert collect_tuples(untrained.score(empty_features)) == []
    assert collect_tuples(
        untrained.score(extract_text_features(documents(spark, [(1, "a")])))
    ) == [(1, 0.5)]
