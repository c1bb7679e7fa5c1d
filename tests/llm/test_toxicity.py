"""Test the toxicity classifier chain on texts with synthetic abusive terms."""

import numpy as np
import pytest

from tallywire.llm import toxicity
from tallywire.llm.arrays import sigmoid
from tallywire.llm.logistic import SparseMatrix, fit_logistic
from tallywire.llm.toxicity import fit_chain, labelled_sample, with_seed_categories
from tests.llm.corpus import documents, frame, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_tuples

CATEGORIES = ["mocking", "menacing", "toxic"]


def _make_example(seed):
    mocking = int(seed % 5 == 0)
    menacing = int(seed % 7 == 0)
    text = f"{generate_text(seed, 20 + seed % 90)} {'Grumpwit ' * mocking}{f'zorbl{seed} ' * menacing}"
    return text, 1.0, mocking, menacing, mocking | menacing


def _make_sample_df(spark, rows):
    return frame(
        spark, rows, "text string, weight double, mocking int, menacing int, toxic int"
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_case_rows = [(None, 1.0, 0, 0, 0), ("", None, None, 0, None), _make_example(0)]
    return fit_chain(
        _make_sample_df(spark, [*map(_make_example, range(400)), *edge_case_rows]),
        CATEGORIES,
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = rng.random(300) < sigmoid(dense @ np.arange(8))
    weights = rng.random(300)
    coefficients = fit_logistic(
        SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape),
        labels,
        weights,
        0.5,
    )
    assert (
        np.abs(
            dense.T @ (weights * (sigmoid(dense @ coefficients) - labels))
            + 0.5 * coefficients
        ).max()
        < 0.1
    )


def test_classifies_held_out_texts_with_unseen_suffixes(spark, chain):
    examples = {seed: _make_example(seed) for seed in range(1000, 1200)}
    actual = collect_tuples(
        chain.score(
            documents(spark, [(seed, example[0]) for seed, example in examples.items()])
        )
    )
    assert {seed: tuple(round(p) for p in scores) for seed, *scores in actual} == {
        seed: example[2:] for seed, example in examples.items()
    }


def test_last_classifier_uses_earlier_predictions(chain):
    assert [len(coefficients) - len(chain.terms) for coefficients in chain.links] == [
        2,
        3,
        4,
    ]
    assert min(chain.links[-1][-2:]) > 0


def test_chain_trains_on_out_of_fold_predictions(spark, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def fit_link_spy(matrix, n_terms, labels, weights, ridge):
        fit_calls.append(
            (
                matrix,
                weights,
                original_fit_link(matrix, n_terms, labels, weights, ridge),
            )
        )
        return fit_calls[-1][2]

    monkeypatch.setattr(toxicity, "_fit_link", fit_link_spy)
    fit_chain(
        _make_sample_df(spark, map(_make_example, range(200))),
        CATEGORIES[:2],
        folds=2,
        max_rows=150,
    )
    input_predictions = fit_calls[-1][0].values[-150:]
    assert fit_calls[0][0].shape[0] == 150 and np.all(
        (fit_calls[0][1] == 0) != (fit_calls[1][1] == 0)
    )
    for matrix, weights, coefficients in fit_calls[:2]:
        assert np.array_equal(
            input_predictions[weights == 0],
            sigmoid(matrix.times(coefficients))[weights == 0],
        )


def test_scores_edge_cases_as_non_toxic_and_detects_abuse_at_end_of_long_text(
    spark, chain
):
    rows = with_edge_case_rows(
        [
            (1, generate_text(1, 50_000)),
            (2, f"{generate_text(2, 50_000)} grumpwit grumpwit"),
        ]
    )
    actual = collect_tuples(chain.score(documents(spark, rows)))
    assert_same_rows(
        [(row[0], row[-1] > 0.5) for row in actual],
        [(row[0], row[0] == 2) for row in rows],
    )


def test_stratified_sample_caps_and_reweights_each_class(spark):
    docs = documents(spark, [(i, "You IDIOT." if i < 2 else None) for i in range(50)])
    labels = frame(
        spark,
        [(i, None if i == 49 else int(i < 4)) for i in range(50)],
        "doc_id long, toxic int",
    )
    sample = with_seed_categories(
        labelled_sample(docs, labels, "toxic", rows_per_class=9), "toxic"
    )
    expected = [(0, 5.0, 0, 0)] * 9 + [(1, 1.0, 1, 0), (1, 1.0, 0, 1)] * 2
    assert_same_rows(
        collect_tuples(sample.select("toxic", "weight", "insult", "other_abuse")),
        expected,
    )


def test_empty_tables(spark, chain):
    assert collect_tuples(chain.score(documents(spark, []))) == []
    untrained = fit_chain(_make_sample_df(spark, []), CATEGORIES)
    assert collect_tuples(untrained.score(documents(spark, [(1, "a")]))) == [
        (1, 0.5, 0.5, 0.5)
    ]
