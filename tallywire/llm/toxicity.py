"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier is a logistic regression on words, word stems and the probabilities from all earlier
classifiers. Training uses out-of-fold probabilities to avoid leakage, so earlier classifiers are weighted
by how well they perform on unseen texts. Scoring is a single pass over full texts, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.arrays import (
    sizes_to_offsets,
    count_pairs,
    find_sorted,
    hash_columns,
    lists,
    matrix_to_list_array,
    offsets_to_group_ids,
    sigmoid,
    to_struct_array,
)
from tallywire.llm.frames import with_join_hint, sample_rows
from tallywire.llm.logistic import SparseMatrix, fit_logistic
from tallywire.llm.text import (
    NOT_ALPHANUMERIC,
    hash_byte_strings,
    apply_text_udf,
    split_words,
)
from tallywire.session import materialize

ROWS_PER_CLASS = 8_000

# Common English abusive terms by category: "insult" mocks a person, "contempt" demeans them.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
}

_STEM_BYTES = (4, 5, 6, 7)

# Minimum chi-squared statistic for feature selection. Few terms in a million reach it by chance.
_MIN_EVIDENCE = 24.0

# Selected terms must also multiply the label's odds by at least this, which excludes mere language or topic markers.
_MIN_LIFT = 4.0


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Sample up to ``rows_per_class`` rows per class, returning ``text``, the ``labels`` columns and a ``weight``.

    The classes are the values 0 and 1 of ``label_col``. The weights restore the original class proportions.
    """
    class_dfs = [labels.where(F.col(label_col) == value) for value in (0, 1)]
    downsample_factors = [max(df.count() / rows_per_class, 1.0) for df in class_dfs]
    clean, toxic = (
        sample_rows(df, rows_per_class).withColumn(
            "weight", F.lit(factor / min(downsample_factors))
        )
        for df, factor in zip(class_dfs, downsample_factors)
    )
    return docs.select("doc_id", "text").join(
        with_join_hint(materialize(clean.union(toxic).drop("text"))), "doc_id"
    )


def with_seed_categories(
    sample: DataFrame,
    label_col: str,
    seeds: Mapping[str, Sequence[str]] = SEED_WORDS,
    fallback_category: str = "other_abuse",
) -> DataFrame:
    """Add weak category labels to a sample that has only an overall label in ``label_col``.

    A toxic text gets every category with a matching seed word, or ``fallback_category`` if none match.
    """
    is_toxic = F.col(label_col) == 1
    text = F.coalesce("text", F.lit(""))
    matches = {
        name: text.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b")
        for name, words in seeds.items()
    }
    labelled = sample.withColumns(
        {name: (is_toxic & has_seed).cast("int") for name, has_seed in matches.items()}
    )
    return labelled.withColumn(
        fallback_category,
        (is_toxic & (sum(map(F.col, seeds), F.lit(0)) == 0)).cast("int"),
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. ``links`` holds each classifier's coefficients: terms, intercept, length and earlier outputs."""

    categories: tuple[str, ...]
    terms: np.ndarray  # sorted hashes
    links: tuple[np.ndarray, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and one probability column per category for each row.

        Null and empty texts are scored as having no words, and long texts are not truncated. Duplicate rows
        and rows with a null id are scored normally. Extra columns are ignored.
        """
        scored = docs.select(
            "doc_id", apply_text_udf(self._predict, "array<double>").alias("chain")
        )
        return scored.select(
            "doc_id",
            *(F.col("chain")[i].alias(name) for i, name in enumerate(self.categories)),
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        matrix = _build_design_matrix(_count_terms(self.terms, texts), len(self.terms))
        probabilities = []
        for coefficients in self.links:
            probabilities.append(sigmoid(matrix.times(coefficients)))
            matrix = matrix.with_column(probabilities[-1])
        return matrix_to_list_array(np.column_stack(probabilities))


def fit_chain(
    sample: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 4,
    ridge: float = 0.1,
    max_rows: int = 2 * ROWS_PER_CLASS,
    max_terms: int = 8192,
) -> ClassifierChain:
    """Fit one classifier per category, in order, on at most ``max_rows`` distinct rows of ``sample``.

    The sample needs ``text``, ``weight`` and a 0/1 column per category; a null label excludes the row from
    that classifier. Spark preselects up to ``max_terms`` candidate terms, then each fold of each classifier
    selects features using only its own training rows. A classifier with no training rows predicts 0.5.
    """
    targets = F.array(
        *(F.coalesce(F.col(name).cast("int"), F.lit(-1)) for name in categories)
    ).alias("targets")
    deduplicated = materialize(
        sample.select(
            "text", targets, F.coalesce("weight", F.lit(1.0)).alias("weight")
        ).distinct()
    )
    keyed = deduplicated.withColumn("key", F.xxhash64("text", "targets", "weight"))
    examples = keyed.join(
        F.broadcast(sample_rows(keyed.select("key"), max_rows)), "key", "left_semi"
    )
    terms = _select_candidate_terms(examples, len(categories), max_terms)
    term_counts = apply_text_udf(
        partial(_count_terms, terms),
        "terms array<int>, counts array<int>, n_words long",
    )
    table = (
        examples.select("key", "targets", "weight", term_counts.alias("counted"))
        .toArrow()
        .sort_by("key")
    )

    matrix = _build_design_matrix(table["counted"].combine_chunks(), len(terms))
    fold_ids = table["key"].to_numpy() % folds
    chain_coefficients = []
    for labels in (
        table["targets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(categories))
        .T
    ):
        weights = table["weight"].to_numpy() * (labels >= 0)
        out_of_fold = np.empty(len(labels))
        for is_held_out in (fold_ids == fold for fold in range(folds)):
            fold_coefficients = _fit_link(
                matrix, len(terms), labels, weights * ~is_held_out, ridge
            )
            out_of_fold[is_held_out] = sigmoid(matrix.times(fold_coefficients))[
                is_held_out
            ]
        chain_coefficients.append(_fit_link(matrix, len(terms), labels, weights, ridge))
        matrix = matrix.with_column(out_of_fold)
    return ClassifierChain(tuple(categories), terms, tuple(chain_coefficients))


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word with 32-bit hashes of the word and its stems, or -1 for stems longer than the word."""
    prefixes = vocabulary.to_numpy(zero_copy_only=False).astype("S8")
    terms = [hash_byte_strings(vocabulary)]
    terms += [
        hash_columns([prefixes.view("<u8") & np.uint64(256**size - 1)], seed=size)
        for size in _STEM_BYTES
    ]
    long_enough = np.strings.str_len(prefixes)[:, None] >= np.array([0, *_STEM_BYTES])
    return np.where(
        long_enough, (np.column_stack(terms) >> np.uint64(32)).astype(np.int64), -1
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    text_ids, codes, _ = count_pairs(words.owners(), words.codes)
    terms = _hash_terms(words.vocabulary)[codes]
    text_ids, terms, _ = count_pairs(
        text_ids[np.nonzero(terms >= 0)[0]], terms[terms >= 0]
    )
    return lists(np.searchsorted(text_ids, np.arange(len(texts) + 1)), terms)


def _count_terms(known: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return each text's matching terms as indices into ``known``, their counts, and its total word count."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    terms = _hash_terms(words.vocabulary)
    positions = find_sorted(known, terms.ravel()).reshape(terms.shape)
    matched_words = np.flatnonzero((positions >= 0).any(axis=1)[words.codes])
    term_ids = positions[words.codes[matched_words]]
    text_ids, term_ids, counts = count_pairs(
        words.owners()[matched_words[np.nonzero(term_ids >= 0)[0]]],
        term_ids[term_ids >= 0],
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    term_ids, counts = (
        lists(offsets, column.astype(np.int32)) for column in (term_ids, counts)
    )
    return to_struct_array(terms=term_ids, counts=counts, n_words=words.counts)


def _build_design_matrix(term_counts: pa.Array, n_terms: int) -> SparseMatrix:
    terms, counts, n_words = term_counts.flatten()
    row_idx = offsets_to_group_ids(sizes_to_offsets(terms.value_lengths().to_numpy()))
    entries = terms.flatten().to_numpy().astype(np.intp), 1 + np.log(
        counts.flatten().to_numpy()
    )
    matrix = SparseMatrix(row_idx, *entries, (len(term_counts), n_terms))
    return matrix.with_column(np.ones(len(term_counts))).with_column(
        np.log1p(n_words.to_numpy() / 100)
    )


def _signed_chi_squared[T: (Column, np.ndarray)](
    positive_doc_freq: T, holders: T, n_positive: int, total: int
) -> T:
    """Return Pearson's chi-squared statistic for a term and a label, negated if they are negatively associated."""
    positive_rate = n_positive / max(total, 1)
    residual = positive_doc_freq - holders * positive_rate
    variance = (
        holders * (1 - holders / (total + 1)) * positive_rate * (1 - positive_rate)
    )
    return residual * (residual**2) ** 0.5 / (variance + 0.5)


def _meets_min_lift[T: (Column, np.ndarray)](
    positive_doc_freq: T, holders: T, n_positive: int, total: int
) -> T:
    return (
        positive_doc_freq * (total - n_positive)
        >= _MIN_LIFT * (holders - positive_doc_freq) * n_positive
    )


def _select_candidate_terms(
    examples: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    targets = [F.col("targets")[i] for i in range(n_categories)]
    count_exprs = [
        F.struct(F.count_if(t == 1).alias("hits"), F.count_if(t >= 0).alias("holders"))
        for t in targets
    ]
    label_totals = examples.select(F.array(*count_exprs)).first()[0]
    contingency_tables = [
        (counts.hits, counts.holders, *totals)
        for counts, totals in zip(count_exprs, label_totals)
    ]
    max_chi2 = F.array_max(
        F.array(
            *(
                F.when(_meets_min_lift(*table), _signed_chi_squared(*table))
                for table in contingency_tables
            )
        )
    )
    doc_terms = examples.select(
        "targets", apply_text_udf(_distinct_terms, "array<long>").alias("terms")
    )
    term_scores = (
        doc_terms.select("targets", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(max_chi2.alias("evidence"))
    )
    top_terms = (
        term_scores.where(F.col("evidence") >= _MIN_EVIDENCE / 2)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _fit_link(
    matrix: SparseMatrix,
    n_terms: int,
    labels: np.ndarray,
    weights: np.ndarray,
    ridge: float,
) -> np.ndarray:
    is_train = weights > 0
    is_positive = (weights > 0) & (labels == 1)
    positive_doc_freq, doc_freq = (
        np.bincount(matrix.columns, mask[matrix.rows], matrix.shape[1])
        for mask in (is_positive, is_train)
    )
    contingency_table = positive_doc_freq, doc_freq, is_positive.sum(), is_train.sum()
    selected = _meets_min_lift(*contingency_table) & (
        _signed_chi_squared(*contingency_table) >= _MIN_EVIDENCE
    )
    selected[n_terms:] = True
    return fit_logistic(matrix.only_columns(selected), is_positive, weights, ridge)
