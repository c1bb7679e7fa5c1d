"""Score document quality from full-text statistics using an interpretable additive model.

The features use no language-specific word lists. Null and empty texts get all-zero features and are
scored normally. Duplicate rows and rows with a null id are also scored. Extra columns are ignored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.llm.additive_model import AdditiveModel, fit_additive_model
from tallywire.llm.arrays import count_pairs, hash_columns, matrix_to_list_array
from tallywire.llm.frames import with_join_hint, sample_rows
from tallywire.llm.text import (
    Words,
    dictionary_encode_slices,
    hash_byte_strings,
    apply_text_udf,
    split_words,
)
from tallywire.session import materialize

SAMPLE_ROWS = 50_000

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}
_WORD_FEATURES = (
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "letterless_start_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
)
_LINE_FEATURES = ("log_line_bytes", "closed_line_share", "repeated_line_share")

FEATURES = (*_BYTE_CLASSES, *_WORD_FEATURES, *_LINE_FEATURES)

_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array, in ``FEATURES`` order, for each row."""
    return docs.select(
        "doc_id", apply_text_udf(_measure, "array<double>").alias("features")
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model whose terms reference features by their index in ``FEATURES``."""

    model: AdditiveModel

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each ``extract_text_features`` row."""

        @F.arrow_udf("double")
        def predict_quality(vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.model.probabilities(
                    vectors.flatten().to_numpy().reshape(-1, len(FEATURES))
                )
            )

        return features.select("doc_id", predict_quality("features").alias("score"))


def fit_quality_classifier(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_rows: int = SAMPLE_ROWS,
) -> QualityClassifier:
    """Fit a binary classifier on ``extract_text_features`` output for at most ``max_rows`` labelled documents.

    Rows whose ``label_col`` is null or not 0 or 1 are dropped, as are labels with no matching document.
    Labels are deduplicated. With no training examples, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).where(
        F.col("label").isin(0, 1)
    )
    examples = features.join(
        with_join_hint(materialize(sample_rows(valid_labels.distinct(), max_rows))),
        "doc_id",
    )
    table = sample_rows(examples.select("features", "label"), max_rows).toArrow()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityClassifier(
        fit_additive_model(feature_matrix, table["label"].to_numpy())
    )


def _measure(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    features = _byte_shares(words) | _word_statistics(words) | _line_statistics(words)
    return matrix_to_list_array(np.column_stack([features[name] for name in FEATURES]))


def _byte_mask(data: bytes, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_class for byte in range(256))), bool
    )


def _byte_shares(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.text_starts)
    return {
        name: np.diff(
            np.searchsorted(
                np.flatnonzero(_byte_mask(words.data, byte_class)), words.text_starts
            )
        )
        / sizes
        for name, byte_class in _BYTE_CLASSES.items()
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    text_ids = words.owners()
    lengths = words.stops - words.starts
    word_counts = np.maximum(words.counts, 1)

    def mean_per_word(
        texts: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(texts, values, len(word_counts)) / word_counts

    term_text_ids, _, term_counts = count_pairs(text_ids, words.codes)
    max_term_counts = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_term_counts, term_text_ids, term_counts)
    hashes = hash_byte_strings(words.vocabulary)[words.codes]
    trigrams = hash_columns([hashes[:-2], hashes[1:-1], hashes[2:]]) >> np.uint64(32)
    same_text = text_ids[:-2] == text_ids[2:]
    trigram_text_ids, _, trigram_counts = count_pairs(
        text_ids[2:][same_text], trigrams.view(np.int64)[same_text]
    )
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": mean_per_word(text_ids, lengths),
        "short_word_share": mean_per_word(text_ids[lengths <= 3]),
        "long_word_share": mean_per_word(text_ids[lengths >= 20]),
        "letterless_start_share": mean_per_word(
            text_ids[~_byte_mask(words.data, _LETTERS)[words.starts]]
        ),
        "distinct_word_share": mean_per_word(term_text_ids),
        "top_word_share": max_term_counts / word_counts,
        "repeated_trigram_share": mean_per_word(trigram_text_ids, trigram_counts - 1),
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(_byte_mask(words.data, b"\n"))
    offsets = np.append(0, newlines + 1)
    n_texts = len(words.counts)
    codes, distinct_lines = dictionary_encode_slices(words.data, offsets)
    sizes = np.zeros(len(distinct_lines), np.int64)
    sizes[codes] = np.diff(offsets) - 1
    non_empty = sizes[codes] > 0
    codes = codes[non_empty]
    newlines = newlines[non_empty]
    text_ids = np.searchsorted(words.text_starts, newlines, side="right") - 1
    n_lines = np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
    n_bytes = np.bincount(text_ids, sizes[codes], n_texts)
    pair_text_ids, pair_codes, pair_counts = count_pairs(text_ids, codes)
    return {
        "log_line_bytes": np.log1p(n_bytes / n_lines),
        "closed_line_share": np.bincount(
            text_ids, _byte_mask(words.data, b".!?\"')")[newlines - 1], n_texts
        )
        / n_lines,
        "repeated_line_share": np.bincount(
            pair_text_ids, (pair_counts - 1) * sizes[pair_codes], n_texts
        )
        / np.maximum(n_bytes, 1),
    }
