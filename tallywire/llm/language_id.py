"""Language identification using one character n-gram model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character) over the full
text. It is rejected if the cross-entropy is too high for that language, using a threshold calibrated
on held-out labelled texts. Inference runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.arrays import matrix_to_list_array, to_struct_array
from tallywire.llm.kneser_ney import CharacterNgrams, KneserNeyModel
from tallywire.llm.text import chunks, apply_text_udf
from tallywire.session import collect_bounded, materialize

UNDETERMINED = "und"
SAMPLE_BYTES = 16 << 20
MAX_LANGUAGES = 1_000

_CALIBRATE_EVERY = 5
_MIN_CALIBRATION_TEXTS = 20

# Below roughly this length, sampling noise affects bits per character more than writing style does.
_SHORT_TEXT_CHARS = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained language models and their calibration parameters.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. Ties are broken by language
    name. With no trained models, every text is ``und``, but only null texts and those without letters are rejected.
    Duplicate rows and rows with a null id are processed normally.
    """

    languages: tuple[str, ...]
    models: tuple[KneserNeyModel, ...]
    order: int
    typical_bits: np.ndarray
    max_excess: float = np.inf
    temperature: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected`` for each row.

        ``score`` is the probability of ``lang_pred`` among the trained languages. Rejected texts that contain
        letters still report the closest language. Predictions depend only on ``text``.
        """
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        return docs.where(~self._verdict().rejected)

    def _verdict(self) -> Column:
        result_type = (
            "lang_pred string, score double, bits_per_char double, rejected boolean"
        )
        return apply_text_udf(self._judge, result_type)

    def _cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character as a (texts, languages) matrix, and each text's normalized length."""
        ngrams = CharacterNgrams.of(texts, self.order)
        lengths = np.diff(ngrams.bounds)
        bits = np.zeros((len(texts), max(len(self.models), 1)))
        non_empty = np.flatnonzero(lengths)
        for lang_index, model in enumerate(self.models):
            neg_log_probs = -np.log2(model.probabilities(ngrams.distinct))
            bits[non_empty, lang_index] = np.add.reduceat(
                neg_log_probs.take(ngrams.codes), ngrams.bounds[non_empty]
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def _measure(self, texts: pa.Array) -> pa.Array:
        bits, lengths = self._cross_entropies(texts)
        return to_struct_array(bits=matrix_to_list_array(bits), length=lengths)

    def _judge(self, texts: pa.Array) -> pa.Array:
        bits, lengths = self._cross_entropies(texts)
        has_prediction = (lengths > 0) & bool(self.languages)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                (bits.argmin(axis=1) + 1) * has_prediction
            ),
            score=_posteriors(bits, lengths, self.temperature).max(axis=1)
            * has_prediction,
            bits_per_char=pa.array(bits.min(axis=1), mask=~has_prediction),
            rejected=(lengths == 0)
            | (
                _excess_bits_per_char(bits, lengths, self.typical_bits)
                > self.max_excess
            ),
        )


def fit_language_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    sample_bytes: int = SAMPLE_BYTES,
    false_rejections: float = 0.001,
) -> LanguageIdentifier:
    """Train on deduplicated ``text`` and ``lang`` pairs, skipping rows with a null language or no letters.

    ``sample_bytes`` is split evenly across languages. Texts are sampled whole, so each language may exceed its
    budget by one text. Every fifth sampled text is held out for calibration. The rejection threshold is half the
    25th percentile of held-out excess cross-entropy with the true language excluded, raised if needed to cap the
    held-out rejection rate at ``false_rejections``. With fewer than 20 held-out texts, no text with letters is rejected.
    """
    sample_df = materialize(_sample_per_language(docs, sample_bytes))
    partial_counts_df = sample_df.where("NOT calibrates").mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram array<int>, count long"
    )
    counts = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        lang_counts = counts.filter(pc.field("lang") == language)
        ngrams = (
            lang_counts["gram"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, order)
            .T
        )
        models.append(KneserNeyModel(ngrams, lang_counts["count"].to_numpy()))
    uncalibrated = LanguageIdentifier(
        tuple(languages), tuple(models), order, np.zeros(max(len(models), 1))
    )
    return _calibrate(uncalibrated, sample_df.where("calibrates"), false_rejections)


def _sample_per_language(docs: DataFrame, sample_bytes: int) -> DataFrame:
    text_bytes = F.octet_length("text")
    labelled = docs.select(F.col("lang").cast("string"), "text")
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = F.pmod(F.xxhash64("text"), 1 << 40) / (1 << 40)
    stats = labelled.groupBy("lang").agg(F.sum(text_bytes), F.min(sample_key))
    stats = collect_bounded(stats, "languages", MAX_LANGUAGES)
    budget = sample_bytes / max(len(stats), 1)
    rates = [
        F.lit(value)
        for lang, total, min_key in stats
        for value in (lang, max(budget / total, min_key))
    ]
    sampled = labelled.where(
        sample_key <= F.create_map(*rates).cast("map<string, double>")[F.col("lang")]
    ).distinct()
    window = Window.partitionBy("lang").orderBy(sample_key, "text")
    is_held_out = F.row_number().over(window) % _CALIBRATE_EVERY == 0
    sampled = sampled.withColumns(
        {
            "before": F.sum(text_bytes).over(window) - text_bytes,
            "calibrates": is_held_out,
        }
    )
    return sampled.where(F.col("before") < budget).drop("before")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        for language in chunk["lang"].unique():
            ngrams = CharacterNgrams.of(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), order
            )
            counts = np.bincount(ngrams.codes)
            distinct = matrix_to_list_array(ngrams.distinct.T.astype(np.int32))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "gram": distinct,
                    "count": counts,
                }
            )


def _calibrate(
    identifier: LanguageIdentifier, held_out: DataFrame, false_rejections: float
) -> LanguageIdentifier:
    metrics = apply_text_udf(identifier._measure, "bits array<double>, length long")
    table = (
        held_out.select("lang", metrics.alias("measured"))
        .select("lang", "measured.*")
        .toArrow()
    )
    languages = pa.array(identifier.languages, table["lang"].type)
    table = table.filter(pc.field("lang").isin(languages) & (pc.field("length") > 0))
    if len(table) < _MIN_CALIBRATION_TEXTS:
        return identifier
    bits = table["bits"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    lengths = table["length"].to_numpy()
    one_hot = pc.index_in(table["lang"], languages).to_numpy()[:, None] == np.arange(
        len(languages)
    )

    medians = np.array(
        [
            np.median(bits[mask, i] if mask.any() else bits[one_hot])
            for i, mask in enumerate(one_hot.T)
        ]
    )
    threshold = np.quantile(
        _excess_bits_per_char(bits, lengths, medians),
        1 - false_rejections,
        method="higher",
    )
    # With one language there is no other model to score against; assume an unknown language costs 3x the bits.
    other_lang_bits = (
        np.where(one_hot, np.inf, bits) if len(languages) > 1 else 3 * bits
    )
    threshold = max(
        threshold,
        np.quantile(_excess_bits_per_char(other_lang_bits, lengths, medians), 0.25) / 2,
    )

    def log_loss(temperature: float) -> float:
        """Compute log loss with label smoothing of about 1/n to prevent overconfident scores."""
        smoothing = 1 / (len(table) + 2)
        true_lang_probs = _posteriors(bits, lengths, temperature)[one_hot].clip(
            1e-12, 1 - 1e-12
        )
        return -np.mean(
            (1 - smoothing) * np.log(true_lang_probs)
            + smoothing * np.log1p(-true_lang_probs)
        )

    temperature = min(np.geomspace(0.25, 64, 17), key=log_loss)
    return replace(
        identifier,
        typical_bits=medians,
        max_excess=float(threshold),
        temperature=float(temperature),
    )


def _excess_bits_per_char(
    bits: np.ndarray, lengths: np.ndarray, typical_bits: np.ndarray
) -> np.ndarray:
    """Return bits per character above the predicted language's baseline, scaled down for short texts."""
    return (bits.min(axis=1) - typical_bits[bits.argmin(axis=1)]) * np.sqrt(
        lengths / (lengths + _SHORT_TEXT_CHARS)
    )


def _posteriors(
    bits: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return language posteriors, scaling evidence by sqrt(length) because adjacent characters are correlated."""
    odds = np.exp2(
        (bits.min(axis=1, keepdims=True) - bits)
        * np.sqrt(lengths)[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)
