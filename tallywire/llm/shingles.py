"""Convert texts to sets of word shingles sorted in a global order, rarest first.

Each shingle is encoded as a 63-bit token, with its frequency class in the high bits and its hash in
the low 55, so sorting tokens orders them by rarity. The order is computed from the whole corpus. It
only affects join performance: any order produces the same pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywire.llm.arrays import (
    sizes_to_offsets,
    hash_columns,
    run_starts,
    expand_ranges,
)
from tallywire.llm.parcels import pack, unpack
from tallywire.llm.text import chunks, hash_byte_strings, split_words

_HASH_BITS = 55
_FREQUENT_CLASS = 128

# Tokens at or above this value are frequent. Any other token accounts for at most about 2 per million shingles.
MIN_FREQUENT_TOKEN = _FREQUENT_CLASS << _HASH_BITS

_NUM_SLOTS = 1 << 20
_NUM_SLICES = 64


@dataclass(frozen=True)
class ShingleOrder:
    """A global order for ``width``-word shingles: shingles of rare words first, frequent shingles last."""

    width: int
    word_levels: np.ndarray  # log2 of the word count per hash slot
    frequent_levels: (
        np.ndarray
    )  # log2 of the shingle count per hash slot, or 0 unless well above the mean

    @classmethod
    def of(cls, docs: DataFrame, width: int) -> ShingleOrder:
        """Build the order by counting all words and shingles in ``docs`` in two fixed-size hash tables."""
        schema = "slice long, parcel binary"
        partial_counts = docs.select("text").mapInArrow(
            partial(_count_slots, width=width), schema
        )
        counts = np.zeros((_NUM_SLICES, 2 * _NUM_SLOTS // _NUM_SLICES), np.int64)
        for slice_id, payload in (
            partial_counts.groupBy("slice")
            .applyInArrow(_merge_slice_counts, schema)
            .collect()
        ):
            counts[slice_id] = unpack(payload)[0]
        counts = counts.reshape(2, _NUM_SLOTS)
        word_levels, shingle_levels = np.log2(counts + 1).astype(np.uint8)
        return cls(
            width, word_levels, shingle_levels * (counts[1] > 2 * counts[1].mean() + 32)
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct tokens in one flat array, along with per-text offsets."""
        word_hashes, starts, shingle_hashes, offsets = _hash_shingles(texts, self.width)
        prefix_sums = sizes_to_offsets(self.word_levels[_hash_to_slots(word_hashes)])
        word_level_sums = np.minimum(
            prefix_sums[starts + self.width] - prefix_sums[starts], _FREQUENT_CLASS - 1
        )
        shingle_levels = self.frequent_levels[_hash_to_slots(shingle_hashes)]
        classes = np.where(
            shingle_levels > 0, _FREQUENT_CLASS + shingle_levels, word_level_sums
        )
        tokens = classes << _HASH_BITS | (
            shingle_hashes >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        is_first = run_starts(tokens)
        is_first[offsets[offsets < len(tokens)]] = True
        return tokens[is_first], sizes_to_offsets(is_first)[offsets]


def _hash_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes (zero-padded after each text), shingle start indices, shingle hashes and per-text offsets."""
    words = split_words(texts)
    padding = np.arange(len(texts) + 1) * (width - 1)
    padded = np.insert(
        hash_byte_strings(words.vocabulary)[words.codes],
        np.repeat(words.bounds[1:], width - 1),
        0,
    )
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_starts = (words.bounds + padding)[:-1]
    starts, _ = expand_ranges(text_starts, text_starts + shingle_counts)
    hashes = hash_columns(
        padded[shift : len(padded) - width + 1 + shift] for shift in range(width)
    )
    return padded, starts, hashes[starts], sizes_to_offsets(shingle_counts)


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_NUM_SLOTS - 1)


def _count_slots(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, _NUM_SLOTS), np.int64)
    for chunk in chunks(batches):
        word_hashes, _, shingle_hashes, _ = _hash_shingles(chunk["text"], width)
        counts[0] += np.bincount(_hash_to_slots(word_hashes), minlength=_NUM_SLOTS)
        counts[1] += np.bincount(_hash_to_slots(shingle_hashes), minlength=_NUM_SLOTS)
    if counts.any():
        payloads = [
            pack(slice_counts) for slice_counts in counts.reshape(_NUM_SLICES, 1, -1)
        ]
        yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "parcel": payloads})


def _merge_slice_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        unpack(payload) for batch in batches for payload in batch["parcel"].to_pylist()
    )
    yield pa.record_batch({"slice": [key[0].as_py()], "parcel": [pack(total)]})
