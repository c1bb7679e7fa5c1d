"""Batch token sequences by length, minimizing padding for a given number of length buckets.

Each document is tokenized, terminated with an end token and split into sequences of at most ``max_length``.
A null or empty text becomes one single-token sequence, and long texts are never truncated. Duplicate rows and
rows with a null id are packed normally, other columns are ignored, and empty input produces no batches.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.arrays import sizes_to_offsets
from tallywire.llm.text import apply_text_udf
from tallywire.llm.tokenizer import Tokenizer
from tallywire.session import materialize, create_small_df

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536

_COUNT_CHUNK_BYTES = 2 << 20
_SEQUENCES_PER_SHARD = 256
_MAX_SHARDS = 100_000


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return at most ``buckets`` boundaries that minimize the cost of padding each sequence up to its boundary.

    ``lengths`` must be distinct and ascending, and ``counts`` gives the frequency of each length.
    """
    cum_counts = sizes_to_offsets(counts)
    prefix_size = len(lengths)
    cost = np.append(0, cum_counts[1:] * lengths)
    backpointers = [np.zeros(prefix_size + 1, np.int64)]
    for _ in range(1, min(buckets, prefix_size)):
        cost, starts = _add_bucket(cost, cum_counts, lengths)
        backpointers.append(starts)
    boundary_indices = []
    while prefix_size:
        boundary_indices.insert(0, prefix_size - 1)
        prefix_size = backpointers.pop()[prefix_size]
    return lengths[boundary_indices]


def _add_bucket(
    cost: np.ndarray, cum_counts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum padded size and last bucket start for each prefix of ``lengths``, given one more bucket.

    Uses divide-and-conquer dynamic programming: the optimal start is non-decreasing, so each midpoint splits the search.
    """
    best_cost = np.zeros_like(cost)
    starts = np.zeros_like(cost)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        first, last, low, high = stack.pop()
        if first <= last:
            mid = (first + last) // 2
            candidates = slice(low, min(high, mid - 1) + 1)
            totals = (
                cost[candidates]
                + (cum_counts[mid] - cum_counts[candidates]) * lengths[mid - 1]
            )
            best_cost[mid], starts[mid] = totals.min(), low + totals.argmin()
            stack += (first, mid - 1, low, starts[mid]), (
                mid + 1,
                last,
                starts[mid],
                high,
            )
    return best_cost, starts


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``token_start``, ``n_tokens``, ``padded_length``, ``batch_id`` and ``slot`` per sequence.

    Each batch holds as many sequences of one padded length as fit in ``batch_tokens``; only a bucket's last
    batch can be partial. Batch ids and slots are contiguous and zero-based. Sequences are assigned
    by hash, so the result is independent of input partitioning.
    """
    sizes = docs.select(
        "doc_id",
        apply_text_udf(tokenizer.count, "long", max_bytes=_COUNT_CHUNK_BYTES).alias(
            "size"
        ),
    )
    return _assign_batches(
        _split_into_sequences(sizes, F.col("size"), max_length).drop("size"),
        max_length,
        buckets,
        batch_tokens,
    )


def build_token_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Build the batches described by ``plan_batches``, returning ``batch_id``, ``padded_length`` and ``sequences``.

    Each sequence has ``slot``, ``doc_id``, ``token_start``, ``n_tokens`` and ``tokens``, padded with the end token.
    """
    encoded = docs.select(
        "doc_id", apply_text_udf(tokenizer.encode, "array<int>").alias("tokens")
    )
    token_slice = F.slice("tokens", F.col("token_start").cast("int") + 1, max_length)
    sequences = _split_into_sequences(encoded, F.size("tokens"), max_length).withColumn(
        "tokens", token_slice
    )
    padding = F.array_repeat(
        F.lit(tokenizer.end), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    sequence = F.struct(
        "slot",
        "doc_id",
        "token_start",
        "n_tokens",
        F.concat("tokens", padding).alias("tokens"),
    )
    batches = _assign_batches(sequences, max_length, buckets, batch_tokens).groupBy(
        "batch_id", "padded_length"
    )
    return batches.agg(F.sort_array(F.collect_list(sequence)).alias("sequences"))


def _split_into_sequences(
    docs: DataFrame, token_count: Column, max_length: int
) -> DataFrame:
    starts = F.explode(
        F.sequence(F.lit(0), token_count.cast("long") - 1, F.lit(max_length))
    )
    remaining = token_count - F.col("token_start")
    return docs.withColumn("token_start", starts).withColumn(
        "n_tokens", F.least(remaining, F.lit(max_length))
    )


def _assign_batches(
    sequences: DataFrame, max_length: int, buckets: int, batch_tokens: int
) -> DataFrame:
    """Assign batches from row numbers and offsets per shard (``lane``), avoiding a single partition per bucket."""
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "max_length must be from 1 to batch_tokens, and buckets at least 1"
        )
    spark = sequences.sparkSession
    sequences = materialize(sequences)
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = optimal_boundaries(lengths, counts, buckets)
    bucket_ids = np.searchsorted(boundaries, lengths)
    n_shards = (
        np.bincount(bucket_ids, counts).astype(np.int64)
        // max(_SEQUENCES_PER_SHARD, counts.sum() // _MAX_SHARDS)
        + 1
    )
    length_lookup = (
        {"n_tokens": length, "padded_length": boundaries[i], "lanes": n_shards[i]}
        for length, i in zip(lengths, bucket_ids)
    )
    length_lookup = create_small_df(
        spark, length_lookup, "n_tokens long, padded_length long, lanes long"
    )

    seq_hash = F.xxhash64("doc_id", "token_start", "n_tokens")
    shard_cols = ["padded_length", "lane"]
    df = sequences.join(F.broadcast(length_lookup), "n_tokens").withColumn(
        "lane", F.pmod(seq_hash, F.col("lanes"))
    )
    offsets = _shard_offsets(
        sorted(df.groupBy(*shard_cols).count().collect()), batch_tokens
    )
    offsets = create_small_df(
        spark,
        offsets,
        "padded_length long, lane long, before long, first_batch long, slots long",
    )
    return (
        df.withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy(*shard_cols).orderBy(seq_hash, *sequences.columns)
            )
            - 1,
        )
        .join(F.broadcast(offsets), shard_cols)
        .selectExpr(
            *sequences.columns,
            "padded_length",
            "first_batch + (before + turn) DIV slots AS batch_id",
            "(before + turn) % slots AS slot",
        )
    )


def _shard_offsets(
    shard_sizes: list[tuple[int, int, int]], batch_tokens: int
) -> list[dict[str, int]]:
    offsets, first_batch = [], 0
    for padded_length, shards in groupby(shard_sizes, key=lambda row: row[0]):
        bucket = {
            "padded_length": padded_length,
            "first_batch": first_batch,
            "slots": batch_tokens // padded_length,
        }
        offset = 0
        for _, shard_id, count in shards:
            offsets.append(bucket | {"lane": shard_id, "before": offset})
            offset += count
        first_batch += -(-offset // bucket["slots"])
    return offsets
