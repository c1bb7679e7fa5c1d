"""A word-level Katz backoff language model, trained on a full corpus and stored in sharded tables.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context count. For
an unseen n-gram, the context's backoff weight scales the next lower-order probability, so that each
context's probabilities sum to exactly 1. The mass discounted from unigrams is spread uniformly over
out-of-vocabulary words, whose number is assumed to be the vocabulary size plus one.

Text is split on ASCII whitespace, only A to Z are lowercased, and an end token is appended. Words
are identified by a 63-bit hash. A null or empty text yields only the end token, and long texts are
not truncated. Duplicate rows are counted each time, rows with a null id are processed normally, and
other columns are ignored.

No task loads the full model. Texts are batched into blocks, which look up their distinct n-grams in
the shards using compressed payloads (parcels), so a frequent n-gram is shuffled only once per block.
A parcel's ``kind`` column holds the length of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.llm.arrays import sizes_to_offsets, lists
from tallywire.llm.frames import releasing_shuffles, new_scratch_path
from tallywire.llm.ngram_shards import (
    NgramIndex,
    ShardLayout,
    TokenBlock,
    sum_by_ngram,
    hash_tokens,
    argsort_ngrams,
)
from tallywire.llm.parcels import (
    FANOUT,
    PARCEL_SCHEMA,
    ShuffleRouter,
    merge_parcels,
    pack,
    iter_rows,
    unpack,
)
from tallywire.llm.text import chunks
from tallywire.session import materialize

MAX_COMMON_WORDS = 1 << 20
SHARD_TOKENS = 2_000_000
BLOCK_BYTES = 8 << 20

# The largest count that Good-Turing discounting applies to.
DISCOUNT_CUTOFF = 5

# Absolute discount for counts above the cutoff, so every context reserves probability mass for unseen words.
RESERVED_MASS = 0.1

_COUNTS_SCHEMA = f"{PARCEL_SCHEMA}, histogram array<long>"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class Discounts:
    """The amounts subtracted from a model's n-gram counts, by n-gram length and count."""

    tokens: int
    types: int
    losses: (
        np.ndarray
    )  # one row per length, one column per count from 0; the last also covers larger counts
    unseen: float  # the probability of each out-of-vocabulary word

    @classmethod
    def of(cls, n_tokens: int, histograms: np.ndarray) -> Discounts:
        """Build from one count-of-counts histogram per n-gram length, up to at least ``DISCOUNT_CUTOFF + 2``."""
        discounts = np.array([good_turing_losses(row) for row in histograms])
        vocab_size = int(histograms[0].sum())
        return cls(
            n_tokens,
            vocab_size,
            discounts,
            (
                histograms[0] @ discounts[0] / n_tokens / (vocab_size + 1)
                if n_tokens
                else 1.0
            ),
        )

    def lost(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount subtracted from each count."""
        return self.losses[length - 1].take(counts, mode="clip")

    def kept(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.lost(length, counts)


def good_turing_losses(histogram: np.ndarray) -> np.ndarray:
    """Compute the amount to subtract from each count under Katz's variant of Good-Turing discounting.

    Small or heavily duplicated corpora can push a discount ratio outside (0, 1). In that case the cutoff
    is lowered until all are valid; if that fails, all counts up to ``DISCOUNT_CUTOFF`` are reduced by 0.5.
    """
    discounts = np.append(0, np.full(len(histogram) - 1, RESERVED_MASS))
    for cutoff in range(DISCOUNT_CUTOFF, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            histogram[counts].all()
            and (correction := (cutoff + 1) * histogram[cutoff + 1] / histogram[1]) < 1
        ):
            candidates = (
                counts - (counts + 1) * histogram[counts + 1] / histogram[counts]
            ) / (1 - correction)
            if np.all((candidates > 0) & (candidates < counts)):
                discounts[counts] = candidates
                return discounts
    discounts[1 : DISCOUNT_CUTOFF + 1] = 0.5
    return discounts


def fit_katz(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 2,
    common_words: int = MAX_COMMON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
    block_bytes: int = BLOCK_BYTES,
    fanout: int = FANOUT,
) -> KatzModel:
    """Count every n-gram of up to ``order`` tokens in ``docs`` and write the model to a new ``folder``.

    No n-grams are pruned. ``common_words`` caps the only broadcast list and, like the other size
    parameters, does not affect scores. A model fitted on an empty corpus gives every token probability 1.
    """
    if order < 1 or fanout < 2:
        raise ValueError("order must be at least 1 and fanout at least 2")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or new_scratch_path(spark, "katz")
    with releasing_shuffles(spark):
        n_tokens = _write_common_words(
            texts, f"{folder}/common_words", common_words, block_bytes
        )
        n_shards = max(
            n_tokens // shard_tokens + 1, spark.sparkContext.defaultParallelism
        )
        settings = (
            F.lit(order).alias("order"),
            F.lit(n_shards).alias("shards"),
            F.lit(n_tokens).alias("tokens"),
        )
        spark.range(1, numPartitions=1).select(*settings).write.parquet(
            f"{folder}/settings"
        )
        model = KatzModel(spark, folder, fanout)
        model._store_counts(texts, block_bytes)
        model._store_contexts()
    return model


def _write_common_words(
    texts: DataFrame, path: str, limit: int, block_bytes: int
) -> int:
    """Write the most frequent words with their counts, and return the total token count."""
    word_counts = texts.mapInArrow(
        partial(_count_words, block_bytes=block_bytes), "hash long, count long"
    )
    word_counts = materialize(
        word_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    n_tokens = word_counts.select(F.sum("count")).first()[0] or 0
    candidates = word_counts.where(F.col("count") > n_tokens // (100 * limit + 1))
    candidates.orderBy(F.desc("count"), "hash").limit(limit).write.parquet(path)
    return n_tokens


class KatzModel:
    """A Katz backoff model backed by the tables that ``fit_katz`` wrote to ``folder``.

    The ``counts`` table holds all n-grams, and ``contexts`` repeats all but the highest order with
    their backoff weights. Both have one row per shard and n-gram length.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT) -> None:
        self._spark, self.folder = spark, folder
        self.order, self.shards, self.tokens = spark.read.parquet(
            f"{folder}/settings"
        ).first()
        common_words = spark.read.parquet(f"{folder}/common_words").toArrow()
        layout = ShardLayout.of(
            self.shards,
            common_words["hash"].to_numpy(),
            common_words["count"].to_numpy(),
        )
        self._layout = spark.sparkContext.broadcast(vars(layout))
        self._to_shards = ShuffleRouter(self.shards, fanout)

    def score(self, docs: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text. ``base_score`` is the log10 probability under a
        baseline unigram model with add-0.5 smoothing.
        """
        blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            partial(_encode_blocks, layout=self._layout, block_bytes=block_bytes),
            "doc_ids array<long>, vocabulary binary, codes binary",
        )
        blocks, n_addresses = _assign_block_addresses(blocks)
        block_router = ShuffleRouter(n_addresses, self._to_shards.fanout)
        emit_requests = partial(
            _emit_lookup_requests,
            layout=self._layout,
            route=self._to_shards,
            order=self.order,
        )
        requests = self._to_shards.relayed(
            blocks.drop("doc_ids").mapInArrow(emit_requests, PARCEL_SCHEMA)
        )
        tables = (
            self._table("counts")
            .where(F.col("kind") == self.order)
            .union(self._table("contexts"))
        )
        sharded = self._by_shard(tables, requests).sortWithinPartitions(
            "incoming", "kind"
        )
        responses = block_router.relayed(
            sharded.mapInArrow(
                partial(_serve_lookup_requests, route=block_router, order=self.order),
                PARCEL_SCHEMA,
            )
        )
        score_block = partial(
            _score_block,
            layout=self._layout,
            route=self._to_shards,
            discounts=self._discounts(),
        )
        scoring_input = blocks.unionByName(responses, allowMissingColumns=True)
        return scoring_input.groupBy("address").applyInArrow(
            lambda rows: score_block(rows), _SCORES_SCHEMA
        )

    def _table(self, name: str, schema: str = PARCEL_SCHEMA) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _by_shard(
        self, parcels: DataFrame, incoming: DataFrame | None = None
    ) -> DataFrame:
        """Repartition parcels into one partition per shard, including and flagging any ``incoming`` parcels."""
        if incoming is not None:
            parcels = parcels.withColumn("incoming", F.lit(False)).union(
                incoming.withColumn("incoming", F.lit(True))
            )
        return parcels.repartitionById(self.shards, F.col("address").cast("int"))

    def _discounts(self) -> Discounts:
        bins = self._table("counts", _COUNTS_SCHEMA).select(
            "kind", F.posexplode("histogram")
        )
        histograms = np.zeros((self.order, DISCOUNT_CUTOFF + 3), np.int64)
        for length, count, n_ngrams in bins.groupBy("kind", "pos").sum("col").collect():
            histograms[length - 1, count] = n_ngrams
        return Discounts.of(self.tokens, histograms)

    def _store_counts(self, texts: DataFrame, block_bytes: int) -> None:
        route = self._to_shards
        count_ngrams = partial(
            _count_ngrams,
            layout=self._layout,
            route=route,
            order=self.order,
            block_bytes=block_bytes,
        )
        counts = self._by_shard(
            route.relayed(texts.mapInArrow(count_ngrams, PARCEL_SCHEMA))
        ).mapInArrow(_merge_counts, _COUNTS_SCHEMA)
        counts.write.parquet(f"{self.folder}/counts", compression="none")

    def _store_contexts(self) -> None:
        counts = self._table("counts")
        kwargs = {"layout": self._layout, "discounts": self._discounts()}
        masses = self._by_shard(counts).mapInArrow(
            partial(_context_masses, route=self._to_shards, **kwargs), PARCEL_SCHEMA
        )
        sharded = self._by_shard(
            counts.where(F.col("kind") < self.order), self._to_shards.relayed(masses)
        )
        contexts = sharded.mapInArrow(
            partial(_backoff_weights, **kwargs), PARCEL_SCHEMA
        )
        contexts.write.parquet(f"{self.folder}/contexts", compression="none")


def _assign_block_addresses(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized blocks with a compact, unique ``address`` that survives executor loss, and its upper bound."""
    materialized = materialize(
        blocks.selectExpr(
            "*", "spark_partition_id() AS task", "monotonically_increasing_id() AS id"
        )
    )
    row_index = F.col("id") % (1 << 33)
    n_partitions, max_rows = (
        1 + (max_id or 0)
        for max_id in materialized.select(F.max("task"), F.max(row_index)).first()
    )
    return (
        materialized.withColumn(
            "address", row_index * n_partitions + F.col("task")
        ).drop("task", "id"),
        n_partitions * max_rows,
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, block_bytes):
        hashes, tokens = hash_tokens(chunk["text"])
        yield pa.record_batch({"hash": hashes, "count": np.bincount(tokens)})


def _route_ngrams(
    route: ShuffleRouter, layout: ShardLayout, ngrams: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    records = np.vstack(
        [layout.shards_of(ngrams), ngrams, *(field.view(np.int64) for field in values)]
    )
    return route.post(len(ngrams), 1 + len(ngrams), records)


def _build_shard_row(
    shard_id: int, length: int, matrix: np.ndarray, **extra_columns: list
) -> pa.RecordBatch:
    parcel = pack(np.insert(matrix, 0, shard_id, axis=0), 1 + length)
    return pa.record_batch(
        {"address": [shard_id], "kind": [length], "parcel": [parcel], **extra_columns}
    )


def _unpack_shard(rows: Iterable[dict]) -> dict[int, np.ndarray]:
    """Deserialize a shard's parcels into one matrix per n-gram length, with word id rows followed by value rows."""
    by_length: dict[int, list[np.ndarray]] = {}
    for row in rows:
        by_length.setdefault(row["kind"], []).append(unpack(row["parcel"])[1:])
    return {length: np.hstack(matrices) for length, matrices in by_length.items()}


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    layout: Broadcast,
    route: ShuffleRouter,
    order: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    shard_layout = ShardLayout(**layout.value)
    for chunk in chunks(batches, block_bytes):
        for ngrams, counts in TokenBlock.of(chunk["text"], shard_layout).counted(order):
            if ngrams.size:
                yield _route_ngrams(route, shard_layout, ngrams, counts)


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = list(iter_rows(batches))
    for length, matrix in _unpack_shard(rows).items():
        ngrams, counts = sum_by_ngram(matrix[:-1], matrix[-1])
        table = np.vstack((ngrams, counts))
        histogram = np.bincount(np.minimum(counts, DISCOUNT_CUTOFF + 2))
        yield _build_shard_row(
            rows[0]["address"],
            length,
            table.take(argsort_ngrams(ngrams), axis=1),
            histogram=[histogram],
        )


def _suffix_counts(
    ngrams: np.ndarray, shard: dict[int, np.ndarray], layout: ShardLayout, n_tokens: int
) -> np.ndarray:
    """Look up the count of each n-gram's suffix (all but its first word) for a shard."""
    suffixes = ngrams[1:]
    counts = np.full(ngrams.shape[1], n_tokens)
    if len(suffixes):
        is_common = (suffixes[0] >= 0) & (len(suffixes) == 1)
        counts[is_common] = layout.common_counts[suffixes[0, is_common]]
        if not is_common.all():
            table = shard[len(suffixes)]
            counts[~is_common] = table[
                -1, NgramIndex(table[:-1]).find(suffixes[:, ~is_common])
            ]
    return counts


def _context_masses(
    batches: Iterator[pa.RecordBatch],
    layout: Broadcast,
    route: ShuffleRouter,
    discounts: Discounts,
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's partial sums per context: the mass freed by discounting and the lower-order mass of seen words."""
    shard_layout = ShardLayout(**layout.value)
    shard = _unpack_shard(iter_rows(batches))
    for length, matrix in shard.items():
        if length > 1:
            ngrams, counts = matrix[:-1], matrix[-1]
            seen_mass = discounts.kept(
                length - 1,
                _suffix_counts(ngrams, shard, shard_layout, discounts.tokens),
            )
            yield _route_ngrams(
                route,
                shard_layout,
                *sum_by_ngram(ngrams[:-1], discounts.lost(length, counts), seen_mass),
            )


def _backoff_weights(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, discounts: Discounts
) -> Iterator[pa.RecordBatch]:
    shard_layout = ShardLayout(**layout.value)
    rows = list(iter_rows(batches))
    shard, masses = (
        _unpack_shard(row for row in rows if row["incoming"] == incoming)
        for incoming in (False, True)
    )
    for length, matrix in shard.items():
        weights = np.ones(matrix.shape[1])
        if length in masses:
            contexts, freed_mass, seen_mass = sum_by_ngram(
                masses[length][:-2], *masses[length][-2:].view(np.float64)
            )
            indices = NgramIndex(matrix[:-1]).find(contexts)
            suffix_counts = _suffix_counts(
                contexts, shard, shard_layout, discounts.tokens
            )
            weights[indices] = (
                freed_mass
                / matrix[-1, indices]
                * suffix_counts
                / (suffix_counts - seen_mass)
            )
        yield _build_shard_row(
            rows[0]["address"], length, np.vstack((matrix, weights.view(np.int64)))
        )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    shard_layout = ShardLayout(**layout.value)
    for chunk in chunks(batches, block_bytes):
        block = TokenBlock.of(chunk["text"], shard_layout)
        ids = lists(sizes_to_offsets([len(chunk)]), chunk["doc_id"])
        vocabulary = pack(block.vocabulary[None], 1)
        codes = pack(block.codes[None])
        yield pa.record_batch(
            {"doc_ids": ids, "vocabulary": [vocabulary], "codes": [codes]}
        )


def _decode_block(row: dict) -> TokenBlock:
    return TokenBlock(unpack(row["vocabulary"])[0], unpack(row["codes"])[0])


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    layout: Broadcast,
    route: ShuffleRouter,
    order: int,
) -> Iterator[pa.RecordBatch]:
    """Yield lookup requests, each holding the target shard, the requesting block's address and an n-gram."""
    shard_layout = ShardLayout(**layout.value)
    for row in iter_rows(batches):
        for ngrams, _ in _decode_block(row).counted(order):
            if ngrams.size:
                records = np.vstack(
                    (
                        shard_layout.shards_of(ngrams),
                        np.full_like(ngrams[0], row["address"]),
                        ngrams,
                    )
                )
                yield route.post(len(ngrams), len(records), records)


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], route: ShuffleRouter, order: int
) -> Iterator[pa.RecordBatch]:
    """Yield responses: block address, shard and n-gram values (zero if unseen). Shard tables must precede requests."""
    tables = {
        length: np.empty((length + 1 + (length < order), 0), np.int64)
        for length in range(1, order + 1)
    }
    for incoming, rows in groupby(iter_rows(batches), key=lambda row: row["incoming"]):
        if not incoming:
            tables |= _unpack_shard(rows)
            continue
        indexes = {
            length: NgramIndex(table[:length]) for length, table in tables.items()
        }
        for length, _, requests in merge_parcels(rows):
            positions = indexes[length].find(requests[2:])
            values = np.pad(tables[length][length:], ((0, 0), (0, 1))).take(
                positions, axis=1
            )
            yield route.post(length, 2, np.vstack((requests[1], requests[0], values)))


@dataclass(frozen=True)
class _NgramLevel:
    """Model values for the n-grams of one length, indexed by their end position in a block."""

    fits: np.ndarray
    counts: np.ndarray
    weights: np.ndarray


def _score_block(
    rows: pa.Table, layout: Broadcast, route: ShuffleRouter, discounts: Discounts
) -> pa.Table:
    shard_layout, (block_row,) = (
        ShardLayout(**layout.value),
        rows.filter(rows["codes"].is_valid()).to_pylist(),
    )
    responses = _unpack_shard(rows.filter(rows["parcel"].is_valid()).to_pylist())
    block, levels = _decode_block(block_row), []
    for ngrams, ngram_ids in block.ngrams(len(discounts.losses)):
        values = np.zeros((2, ngrams.shape[1] + 1), np.int64)
        if ngrams.size:
            response = responses.pop(len(ngrams))
            request_order = route.order(shard_layout.shards_of(ngrams))
            response_order = route.order(response[0])
            for field, response_field in zip(values, response[1:]):
                field[request_order] = response_field.take(response_order)
        weights = np.where(values[0] > 0, values[1].view(np.float64), 1.0)
        levels.append(
            _NgramLevel(
                ngram_ids >= 0, values[0].take(ngram_ids), weights.take(ngram_ids)
            )
        )

    doc_starts = block.ends()[:-1]
    unigram_counts = levels[0].counts[1:]
    base_scores = np.log10(
        (unigram_counts + 0.5) / (discounts.tokens + 0.5 * (discounts.types + 1))
    )
    scores = np.log10(
        _backoff_probabilities(levels, discounts, np.arange(1, len(block.codes)))
    )
    return pa.table(
        {
            "doc_id": pa.array(block_row["doc_ids"], pa.int64()),
            "n_tokens": np.diff(block.ends()),
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(base_scores, doc_starts),
            "score": np.add.reduceat(scores, doc_starts),
        }
    )


def _backoff_probabilities(
    levels: list[_NgramLevel], discounts: Discounts, positions: np.ndarray
) -> np.ndarray:
    """Return token probabilities at ``positions`` using the highest order in ``levels``, backing off where unseen."""
    *lower_levels, level = levels
    probs = discounts.kept(len(levels), level.counts[positions])
    seen = probs > 0
    if not lower_levels:
        return np.where(seen, probs / max(discounts.tokens, 1), discounts.unseen)
    probs[seen] /= lower_levels[-1].counts[positions[seen] - 1]
    unseen_positions = positions[~seen]
    weights = np.where(
        level.fits[unseen_positions],
        lower_levels[-1].weights[unseen_positions - 1],
        1.0,
    )
    probs[~seen] = weights * _backoff_probabilities(
        lower_levels, discounts, unseen_positions
    )
    return probs
