"""Exact Jaccard similarity self-join of documents on word shingles, using prefix filtering and tries.

1. Documents with identical shingle sets are deduplicated to one representative, the smallest id.
2. Similar sets have a known minimum overlap between their prefixes. Each set drops its most frequent
   prefix tokens, one fewer than that overlap, which prunes documents that only share passages. Documents
   with a remaining token are grouped in a cell keyed by the smallest id that has the token (the leader),
   so near-duplicates are shuffled a few times rather than once per token.
3. The sets in each cell are indexed in a trie and joined locally.
4. Oversized cells are split into blocks. Two blocks are joined only if that could still merge
   components, so the cost of a large near-duplicate cluster is linear in its size rather than quadratic.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width yields one shingle. Shingles are compared by hash. Null, empty or blank texts have an empty
set and match nothing; long texts are not truncated. Rows that share an id are treated as one
document, with the matches of all its texts. Rows with a null id are excluded from the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.arrays import (
    sizes_to_offsets,
    hash_columns,
    lists,
    expand_ranges,
    to_struct_array,
)
from tallywire.llm.components import connected_components, local_connected_components
from tallywire.llm.frames import with_join_hint, look_up
from tallywire.llm.set_trie import trie_join
from tallywire.llm.shingles import MIN_FREQUENT_TOKEN, ShingleOrder
from tallywire.llm.text import chunks, apply_text_udf
from tallywire.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Target number of sets per block. Blocks hold fewer when sets exceed _TOKENS_PER_SET tokens.
SETS_PER_BLOCK = 1024
_TOKENS_PER_SET = 512

_SIGNATURE_SCHEMA = (
    "n_shingles long, print_a long, print_b long, prefix array<long>, needed long"
)
_FINGERPRINT_COLUMNS = ["print_a", "print_b"]
_EDGE_COLUMNS = ["left_id", "right_id", "shared", "total"]
_EDGES_PER_BATCH = 10_000


class JaccardJoin:
    """Self-join of ``docs`` on a Jaccard similarity of at least ``threshold`` over ``width``-word shingles.

    The constructor eagerly scans the corpus and materializes the candidates; the methods join them.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        block_sets: int = SETS_PER_BLOCK,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1 and threshold above 0 and at most 1"
            )
        self._docs = docs
        self._texts = docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        self._capacity = block_sets * _TOKENS_PER_SET
        self._matcher = _Matcher(
            ShingleOrder.of(self._texts, width),
            Fraction(threshold).limit_denominator(10**6),
        )
        signature = apply_text_udf(self._matcher.sign, _SIGNATURE_SCHEMA).alias(
            "signature"
        )
        self._signed = materialize(
            self._texts.select("doc_id", signature).select("doc_id", "signature.*")
        )

        valid_sets = self._signed.where(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        groups = valid_sets.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        self._copies = materialize(groups.where(F.col("copies") > 1))
        self._members = self._cells(
            self._classified().where(F.col("doc_id") == F.col("representative"))
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and the ``representative`` of its shingle set."""
        return self._classified().select("doc_id", "n_shingles", "representative")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: ``left_id``, the larger ``right_id`` and their ``similarity``.

        The output can be quadratic in cluster size. ``components`` avoids enumerating all pairs.
        """
        singletons = self._members.withColumn("component_id", F.col("doc_id"))
        edges = self._join(
            self._within_blocks().union(self._between_blocks(singletons)),
            spanning=False,
        )
        similarity = F.max(F.col("shared") / F.col("total")).alias("similarity")
        return (
            edges.where(F.col("left_id") != F.col("right_id"))
            .groupBy("left_id", "right_id")
            .agg(similarity)
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        duplicate_edges = self.membership().selectExpr(
            "doc_id AS left_id", "representative AS right_id"
        )
        components = connected_components(
            duplicate_edges.union(self._join(self._within_blocks(), spanning=True))
        )
        tiles = materialize(
            self._between_blocks(_with_component_id(self._members, components))
        )
        if tiles.count():
            components = connected_components(
                self._join(tiles, spanning=True).union(components)
            )
        return _with_component_id(
            self._signed.select("doc_id", "n_shingles"), components
        )

    def deduplicated(self) -> DataFrame:
        """Return all columns of the rows with the smallest id in each component, deduplicated by id and text."""
        is_canonical = F.max(F.col("doc_id") == F.col("component_id")).alias("leads")
        id_stats = (
            self.components()
            .groupBy("doc_id")
            .agg(is_canonical, F.count("*").alias("rows"))
        )
        affected_ids = materialize(
            id_stats.where(~F.col("leads") | (F.col("rows") > 1))
        )
        result = self._docs.join(with_join_hint(affected_ids), "doc_id", "left_anti")
        if (repeated_ids := affected_ids.where("leads")).count():
            deduped = self._docs.join(
                with_join_hint(repeated_ids), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id", "text"])
            result = result.unionByName(deduped)
        return result.to(self._docs.schema)

    def _classified(self) -> DataFrame:
        # Empty sets share a fingerprint but are not duplicates, so use their id in the join key to avoid skew.
        join_key = F.when(F.col("n_shingles") > 0, F.col("print_a")).otherwise(
            F.col("doc_id")
        )
        df = self._signed.withColumn("print_a", join_key)
        df = look_up(
            df,
            self._copies,
            _FINGERPRINT_COLUMNS,
            weight="copies",
            spread=F.col("doc_id"),
        )
        return df.withColumn(
            "representative",
            F.when(F.col("doc_id").isNotNull(), F.least("first_id", "doc_id")),
        )

    def _cells(self, representatives: DataFrame) -> DataFrame:
        """Assign candidates to cells: ``leader``, ``doc_id``, its ``load``, and the number of ``blocks`` if split."""
        load = F.greatest("n_shingles", F.lit(_TOKENS_PER_SET)).alias("load")
        postings = representatives.select(
            "doc_id", "needed", load, F.explode("prefix").alias("token")
        )
        min_doc_id = F.min("doc_id")
        doc_freq = F.count("*")
        by_token = Window.partitionBy("token")
        rare = postings.where(F.col("token") < MIN_FREQUENT_TOKEN)
        rare = rare.withColumns(
            {"leader": min_doc_id.over(by_token), "holders": doc_freq.over(by_token)}
        )
        frequent = postings.where(F.col("token") >= MIN_FREQUENT_TOKEN).distinct()
        token_stats = materialize(
            frequent.groupBy("token").agg(
                min_doc_id.alias("leader"), doc_freq.alias("holders")
            )
        )
        frequent = look_up(
            frequent, token_stats, ["token"], weight="holders", spread=F.col("doc_id")
        )
        freq_rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("holders"), F.desc("token"))
        )
        shared_postings = (
            rare.unionByName(frequent)
            .where(F.col("holders") > 1)
            .withColumn("place", freq_rank)
        )
        members = materialize(
            shared_postings.where("place >= needed")
            .select("leader", "doc_id", "load")
            .distinct()
        )

        cells = members.groupBy("leader").agg(
            self._blocks_for(F.sum("load")).alias("blocks")
        )
        oversized_cells = materialize(cells.where(F.col("blocks") > 1))
        return look_up(
            members,
            oversized_cells,
            ["leader"],
            weight="blocks",
            spread=F.col("doc_id"),
        )

    def _blocks_for(self, load: Column) -> Column:
        return F.ceil(load / self._capacity)

    def _within_blocks(self) -> DataFrame:
        """Assign one tile per block, replicating a quarter of block i to block i // 2 to connect near-duplicates."""
        block_id = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
        is_replicated = (block_id > 0) & (F.pmod(F.hash("doc_id"), 4) == 0)
        tiles = F.when(
            is_replicated, F.array(block_id, F.shiftright(block_id, 1))
        ).otherwise(F.array(block_id))
        return self._members.select("doc_id", "leader", F.explode(tiles).alias("tile"))

    def _between_blocks(self, members: DataFrame) -> DataFrame:
        """Assign one tile per pair of blocks in an oversized cell, unless both belong to its largest component."""
        oversized = members.where(F.col("blocks") > 1)
        component_loads = oversized.groupBy("leader", "component_id").agg(
            F.sum("load").alias("load")
        )
        cells = component_loads.groupBy("leader").agg(
            F.max(F.struct("load", "component_id")).component_id.alias("main"),
            self._blocks_for(F.max("load")).alias("main_blocks"),
            self._blocks_for(F.sum("load") - F.max("load")).alias("other_blocks"),
            F.sum("load").alias("cell_load"),
        )
        df = look_up(
            oversized,
            materialize(cells),
            ["leader"],
            weight="cell_load",
            spread=F.col("doc_id"),
        )
        n_main = F.col("main_blocks")
        n_other = F.col("other_blocks")
        doc_hash = F.xxhash64("doc_id")
        in_main = F.col("component_id") == F.col("main")
        block_id = F.when(in_main, n_other + F.pmod(doc_hash, n_main)).otherwise(
            F.pmod(doc_hash, n_other)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(in_main, n_other).otherwise(n_other + n_main) - 1
        )
        df = (
            df.where(n_other > 0)
            .withColumn("partner", F.explode(paired_blocks))
            .where(block_id != F.col("partner"))
        )
        tile = F.least(block_id, "partner") * (n_other + n_main) + F.greatest(
            block_id, "partner"
        )
        return df.select("doc_id", "leader", tile.alias("tile"))

    def _join(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Compute the edges within each tile. Texts are shuffled because they are smaller than their shingle sets."""
        df = self._texts.join(with_join_hint(tiles), "doc_id")
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        edges = (
            df.repartition(n_partitions, "leader", "tile")
            .sortWithinPartitions("leader", "tile", "doc_id")
            .mapInArrow(
                partial(self._matcher.link, spanning=spanning),
                ", ".join(f"{c} long" for c in _EDGE_COLUMNS),
            )
        )
        return edges.select("left_id", "right_id") if spanning else edges


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.join(with_join_hint(components), "doc_id", "left")
    return df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


@dataclass(frozen=True)
class _Matcher:
    """The executor-side logic of the join."""

    order: ShingleOrder
    threshold: Fraction

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature: set size, 128-bit fingerprint, prefix and minimum prefix overlap for a match.

        The prefix length is the maximum number of tokens a similar set can be missing, plus a margin. The
        prefixes of two similar sets therefore overlap by at least the smaller of their margins.
        """
        tokens, offsets = self.order.sets(texts)
        sizes = np.diff(offsets)
        hash_cumsums = (
            sizes_to_offsets(hash_columns([tokens, tokens], seed).view(np.int64))
            for seed in (1, 2)
        )
        hash_a, hash_b = (np.diff(cumsum[offsets]) for cumsum in hash_cumsums)
        numerator, denominator = self.threshold.as_integer_ratio()

        def max_missing(size: np.ndarray) -> np.ndarray:
            return size * (denominator - numerator) // denominator

        def prefix_margin(size: np.ndarray) -> np.ndarray:
            return np.minimum(max_missing(size) // 2 + 1, size - max_missing(size))

        lengths = max_missing(sizes) + prefix_margin(sizes)
        min_overlap = prefix_margin(sizes - max_missing(sizes))
        prefixes = lists(
            sizes_to_offsets(lengths),
            tokens[expand_ranges(offsets[:-1], offsets[:-1] + lengths)[0]],
        )
        return to_struct_array(
            n_shingles=sizes,
            print_a=hash_a,
            print_b=hash_b,
            prefix=prefixes,
            needed=min_overlap,
        )

    def link(
        self, batches: Iterator[pa.RecordBatch], spanning: bool
    ) -> Iterator[pa.RecordBatch]:
        """Yield all edges of each tile, or with ``spanning`` only a spanning forest, with the sizes set to zero."""
        buffer, buffer_size = [], 0
        for _, rows in groupby(self._sets(batches), key=lambda row: row[0]):
            ids, sets = zip(
                *dict.fromkeys((doc_id, tokens.tobytes()) for _, doc_id, tokens in rows)
            )
            buffer.append(
                self._link_tile(
                    np.array(ids),
                    [np.frombuffer(data, np.int64) for data in sets],
                    spanning,
                )
            )
            buffer_size += buffer[-1].shape[1] + 1
            if buffer_size >= _EDGES_PER_BATCH:
                yield pa.record_batch(
                    list(np.concatenate(buffer, axis=1)), _EDGE_COLUMNS
                )
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(np.concatenate(buffer, axis=1)), _EDGE_COLUMNS)

    def _link_tile(
        self, ids: np.ndarray, sets: list[np.ndarray], spanning: bool
    ) -> np.ndarray:
        left, right, overlap = trie_join(sets, self.threshold)
        if spanning:
            component_ids = ids[local_connected_components(left, right, len(ids))]
            return np.array(
                [component_ids, ids, np.zeros_like(ids), np.zeros_like(ids)]
            )[:, component_ids != ids]
        sizes = np.array([len(tokens) for tokens in sets])
        return np.array(
            [
                *np.sort([ids[left], ids[right]], axis=0),
                overlap,
                sizes[left] + sizes[right] - overlap,
            ]
        )

    def _sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple[int, int], int, np.ndarray]]:
        for chunk in chunks(batches):
            tokens, offsets = self.order.sets(chunk["text"])
            tile_keys = zip(chunk["leader"].to_pylist(), chunk["tile"].to_pylist())
            yield from zip(
                tile_keys, chunk["doc_id"].to_pylist(), np.split(tokens, offsets[1:-1])
            )
