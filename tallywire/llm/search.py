"""Exact nearest neighbour search by inner product.

Queries are partitioned into blocks and candidates into shards. Each task runs a tiled matrix multiply
of one block and one shard and keeps the top ``k`` per query. A tree aggregation merges these partial
results. Neither side is collected or broadcast, and each group merges at most ``fan_in`` lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallywire.llm.arrays import sizes_to_offsets, lists, to_struct_array
from tallywire.session import materialize

# Target number of vector components per task for each side: 32,768 vectors of dimension 64.
COMPONENTS_PER_SIDE = 2 << 20

_TILE_CELLS = 2 << 20
_MAX_SCORE = 2**63 - 1


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    side_components: int = COMPONENTS_PER_SIDE,
    fan_in: int = 16,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need an integer ``vec_id`` and an array ``embedding``; extra columns are ignored. Ties
    go to the smaller id. ``skip_own`` excludes the candidate with the same id as the query.
    If both sides have integer embeddings, scores are exact and saturate at plus or minus 2^63 - 1;
    otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. If either side is empty, the result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        materialize(_prepare_vectors(df, element_type)) for df in inputs
    )
    n_blocks = _parts(queries, side_components)
    n_shards = _parts(candidates, side_components)
    n_shards = max(
        n_shards,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / n_blocks),
    )

    block_id = F.pmod(F.hash("vec_id"), n_blocks)
    shard_id = F.pmod(F.hash("vec_id"), n_shards)
    query_tasks = F.sequence(block_id * n_shards, (block_id + 1) * n_shards - 1)
    candidate_tasks = F.sequence(
        shard_id, F.lit(n_blocks * n_shards - 1), F.lit(n_shards)
    )
    top_k = (
        queries.select(
            "*", F.lit(True).alias("asks"), F.explode(query_tasks).alias("task")
        )
        .union(candidates.select("*", F.lit(False), F.explode(candidate_tasks)))
        .repartitionById(n_blocks * n_shards, "task")
        .mapInArrow(
            partial(_search_partition, k=k, skip_own=skip_own, shards=n_shards),
            f"query_id long, branch long, best array<struct<negated: {element_type}, vec_id: long>>",
        )
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        top_k = top_k.groupBy(
            "query_id", F.expr(f"branch DIV {fan_in}").alias("branch")
        ).agg(merged_top_k)
        n_shards = math.ceil(n_shards / fan_in)
    ranked = top_k.select("query_id", F.posexplode(F.sort_array("best")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "0 - col.negated AS score"
    )


def _prepare_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{element_type}>")
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    valid_rows = vectors.where(F.col("vec_id").isNotNull() & all_finite)
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )


def _parts(vectors: DataFrame, side_components: int) -> int:
    n_rows, max_dim = vectors.select(F.count("*"), F.max(F.size("embedding"))).first()
    return n_rows * (max_dim or 1) // side_components + 1


def _search_partition(
    batches: Iterator[pa.RecordBatch], k: int, skip_own: bool, shards: int
) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    rows = pa.concat_batches(buffered).sort_by("vec_id")
    is_query = rows["asks"].to_numpy(zero_copy_only=False)
    ids = rows["vec_id"].to_numpy()
    if is_query.all():
        return
    vectors = _to_matrix(rows["embedding"])
    compute_dtype = _select_exact_dtype(vectors)
    queries = vectors[is_query].astype(compute_dtype)
    candidates = vectors[~is_query].astype(compute_dtype).T
    query_ids = ids[is_query]
    candidate_ids = ids[~is_query]

    tile_rows = max(_TILE_CELLS // len(candidate_ids), 1)
    for start in range(0, len(queries), tile_rows):
        tile_query_ids = query_ids[start : start + tile_rows]
        scores = queries[start : start + tile_rows] @ candidates
        if compute_dtype is object:
            scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        row_idx, col_idx = _top_k_indices(scores, k + skip_own)
        if skip_own:
            not_self = tile_query_ids[row_idx] != candidate_ids[col_idx]
            row_idx = row_idx[not_self]
            col_idx = col_idx[not_self]
        negated_scores = -scores[row_idx, col_idx].astype(vectors.dtype)
        order = np.lexsort((negated_scores, row_idx))
        matches = to_struct_array(
            negated=negated_scores[order], vec_id=candidate_ids[col_idx[order]]
        )
        top_k = pc.list_slice(
            lists(
                sizes_to_offsets(np.bincount(row_idx, minlength=len(tile_query_ids))),
                matches,
            ),
            0,
            k,
        )
        branch = np.full(len(tile_query_ids), rows["task"][0].as_py() % shards)
        yield pa.record_batch(
            {"query_id": tile_query_ids, "branch": branch, "best": top_k}
        )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_exact_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that keeps all partial sums of an integer inner product exact, or float64 for floats."""
    if vectors.dtype.kind == "f":
        return np.float64
    max_abs_sum = (
        max(int(vectors.max(initial=0)), -int(vectors.min(initial=0))) ** 2
        * vectors.shape[1]
    )
    exact_dtypes = (
        dtype
        for bits, dtype in ((24, np.float32), (53, np.float64), (63, np.int64))
        if max_abs_sum < 2**bits
    )
    return next(exact_dtypes, object)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores without sorting. Ties go to the leftmost column."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    selected = scores >= kth_score
    n_excess = selected.sum(axis=1) - k
    tied_rows = np.flatnonzero(n_excess)
    ties = scores[tied_rows] == kth_score[tied_rows]
    selected[tied_rows] &= ~ties | (
        ties[:, ::-1].cumsum(axis=1)[:, ::-1] > n_excess[tied_rows, None]
    )
    return np.divmod(np.flatnonzero(selected), scores.shape[1])
