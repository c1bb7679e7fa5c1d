"""Find and remove benchmark passages in training documents.

Each task splits its documents into shards and builds an FM-index per shard. It then searches the index
for the benchmark's windows (word n-grams), locates the matches and merges them into spans. Documents
are never shuffled, so skewed sources and clusters of duplicates have no effect.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
``window`` consecutive words of a benchmark item. A shorter item is a single window, unless it has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.arrays import count_pairs, lists, expand_ranges, to_struct_array
from tallywire.llm.fm_index import END, FMIndex
from tallywire.llm.frames import unique_column_name
from tallywire.llm.text import NOT_ALPHANUMERIC, Words, apply_text_udf, split_words
from tallywire.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SPANS_SCHEMA = (
    "array<struct<start: long, stop: long, first_word: long, stop_word: long>>"
)
_HITS_SCHEMA = f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any matching window, and ``item_ids`` lists the matching
    items as sorted strings. ``spans`` are the maximal runs of matched words, as half-open
    ranges of code points (``start``, ``stop``) and of words (``first_word``, ``stop_word``).

    ``benchmark`` has ``item_id`` and ``text`` columns. It is sent to the tasks in blocks of about
    ``block_bytes``, with one pass over the documents per block.

    Null and empty texts have no words, and long texts are never truncated. Duplicate rows and rows with a
    null id are processed normally, and other columns are ignored. Items that share an id count as one.
    An item with a null id can match but is not listed. An empty benchmark matches nothing.
    """
    hits_df = _with_hits(
        docs.select("doc_id", "text"),
        "hits",
        _BenchmarkBlocks(benchmark, window, block_bytes),
        shard_bytes,
    )
    n_hit = F.aggregate(
        "hits.spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop_word - span.first_word,
    )
    item_ids = F.sort_array("hits.item_ids")
    return hits_df.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        "hits.spans",
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text`` until no benchmark window remains.

    Removing a span can join the surrounding words into a new match, for example when one passage is
    nested in another. These cascading matches are removed too.

    All rows and other columns are preserved, whatever their names. Texts with no match, including nulls,
    are unchanged. In modified texts, invalid UTF-8 bytes become the replacement character.
    """
    hits_col = unique_column_name(docs, "hits")
    text, spans = F.col("text"), F.col(hits_col).spans
    blocks = _BenchmarkBlocks(benchmark, window, block_bytes)
    has_hits = F.size(spans) > 0
    clean_text = _remove_spans(text, spans)
    if len(blocks) == 1:
        hits_df = _with_hits(
            docs, hits_col, blocks, shard_bytes, in_bytes=True, across_cuts=True
        )
        return hits_df.withColumn(
            "text", F.when(has_hits, clean_text).otherwise(text)
        ).drop(hits_col)

    # A task only sees the removals for one block, so modified texts must be rescanned against all blocks.
    clean_dfs = []
    while not (clean_dfs and docs.isEmpty()):
        hits_df = _with_hits(docs, hits_col, blocks, shard_bytes, in_bytes=True)
        clean_dfs.append(hits_df.where(~has_hits).drop(hits_col))
        docs = hits_df.where(has_hits).withColumn("text", clean_text).drop(hits_col)
    return reduce(DataFrame.union, clean_dfs)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte-offset spans from the text. Code point offsets would require a scan from the start for each span."""

    def extract_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.length(text_bytes))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: text_bytes.substr(start + 1, stop - start).cast(
                "string"
            ),
        )

    # Wrap the bytes in a single-element array so the text is converted once, not once per segment.
    return F.array_join(
        F.transform(F.array(F.make_valid_utf8(text).cast("binary")), extract_segments)[
            0
        ],
        "",
    )


def _with_hits(
    docs: DataFrame,
    hits_col: str,
    blocks: _BenchmarkBlocks,
    shard_bytes: int,
    **options: bool,
) -> DataFrame:
    hits_df = None
    for windows in blocks:
        hits = apply_text_udf(
            partial(_search_shard, windows, **options),
            _HITS_SCHEMA,
            max_bytes=shard_bytes,
        )
        if hits_df is None:
            hits_df = docs.withColumn(hits_col, hits)
        else:
            combined_df = hits_df.withColumn(hits_col, F.array(hits_col, hits))
            hits_df = materialize(
                combined_df.withColumn(hits_col, _merge_hits(F.col(hits_col)))
            )
    return hits_df


class _BenchmarkBlocks:
    """An iterable of benchmark windows in blocks of about ``block_bytes``, collected one block at a time."""

    def __init__(self, benchmark: DataFrame, window: int, block_bytes: int) -> None:
        items = (
            benchmark.select(F.col("item_id").cast("string"), "text")
            .where(F.col("text").isNotNull())
            .distinct()
        )
        total_bytes = (
            items.select(
                F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
            ).first()[0]
            or 0
        )
        self._items = items
        self._window = window
        self._count = total_bytes // block_bytes + 1

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator[_BenchmarkWindows]:
        for block_id in range(self._count):
            items = self._items.where(
                F.pmod(F.xxhash64("item_id", "text"), self._count) == block_id
            )
            yield _BenchmarkWindows.of(items.toArrow(), self._window)


def _merge_hits(hits_by_pass: Column) -> Column:
    """Merge a document's hits from multiple passes into a single struct."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "stop", F.greatest(last_span.stop, span.stop)
        )
        extended_span = extended_span.withField(
            "stop_word", F.greatest(last_span.stop_word, span.stop_word)
        )
        merged_spans = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span.first_word <= last_span.stop_word, merged_spans).otherwise(
            F.array_append(acc, span)
        )

    return F.struct(
        hits_by_pass[0].n_words.alias("n_words"),
        F.array_distinct(F.flatten(hits_by_pass.item_ids)).alias("item_ids"),
        F.aggregate(
            F.sort_array(F.flatten(hits_by_pass.spans)),
            F.array().cast(_SPANS_SCHEMA),
            merge_span,
        ).alias("spans"),
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The distinct windows in one block of benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray  # one row per window: 1-based vocabulary indices, padded with END
    item_bounds: (
        np.ndarray
    )  # window i belongs to items[item_bounds[i]:item_bounds[i + 1]]
    items: np.ndarray  # indices into item_ids
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkWindows:
        """Build the windows from a table with ``item_id`` and ``text`` columns."""
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        windows_per_item = np.maximum(words.counts - window + 1, words.counts > 0)
        starts, row_indices = expand_ranges(
            words.bounds[:-1], words.bounds[:-1] + windows_per_item
        )
        symbols = np.pad(words.codes + 1, (0, window))
        stops = words.bounds[row_indices + 1]
        columns = [
            np.where(starts + shift < stops, symbols[starts + shift], END)
            for shift in range(window)
        ]
        distinct_windows, window_ids = np.unique(
            np.stack(columns, axis=1), axis=0, return_inverse=True
        )

        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[row_indices]
        window_ids, item_indices, _ = count_pairs(
            window_ids[item_indices >= 0], item_indices[item_indices >= 0]
        )
        item_bounds = np.searchsorted(window_ids, np.arange(len(distinct_windows) + 1))
        return cls(
            words.vocabulary,
            distinct_windows,
            item_bounds,
            item_indices,
            encoded_ids.dictionary,
        )


def _search_shard(
    windows: _BenchmarkWindows,
    texts: pa.Array,
    in_bytes: bool = False,
    across_cuts: bool = False,
) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    symbols = np.insert(words.codes + 1, words.bounds[1:], END)
    shard_codes = (
        pc.index_in(windows.vocabulary, words.vocabulary).fill_null(-2).to_numpy() + 1
    )
    phrases = np.insert(shard_codes, 0, END)[windows.words]
    starts, stops, window_ids = _find_occurrences(symbols, phrases)

    text_range = np.arange(len(texts) + 1)
    text_indices = np.searchsorted(words.bounds + text_range, starts, side="right") - 1
    if across_cuts:
        starts, stops = _find_cascading_occurrences(symbols, phrases, starts, stops)
    spans = _merge_spans(words, starts, stops, in_bytes)

    text_indices, window_ids, _ = count_pairs(text_indices, window_ids)
    entries, pair_indices = expand_ranges(
        windows.item_bounds[window_ids], windows.item_bounds[window_ids + 1]
    )
    text_indices, item_indices, _ = count_pairs(
        text_indices[pair_indices], windows.items[entries]
    )
    item_ids = lists(
        np.searchsorted(text_indices, text_range), windows.item_ids.take(item_indices)
    )
    return to_struct_array(n_words=words.counts, item_ids=item_ids, spans=spans)


def _find_occurrences(
    symbols: np.ndarray, phrases: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and phrase index of every match."""
    index = FMIndex(symbols)
    candidates = np.flatnonzero(np.isin(phrases, symbols, kind="table").all(axis=1))
    suffixes, candidate_indices = expand_ranges(*index.search(phrases[candidates]))
    starts = index.locate(suffixes)
    phrase_indices = candidates[candidate_indices]
    return starts, starts + (phrases != END).sum(axis=1)[phrase_indices], phrase_indices


def _find_cascading_occurrences(
    symbols: np.ndarray, phrases: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given matches plus any created by removing them. Only words around removed spans are reindexed."""
    context_size = phrases.shape[1] - 1
    new_starts = starts
    while len(new_starts):
        coverage_deltas = np.bincount(starts, minlength=len(symbols)) - np.bincount(
            stops, minlength=len(symbols)
        )
        remaining = np.flatnonzero(coverage_deltas.cumsum() == 0)
        gaps = np.flatnonzero(np.diff(remaining, prepend=-1) > 1)
        lows = np.maximum(gaps - context_size, 0)
        highs = np.minimum(gaps + context_size, len(remaining))
        # The shard's last symbol is END, so reuse it to terminate the context around each gap.
        context = np.insert(
            remaining[expand_ranges(lows, highs)[0]],
            np.cumsum(highs - lows),
            len(symbols) - 1,
        )
        new_starts, new_stops, _ = _find_occurrences(symbols[context], phrases)
        starts = np.append(starts, context[new_starts])
        stops = np.append(stops, context[new_stops - 1] + 1)
    return starts, stops


def _merge_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray, in_bytes: bool
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans per text. Input positions include each text's ``END``."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_span_start = starts > np.append(-1, max_stops)[:-1]
    starts = starts[is_span_start]
    stops = max_stops[np.roll(is_span_start, -1)]

    text_range = np.arange(len(words.bounds))
    text_indices = np.searchsorted(words.bounds + text_range, starts, side="right") - 1
    first_words = starts - text_indices
    stops = stops - text_indices
    continuation_offsets = (
        []
        if in_bytes
        else np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 0b10)
    )

    def convert_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    text_starts = convert_offsets(words.text_starts[text_indices])
    spans = to_struct_array(
        start=convert_offsets(words.starts[first_words]) - text_starts,
        stop=convert_offsets(words.stops[stops - 1]) - text_starts,
        first_word=first_words - words.bounds[text_indices],
        stop_word=stops - words.bounds[text_indices],
    )
    return lists(np.searchsorted(text_indices, text_range), spans)
