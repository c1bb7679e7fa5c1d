"""Test the FM-index and benchmark decontamination against brute-force scans."""

import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywire.llm.decontamination import find_contamination, remove_contamination
from tallywire.llm.fm_index import END, FMIndex
from tests.llm.corpus import (
    ascii_lower,
    documents,
    frame,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_ITEMS = [
    (10, generate_text("long", 25)),
    (9, generate_text("long", 12).upper()),
    (9, "Ölfarbe, süß"),
    (3, "byte"),
    (None, "nameless item"),
    (4, None),
    (5, " ?! "),
    (6, "la " * 12),
]
ROWS = with_edge_case_rows(
    [
        (
            1,
            f"é😀 {generate_text(1, 30)} {generate_text('long', 25).replace(' ', ' -- ')}. {generate_text(2, 5)}",
        ),
        (2, generate_text("long", 9)),
        (3, " ".join(generate_text("long", 25).split()[9:18])),
        (4, "ÖLFARBE süß; ölfarbe süß; a Nameless_item byte"),
        (5, "la " * 3000),
        (6, f"{generate_text(3, 60_000)} {generate_text('long', 10)}"),
    ]
)


def _make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items * 2, "item_id long, text string")


def _words(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def _expected(doc_id, text):
    matches = _words(text)
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in matches]
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = [match[0] for match in _words(item_text)]
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        {
            "start": matches[first].start(),
            "stop": matches[last].end(),
            "first_word": first,
            "stop_word": last + 1,
        }
        for first, last in ((run[0], run[-1]) for run in runs)
    ]
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        spans,
    )


@given(
    st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1),
    st.integers(1, 9),
    st.data(),
)
def test_fm_index_locates_all_occurrences(texts, sample_rate, data):
    symbols = [symbol for text in [*texts, [1, 2, 3]] for symbol in (*text, END)]
    pattern = data.draw(st.lists(st.integers(1, 3), min_size=1, max_size=4))
    index = FMIndex(np.array(symbols), sample_rate)
    (low,), (high,) = index.search(np.array([[*pattern, END]]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 1, "block_bytes": 150}])
def test_hits_and_spans_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    result_df = find_contamination(
        documents(spark, ROWS), _make_benchmark_df(spark), **sizes
    )
    assert_same_rows(collect_tuples(result_df), [_expected(*row) for row in ROWS])


def test_removes_only_matched_spans_and_preserves_other_columns(spark):
    def build_expected_row(doc_id, text):
        for span in reversed(_expected(doc_id, text)[4]):
            text = text[: span["start"]] + text[span["stop"] :]
        return doc_id, text, "extra"

    docs_df = documents(spark, ROWS)
    cleaned_df = remove_contamination(docs_df, _make_benchmark_df(spark))
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(cleaned_df.select("doc_id", "text", "hits")),
        [build_expected_row(*row) for row in ROWS],
    )


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 250}])
def test_removes_matches_created_by_earlier_removals(spark, sizes):
    words = generate_text("long", 10).split()
    rows = [
        (
            1,
            f"start ({words[0]} Ölfarbe nameless byte item süß {' '.join(words[1:])}) end",
        ),
        (2, f"({' '.join(words[:9])} byte {words[9]})"),
        (3, f"({' byte '.join(words)})"),
        (4, "byte, a nameless byte"),
        (5, "byte item"),
        (6, None),
    ]
    cleaned_df = remove_contamination(
        documents(spark, rows).coalesce(1), _make_benchmark_df(spark), **sizes
    )
    expected = [
        (1, "start () end"),
        (2, "()"),
        (3, "()"),
        (4, ", a nameless "),
        (5, " item"),
        (6, None),
    ]
    assert_same_rows(collect_tuples(cleaned_df.select("doc_id", "text")), expected)


def test_removal_offsets_are_correct_with_many_spans_or_invalid_utf8(spark):
    # The second text is deliberately invalid UTF-8: it starts with only the lead byte of a four-byte sequence.
    docs_df = documents(spark, [(1, "é byte " * 200_000)]).select("doc_id", "text")
    invalid_utf8_df = spark.sql(
        "SELECT 2L, concat(CAST(X'F0' AS STRING), ' one byte more')"
    )
    cleaned_df = remove_contamination(
        docs_df.union(invalid_utf8_df), _make_benchmark_df(spark)
    )
    assert_same_rows(
        collect_tuples(cleaned_df), [(1, "é  " * 200_000), (2, "\ufffd one  more")]
    )


def test_empty_tables(spark):
    assert (
        collect_tuples(
            find_contamination(documents(spark, []), _make_benchmark_df(spark))
        )
        == []
    )
    assert collect_tuples(
        find_contamination(
            documents(spark, [(1, "a b")]), _make_benchmark_df(spark, [])
        )
    ) == [(1, 2, 0, [], [])]
