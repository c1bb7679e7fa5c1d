"""Test the trie-based Jaccard join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywire.llm.jaccard_join import JaccardJoin
from tallywire.llm.set_trie import trie_join
from tests.llm.corpus import documents, generate_text, spaced_words, with_edge_case_rows
from tests.support import assert_same_rows, collect_tuples


def _apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "one", "two three", f"new{rng.random()}"]
        )
    return " ".join(words)


def _build_corpus():
    """Build a corpus with borderline and chained near-duplicates, a shared passage, and short and long texts."""
    rng = random.Random(6)
    texts = [
        _apply_random_edits(generate_text(seed % 3, 70), rng.randint(0, 4), rng)
        for seed in range(150)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[start : start + 60])
        for start in range(0, 100, 5)
    ]
    texts += [
        f"{generate_text('passage', 40)} {generate_text(seed, seed - 100)}"
        for seed in range(100, 140)
    ]
    texts += [
        "a",
        "A",
        "a b",
        "a\tB\n",
        "b a",
        "a a a a",
        "a a a",
        "É",
        "é",
        generate_text(9, 30_000),
        generate_text(9, 29_000),
    ]
    return with_edge_case_rows(
        list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    )


def _shingles(text, width):
    words = spaced_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    ) - {()}


def _find_similar_pairs(rows, width, threshold):
    shingle_sets = sorted(
        {
            (doc_id, _shingles(text, width))
            for doc_id, text in rows
            if doc_id is not None
        }
    )
    for (left_id, left), (right_id, right) in combinations(
        (row for row in shingle_sets if row[1]), 2
    ):
        overlap = len(left & right)
        if (
            similarity := Fraction(overlap, len(left) + len(right) - overlap)
        ) >= Fraction(str(threshold)):
            yield left_id, right_id, float(similarity)


def _find_connected_components(rows, width, threshold):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for left, right, _ in _find_similar_pairs(rows, width, threshold):
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return [
        (doc_id, len(_shingles(text, width)), min(components[doc_id]))
        for doc_id, text in rows
    ]


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.booleans()),
        min_size=1,
        max_size=25,
    ),
    st.fractions(Fraction(1, 20), 1, max_denominator=100),
)
def test_trie_join_matches_brute_force(set_specs, threshold):
    sets = [tokens | set(range(-70 * is_long, 0)) for tokens, is_long in set_specs]
    left, right, overlaps = trie_join(
        [np.array(sorted(tokens)) for tokens in sets], threshold
    ).tolist()
    pairs = combinations(enumerate(sets), 2)
    expected = [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert (
        sorted(zip(map(min, left, right), map(max, left, right), overlaps)) == expected
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    rows = [*_build_corpus(), (2000, "a"), (2000, "b a")]
    components_df = JaccardJoin(
        documents(spark, rows), width=width, threshold=threshold
    ).components()
    assert_same_rows(
        collect_tuples(components_df),
        _find_connected_components(rows, width, threshold),
    )


def test_splitting_cells_into_blocks_preserves_all_pairs(spark, either_join):
    rows = _build_corpus()
    join = JaccardJoin(documents(spark, rows), width=3, threshold=0.8, block_sets=6)
    assert_same_rows(
        collect_tuples(join.components()), _find_connected_components(rows, 3, 0.8)
    )
    representatives = {row[2] for row in collect_tuples(join.membership())}
    assert_same_rows(
        collect_tuples(join.pairs()),
        _find_similar_pairs([row for row in rows if row[0] in representatives], 3, 0.8),
    )


def test_large_near_duplicate_cluster_skips_cross_block_joins(spark, monkeypatch):
    row_counts, original_join = [], JaccardJoin._join

    def join_spy(self, tiles, spanning):
        row_counts.append(tiles.count())
        return original_join(self, tiles, spanning)

    monkeypatch.setattr(JaccardJoin, "_join", join_spy)
    docs = documents(
        spark, [(i, f"{generate_text(0, 80)} tail{i}") for i in range(600)]
    )
    assert {
        row[2] for row in collect_tuples(JaccardJoin(docs, block_sets=20).components())
    } == {0}
    assert len(row_counts) == 1 and row_counts[0] < 600 * 1.3


def test_documents_sharing_only_passages_are_pruned_before_join(spark):
    texts = (
        f"{generate_text(i % 7, 30)} {generate_text(i, 400)} {generate_text(i % 5 + 10, 30)}"
        for i in range(100, 160)
    )
    assert JaccardJoin(documents(spark, enumerate(texts)))._members.isEmpty()


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    rows = with_edge_case_rows(
        [
            (1, generate_text(1, 90)),
            (2, generate_text(1, 88)),
            (3, generate_text(2, 90)),
            (4, generate_text(2, 90)),
        ]
    )
    docs = documents(spark, rows).select("lang", "rows", "leads", "text", "doc_id")
    deduplicated_df = JaccardJoin(docs).deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")),
        {row for row in rows if row[0] not in (2, 4)},
    )


def test_empty_corpus_has_no_components(spark):
    assert collect_tuples(JaccardJoin(documents(spark, [])).components()) == []
