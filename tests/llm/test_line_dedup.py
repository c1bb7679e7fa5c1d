"""Test full-corpus and incremental line deduplication against an in-memory reference."""

import random
import re
import string

import pytest

from tallywire.llm.line_dedup import (
    drop_lines,
    line_report,
    find_repeated_lines,
    find_repeated_lines_incremental,
)
from tallywire.llm.line_runs import LineRunStore
from tests.llm.corpus import ascii_lower, documents, generate_text, with_edge_case_rows
from tests.support import assert_same_rows, collect_tuples


def _build_corpus():
    rng = random.Random(4)
    pool = [
        *(generate_text(seed, 6) for seed in range(40)),
        "x" * 19,
        "é" * 19,
        "É" * 20,
        "é" * 20,
        "Ab😀" * 7,
        "",
    ]
    formatters = [str, str, ascii_lower, str.upper, " \t{}\r".format, " {}".format]
    texts = (
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(pool, k=6))
        for _ in range(40)
    )
    return [
        *enumerate(texts, -5),
        (100, "\n".join([pool[0], generate_text("own", 9)] * 5000)),
        (101, pool[0] + "\n"),
    ]


def _key(line):
    return ascii_lower(line.strip(string.whitespace))


def _expected(*batches):
    """Yield the expected report rows for the last batch."""
    doc_ids_by_key, retained_doc_ids = {}, {}
    for batch in batches:
        for doc_id, text in sorted(
            (row for row in batch if None not in row), reverse=True
        ):
            for key in map(_key, text.split("\n")):
                doc_ids_by_key.setdefault(key, set()).add(doc_id)
                retained_doc_ids.setdefault(key, doc_id)
    repeated = {
        key: retained_doc_ids[key]
        for key in doc_ids_by_key
        if len(key) >= 20 and len(doc_ids_by_key[key]) >= 3
    }
    for doc_id, text in batches[-1]:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None or repeated.get(_key(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def test_removes_only_repeated_lines(spark, either_join, capsys):
    rows = [*with_edge_case_rows(_build_corpus()), (3, generate_text(0, 6))]
    docs = documents(spark, rows)
    repeated_lines = find_repeated_lines(docs)
    expected = list(_expected(rows))
    assert sum(row[2] for row in expected) > 5000
    assert_same_rows(collect_tuples(line_report(docs, repeated_lines)), expected)

    cleaned = drop_lines(docs, repeated_lines)
    assert cleaned.columns == docs.columns
    assert_same_rows(
        collect_tuples(cleaned.select("doc_id", "text", "lost")),
        [(row[0], row[3], "extra") for row in expected],
    )
    cleaned.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_incremental_dedup_reloads_runs_and_compacts_by_level(spark, tmp_path, capsys):
    batches = [_build_corpus()[start::5] for start in range(5)]
    for batch_id in (0, 1, 1, 2, 3, 4):
        store = LineRunStore(spark, str(tmp_path), fanout=2, buckets=2 + batch_id)
        docs = documents(spark, batches[batch_id])
        report = line_report(
            docs, find_repeated_lines_incremental(docs, store, batch_id)
        )
        assert_same_rows(collect_tuples(report), _expected(*batches[: batch_id + 1]))
    assert store.live == [(0, 3, 2, 2, 0), (4, 4, 0, 2, 0)]
    assert len(store.superseded()) == 6 and not spark.catalog.listTables(
        pattern="line_run*"
    )
    store.entries(spark.range(1).selectExpr("id AS hash_a", "id AS hash_b")).explain()
    unshuffled_runs = re.findall(
        "SortMergeJoin(?:(?!Exchange).)*?FileScan", capsys.readouterr().out, re.DOTALL
    )
    assert len(unshuffled_runs) == 2
    with pytest.raises(ValueError, match="batch 5"):
        find_repeated_lines_incremental(docs, store, 6)


def test_ignores_partially_written_run(spark, tmp_path):
    # Simulate the partial output of an interrupted write.
    (partial_run_dir := tmp_path / "batches-0-0-level-0-buckets-2-attempt-0").mkdir()
    (partial_run_dir / "part-0_00000.parquet").write_text("cut off")
    rows = _build_corpus()[:40]
    store = LineRunStore(spark, str(tmp_path), buckets=2)
    docs = documents(spark, rows)
    assert_same_rows(
        collect_tuples(
            line_report(docs, find_repeated_lines_incremental(docs, store, 0))
        ),
        _expected(rows),
    )


def test_empty_corpus_produces_empty_report(spark):
    docs = documents(spark, [])
    assert collect_tuples(line_report(docs, find_repeated_lines(docs))) == []
