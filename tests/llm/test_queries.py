"""Test queries on the sample tables against equivalent SQL where possible, otherwise by held-out accuracy."""

from pathlib import Path

import duckdb
import pytest

from tallywire.llm import queries
from tallywire.llm.__main__ import main
from tests.support import assert_same_rows, arrow_to_dicts, collect_tuples

SQL_PATHS = {
    path.stem: path for path in sorted(Path(queries.__file__).parent.glob("sql/*.sql"))
}


@pytest.fixture(scope="module")
def folder(sample_network):
    return sample_network.folder


@pytest.mark.parametrize("name", SQL_PATHS)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = conn.sql(SQL_PATHS[name].read_text()).to_arrow_table()
    actual = getattr(queries, name)(spark, folder)
    assert len(expected) and actual.columns == expected.column_names
    assert_same_rows(
        collect_tuples(actual),
        [tuple(row.values()) for row in arrow_to_dicts(expected)],
    )


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (
            queries.document_languages,
            "documents",
            "lang_pred = lang AND NOT rejected",
            0.98,
        ),
        (queries.quality_scores, "labels", "predicted = quality", 0.98),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
        (queries.language_model_scores, "documents", "score > base_score", 0.85),
    ],
)
def test_held_out_accuracy(spark, folder, query, table, is_right, least):
    held_out_df = (
        query(spark, folder)
        .where("held_out")
        .join(queries.read_table(spark, folder, table), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= least


def test_page_texts_exclude_markup_and_footer(spark, folder):
    pages = collect_tuples(queries.page_texts(spark, folder))
    assert len(pages) == queries.read_table(spark, folder, "pages").count()
    assert all(
        num_chars == len(text) > 0 and "<p>" not in text and "©" not in text
        for _, _, text, num_chars in pages
    )


def test_cli_writes_batches_with_low_padding_overhead(spark, folder, tmp_path):
    main(["packed_batches", folder, str(tmp_path / "batches")])
    batches = spark.read.parquet(str(tmp_path / "batches"))
    assert batches.selectExpr("sum(n_tokens) / sum(padded_length)").first()[0] > 0.9
