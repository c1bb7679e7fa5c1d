"""Test the pipeline end to end on a corpus with one synthetic case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, frame, generate_text, with_edge_case_rows
from tests.support import list_data_files, collect_tuples

NOTICE = generate_text("notice", 60)
PASSAGE = generate_text("benchmark", 30)
CLEAN_DOCS = [
    (seed, generate_text(seed, 80, language), language)
    for seed, language in enumerate(["north", "south"] * 60)
]
DIRTY_DOCS = [
    (200, "the quick brown fox jumps over the lazy dog again and again", None),
    *(
        (seed, f"{generate_text(seed, 40)}\n{NOTICE}", "north")
        for seed in (201, 202, 203)
    ),
    (199, NOTICE, "north"),
    (204, generate_text(2, 79), None),
    (
        205,
        f"{generate_text(205, 30)} [{PASSAGE}] {generate_text(206, 20_000)}",
        "north",
    ),
]


def _write_inputs(spark, input_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(str(input_dir / "documents.parquet"))
    frame(spark, [(1, PASSAGE)], "item_id long, text string").write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return docs


def test_each_stage_handles_its_case_and_preserves_clean_documents(spark, tmp_path):
    docs = _write_inputs(spark, tmp_path, with_edge_case_rows(CLEAN_DOCS + DIRTY_DOCS))
    out_dir = tmp_path / "out"
    batches = corpus_pipeline.run(spark, str(tmp_path), out_dir=str(out_dir))
    stage_dfs = [
        spark.read.parquet(str(out_dir / name / "*"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == docs.dtypes and df.where("n_chars <> length(text)").isEmpty()
        for df in stage_dfs
    )

    lang_filtered, line_deduped, doc_deduped, decontaminated = (
        dict(collect_tuples(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert (
        lang_filtered.keys().isdisjoint({200, 9000, 9001, 9002, 9003})
        and 204 in line_deduped
    )
    assert [doc_id for doc_id, text in line_deduped.items() if NOTICE in text] == [
        203
    ] and 199 not in line_deduped
    assert line_deduped.keys() - doc_deduped.keys() == {204} and stage_dfs[
        2
    ].count() == len(doc_deduped)
    assert decontaminated == doc_deduped | {205: doc_deduped[205].replace(PASSAGE, "")}
    assert all(decontaminated[doc_id] == text for doc_id, text, _ in CLEAN_DOCS)
    assert {row[0] for row in collect_tuples(batches)} == decontaminated.keys()


def test_handles_empty_table_and_resumes_interrupted_run(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    _write_inputs(spark, tmp_path, [])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], ("near_duplicates", interrupt)],
        )
        corpus_pipeline.run(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    files_before_resume = list_data_files(tmp_path / "out")
    assert corpus_pipeline.run(
        spark, str(tmp_path), out_dir=str(tmp_path / "out")
    ).isEmpty()
    assert files_before_resume and files_before_resume < list_data_files(
        tmp_path / "out"
    )
