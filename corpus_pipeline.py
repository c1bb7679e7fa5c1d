"""Five-stage pipeline from raw documents to training batches. Each stage reads the previous stage's saved output.

Every stage except the last preserves its input columns, including any extra ones. All stages
accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.llm.decontamination import remove_contamination
from tallywire.llm.frames import new_scratch_path
from tallywire.llm.jaccard_join import JaccardJoin
from tallywire.llm.language_id import fit_language_identifier
from tallywire.llm.line_dedup import drop_lines, find_repeated_lines
from tallywire.llm.packing import plan_batches
from tallywire.llm.queries import read_table
from tallywire.llm.tokenizer import Tokenizer
from tallywire.session import generate_run_name
from tallywire.storage import glob_paths


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop documents that match no known language or have no letters.

    Documents with a null ``lang`` are classified like any other.
    """
    return fit_language_identifier(docs).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each only in the document with the highest id."""
    return _drop_empty_docs(drop_lines(docs, find_repeated_lines(docs)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Clustering uses five-word shingles and a Jaccard threshold of 0.8. Documents with no words are always kept.
    """
    return JaccardJoin(docs).deduplicated()


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that shares ten consecutive words with a benchmark item."""
    return _drop_empty_docs(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence a length bucket, batch and slot. Null or empty text becomes a single end token."""
    return plan_batches(docs, Tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, writing each stage's output under its name.

    Output goes to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Rerunning
    with the same ``out_dir`` resumes after the last completed stage and ignores incomplete attempts.
    """
    base_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        markers = glob_paths(spark, f"{base_dir}/{name}/*/_SUCCESS")
        path = (
            markers[0].removesuffix("/_SUCCESS")
            if markers
            else f"{base_dir}/{name}/{generate_run_name()}"
        )
        if not markers:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _drop_empty_docs(docs: DataFrame) -> DataFrame:
    """Drop documents whose text is null, empty or blank, and recompute ``n_chars`` if present."""
    valid_df = docs.where(F.col("text").rlike(r"\S"))
    return (
        valid_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else valid_df
    )
