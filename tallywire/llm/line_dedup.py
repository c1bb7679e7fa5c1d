"""Drop the lines that many documents share, with built-in functions only.

Texts are split at line feeds. A line's key is the line without outer ASCII white space and with A
to Z in lower case; keys are compared by a 128-bit hash. A key of at least ``min_chars`` code points
that at least ``min_docs`` documents hold stays only in its keeper: the greatest ``doc_id`` that
holds it in the first batch that brought it.

A null or empty text is one empty line and stays as it is. Texts of any length are read whole. Rows
that share an id count as one document, and each is cleaned. Rows without an id take no part and
stay unchanged. No rows give no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.frames import (
    with_join_hint,
    look_up,
    new_scratch_path,
    unique_column_name,
)
from tallywire.llm.line_runs import LINE_HASH_COLUMNS, LineRunStore
from tallywire.session import materialize

MIN_CHARS = 20
MIN_DOCS = 3


def find_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """The lines that a whole corpus loses, for ``drop_lines`` or ``line_report``.

    The corpus enters new runs in ``batches`` batches, greatest ids first, and is judged when all are
    in. So each keeper is the greatest id of all, and the result does not depend on ``batches``.
    """
    cuts = docs.select("doc_id").approxQuantile(
        "doc_id", [i / batches for i in range(batches)], 0.01
    )[1:]
    batch = sum(((F.col("doc_id") <= cut).cast("int") for cut in cuts), F.lit(0))
    lines = materialize(_hash_lines(docs, min_chars))
    tallies = materialize(
        _count_docs_per_line(lines.withColumn("batch", batch), "batch")
    )
    runs = LineRunStore(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-runs")
    )
    for number in range(batches):
        runs.add(number, tallies.where(F.col("batch") == number))
    return _find_lines_to_drop(lines, runs.entries(), min_docs)


def find_repeated_lines_incremental(
    docs: DataFrame,
    runs: LineRunStore,
    number: int,
    *,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Add new documents to lasting runs as batch ``number``, and return the lines that they lose.

    Documents count from this and all earlier batches. Running the latest batch again changes nothing
    and gives the same result, so this can be called from ``foreachBatch``.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    tallies = materialize(_count_docs_per_line(lines))
    runs.add(number, tallies)
    return _find_lines_to_drop(lines, runs.entries(tallies), min_docs)


def drop_lines(docs: DataFrame, losses: DataFrame) -> DataFrame:
    """``docs`` without the lost lines in ``text``. All rows and other columns stay, whatever their names."""
    name = unique_column_name(docs, "lost")
    return (
        _join_lines_to_drop(docs, losses, name)
        .withColumn("text", _remaining(F.col(name).lines))
        .drop(name)
    )


def line_report(docs: DataFrame, losses: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text``."""
    lost = F.col("lost.lines")
    return _join_lines_to_drop(docs.select("doc_id", "text"), losses, "lost").select(
        "doc_id",
        F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(lost), F.lit(0)).cast("long").alias("n_dropped"),
        _remaining(lost).alias("text"),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    lines = texts.withColumn("text_hash", F.xxhash64("text")).select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line", "content"),
    )
    content = F.col("content")
    # lower() is many times faster than translate(), but it also changes letters beyond ASCII.
    key = F.when(
        F.octet_length(content) == F.length(content), F.lower(content)
    ).otherwise(F.translate(content, string.ascii_uppercase, string.ascii_lowercase))
    return (
        lines.withColumn("content", F.btrim(content, F.lit(string.whitespace)))
        .where(F.length(content) >= min_chars)
        .withColumn("key", key)
        .selectExpr(
            "doc_id",
            "text_hash",
            "line",
            "xxhash64(key) AS hash_a",
            "xxhash64(1, key) AS hash_b",
        )
    )


def _count_docs_per_line(lines: DataFrame, *keys: str) -> DataFrame:
    holders = F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias(
        "keeper"
    )
    return lines.groupBy(*LINE_HASH_COLUMNS, *keys).agg(*holders)


def _find_lines_to_drop(
    lines: DataFrame, entries: DataFrame, min_docs: int
) -> DataFrame:
    common = materialize(entries.where(F.col("n_docs") >= min_docs))
    judged = look_up(
        lines, common, LINE_HASH_COLUMNS, weight="n_docs", spread=F.col("doc_id")
    )
    lost = judged.where(F.col("doc_id") != F.col("keeper"))
    return materialize(
        lost.groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_set("line")).alias("lines")
        )
    )


def _join_lines_to_drop(docs: DataFrame, losses: DataFrame, name: str) -> DataFrame:
    lost = F.col(name)
    same_text = (F.col("doc_id") == lost.doc_id) & (
        F.xxhash64("text") == lost.text_hash
    )
    return docs.join(
        with_join_hint(losses.select(F.struct("*").alias(name))), same_text, "left"
    )


def _remaining(lost: Column) -> Column:
    """The stretches of lines between the lost ones, joined again."""

    def stretches(lines: Column) -> Column:
        afters = F.array_prepend(lost, -1)
        befores = F.array_append(lost, F.size(lines))
        return F.zip_with(
            afters,
            befores,
            lambda after, before: F.slice(lines, after + 2, before - after - 1),
        )

    # Passing the lines as the only element of an array splits the text once, not once per stretch.
    kept = F.flatten(F.transform(F.array(F.split("text", "\n")), stretches)[0])
    return F.when(lost.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
