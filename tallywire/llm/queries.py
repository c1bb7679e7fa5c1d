"""Queries that run each operator on a folder of corpus tables, stored as ``<table>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.llm.decontamination import find_contamination
from tallywire.llm.html_extraction import extract_main_text
from tallywire.llm.jaccard_join import JaccardJoin
from tallywire.llm.katz import fit_katz
from tallywire.llm.language_id import fit_language_identifier
from tallywire.llm.line_dedup import line_report, find_repeated_lines
from tallywire.llm.packing import plan_batches
from tallywire.llm.quality import fit_quality_classifier, extract_text_features
from tallywire.llm.search import top_k_search
from tallywire.llm.tokenizer import Tokenizer
from tallywire.llm.toxicity import (
    SEED_WORDS,
    fit_chain,
    labelled_sample,
    with_seed_categories,
)
from tallywire.session import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out(fold: int) -> Column:
    """Flag documents in the given fold (one of five), which must be excluded from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold).alias("held_out")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by word 10-gram overlap."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest other vectors for every twentieth id, by inner product after quantizing to steps of 1/64."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * 64))

    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_k_search(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in three or more documents; return per-document line counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return line_report(docs, find_repeated_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using the most common content path for its host."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall and per-category toxicity probabilities for each document.

    The labels only mark documents as toxic or not, so category labels are derived from seed words.
    """
    docs = read_table(spark, folder, "documents")
    categories = [*SEED_WORDS, "other_abuse"]
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out(0))
        .select("doc_id", "toxic")
    )
    chain = fit_chain(
        with_seed_categories(labelled_sample(docs, labels, "toxic"), "toxic"),
        [*categories, "toxic"],
    )
    predicted = (F.col("toxic") > 0.5).cast("int").alias("predicted")
    return chain.score(docs).select(
        "doc_id", held_out(0), F.col("toxic").alias("score"), predicted, *categories
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the smallest id in its connected component (three-word shingles, Jaccard >= 0.9)."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    ).components()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag outliers for that language as rejected."""
    docs = read_table(spark, folder, "documents")
    predictions = fit_language_identifier(docs.where(~held_out(0))).identify(docs)
    return predictions.select(
        "doc_id", held_out(0), "lang_pred", "score", "bits_per_char", "rejected"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model trained on four of the five folds."""
    docs = read_table(spark, folder, "documents")
    model = fit_katz(docs.where(~held_out(1)))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out(1),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a batch and slot to each sequence of up to 2,048 tokens, using 16 length buckets that minimize padding."""
    return plan_batches(read_table(spark, folder, "documents"), Tokenizer())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being labelled high quality, and the prediction at a 0.3 threshold."""
    features = materialize(
        extract_text_features(read_table(spark, folder, "documents"))
    )
    scores = fit_quality_classifier(
        features, read_table(spark, folder, "labels").where(~held_out(0))
    ).score(features)
    return scores.select(
        "doc_id",
        held_out(0),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
