"""JDBC and Kafka sources. The connector JARs must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywire.frames import project
from tallywire.session import collect_bounded


@dataclass(frozen=True)
class JdbcPartitioning:
    """Partitioning options for a parallel JDBC read. Rows outside the bounds are still read."""

    column: str
    lower: int
    upper: int
    partitions: int


def build_jdbc_options(
    url: str,
    query: str,
    partitioning: JdbcPartitioning | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Build JDBC reader options for a pushdown query, wrapped as a subquery to allow partitioned reads."""
    options = {"url": url, "dbtable": f"({query}) source_rows", "fetchsize": fetch_size}
    if partitioning:
        options |= {
            "partitionColumn": partitioning.column,
            "lowerBound": partitioning.lower,
            "upperBound": partitioning.upper,
            "numPartitions": partitioning.partitions,
        }
    return {key: str(value) for key, value in options.items()}


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partitioning: JdbcPartitioning | None = None,
    **options: str,
) -> DataFrame:
    """Read a query result over JDBC. Pass credentials and other reader settings in ``options``."""
    return spark.read.load(
        format="jdbc", **build_jdbc_options(url, query, partitioning) | options
    )


def collect_job_parameters(settings_df: DataFrame) -> dict[str, Any]:
    """Collect a single row as keyword arguments for a job. Nulls are omitted so the job's defaults apply."""
    rows = collect_bounded(settings_df, "rows of job parameters", limit=1)
    if not rows:
        raise ValueError("no row of job parameters")
    return {
        name.lower(): value
        for name, value in rows[0].asDict().items()
        if value is not None
    }


def build_kafka_options(
    brokers: str,
    topics: Sequence[str] = (),
    topic_pattern: str | None = None,
    max_offsets_per_trigger: int = 5_000_000,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Build Kafka stream reader options for either a list of topics or a topic pattern."""
    if bool(topics) == bool(topic_pattern):
        raise ValueError("give either topics or a topic pattern")
    return {
        "kafka.bootstrap.servers": brokers,
        **(
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": topic_pattern}
        ),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``counter_messages`` schema."""
    return project(
        kafka_df,
        "topic",
        partition_no="`partition`",
        offset_no="`offset`",
        message_key="CAST(key AS STRING)",
        payload="CAST(value AS STRING)",
        arrived_at="`timestamp`",
    )


def read_topics(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a Kafka stream using options from :func:`build_kafka_options` and any ``kafka.*`` security settings."""
    return from_kafka_records(spark.readStream.load(format="kafka", **options))
