"""Publish alarm messages as one JSON object per row, with timestamps in epoch milliseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywire.frames import extend, project
from tallywire.functions.periods import date_key
from tallywire.session import materialize, resolve_output_dir
from tallywire.sinks.tables import PartitionedTable


def _timestamps_to_millis(df: DataFrame) -> DataFrame:
    return extend(
        df,
        **{
            name: f"unix_millis({name})"
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        },
    )


def publish(df: DataFrame, out_dir: str | None, topic: str) -> DataFrame:
    """Append the rows to the topic's output directory and return them.

    As with a Kafka topic, delivery is at-least-once: a rerun produces duplicate messages.
    """
    df = materialize(df)
    topic_dir = f"{resolve_output_dir(df.sparkSession, out_dir)}/outgoing/{topic}"
    _timestamps_to_millis(df).write.json(
        topic_dir, mode="append", ignoreNullFields=False
    )
    return df


def publish_deduplicated(
    df: DataFrame, keys: Sequence[str], out_dir: str | None, topic: str
) -> DataFrame:
    """Like :func:`publish`, but skip rows whose keys and ``event_time`` were already published.

    The output itself is the deduplication state. It is partitioned by day, and only the days in ``df`` are read.
    """
    df, topic_dir = (
        materialize(df),
        f"{resolve_output_dir(df.sparkSession, out_dir)}/outgoing/{topic}",
    )
    messages_df = _timestamps_to_millis(df)
    day_expr = date_key("timestamp_millis(event_time)")
    outbox = PartitionedTable.like(
        messages_df.select(*keys, "event_time"), topic_dir, {"day": day_expr}, "json"
    )
    unsent_df = messages_df.join(
        outbox.read_folders(outbox.folders_of(messages_df)),
        [*keys, "event_time"],
        "left_anti",
    )
    extend(unsent_df, day=day_expr).write.partitionBy("day").json(
        topic_dir, mode="append", ignoreNullFields=False
    )
    return df


def to_kafka_messages(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize rows to ``key`` and ``value`` for Spark's Kafka sink. Equal keys go to the same partition."""
    return project(
        _timestamps_to_millis(df),
        key=f"to_json(struct({', '.join(keys)}))",
        value="to_json(struct(*))",
    )


def send_to_topic(
    df: DataFrame, keys: Sequence[str], brokers: str, topic: str, **options: str
) -> None:
    """Send the rows to Kafka. The connector JAR must be on Spark's classpath."""
    to_kafka_messages(df, keys).write.save(
        format="kafka", topic=topic, **{"kafka.bootstrap.servers": brokers} | options
    )
