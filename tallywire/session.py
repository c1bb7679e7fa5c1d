"""Spark session configuration, the shared directory, and helpers to checkpoint, cache and collect data."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywire.storage import get_temp_root

# Catalogs, rules and report definitions are maintained by hand and embedded in the query plan.
# A table with more rows than this is rejected instead of being collected or broadcast.
MAX_DEFINITIONS = 100_000

CONCURRENT_WRITES = 8

# Static settings that can only be applied at session startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set on the session.
SESSION_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Counter data is highly compressible, so even a small file can be too large to broadcast.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, a small shuffle block can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The JVM does not JIT-compile larger methods, and a formula catalog easily reaches this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The JVM's built-in Unicode case mappings are sufficient and avoid the seconds ICU takes to load.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "tallywire", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a SparkSession configured for the jobs."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_DEFAULTS | settings
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        SESSION_DEFAULTS | (local_defaults if _is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return set_utc_timezone(spark)


def set_utc_timezone(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, in which all slots are defined. No other setting affects results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach: ``spark.checkpoint.dir``.

    Only local mode may go without, and then gets a new folder on Spark's default file system.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"{get_temp_root(spark)}/tallywire-{generate_run_name()}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_run_name() -> str:
    """Generate a unique run directory name that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new run path under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/runs/{generate_run_name()}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with multiple consumers, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_DEFINITIONS
) -> list[Row]:
    """Collect a small DataFrame, raising ValueError rather than truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def create_small_df(
    spark: SparkSession, records: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from records held on the driver. Keys not in ``schema`` are ignored."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no tasks are scheduled."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that short ones do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
