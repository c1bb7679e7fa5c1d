"""Parse router polls: JSON lines of the form ``{"name", "tags", "fields", "timestamp"}``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywire.frames import extend, extend_with_barrier, project
from tallywire.functions.packed import parse_json_object
from tallywire.functions.periods import Period, TimeRange
from tallywire.functions.sql import choose, literal
from tallywire.functions.text import canonical

# Vendors use different tags for the host; the first one present takes precedence.
HOST_TAGS = ("agent_host", "router_ip")
INTERFACE_TAG = "ifDescr"
CATEGORY_ALIASES = {"SNMP": "DEVICE"}

# Epoch seconds have at most ten digits. Larger values are millisecond timestamps.
MAX_EPOCH_SECONDS = 9_999_999_999

SAMPLE_HEADER_COLUMNS = ("category", "entity", "host", "sample_ts", "arrived_at")

_TAGS_SCHEMA = ", ".join(f"{tag} string" for tag in (*HOST_TAGS, INTERFACE_TAG))
_PAYLOAD_SCHEMA = f"name string, tags struct<{_TAGS_SCHEMA}>, fields map<string, string>, timestamp bigint"
_SAMPLE_TIME = f"IF(_line.timestamp BETWEEN 0 AND {MAX_EPOCH_SECONDS}, timestamp_seconds(_line.timestamp), NULL)"
_REJECTION_REASON = """CASE
    WHEN _line IS NULL THEN IF(trim(payload) <> '', 'BAD_JSON', 'EMPTY')
    WHEN sample_ts IS NULL THEN 'BAD_TIMESTAMP'
    WHEN category IS NULL THEN 'NO_NAME'
    WHEN host IS NULL THEN 'NO_HOST'
    WHEN (size(_line.fields) > 0) IS NOT TRUE THEN 'NO_FIELDS'
END"""


def with_sample_time(records_df: DataFrame) -> DataFrame:
    """Add ``sample_ts`` from each ``payload``, or null if missing or invalid. No other field is parsed or validated."""
    parsed_df = extend_with_barrier(
        records_df, _line=parse_json_object("payload", "timestamp bigint")
    )
    return extend(parsed_df, sample_ts=_SAMPLE_TIME).drop("_line")


def parse_polls(records_df: DataFrame) -> DataFrame:
    """Parse and validate each ``payload``, setting ``defect`` to the first rejection reason, or null if valid.

    Also adds ``sample_ts``, ``category``, ``host``, ``entity`` and ``fields``.
    """
    parsed_df = extend_with_barrier(
        records_df, _line=parse_json_object("payload", _PAYLOAD_SCHEMA)
    )
    normalized_df = extend_with_barrier(
        parsed_df,
        sample_ts=_SAMPLE_TIME,
        category=canonical("_line.name"),
        host=f"coalesce({', '.join(canonical(f'_line.tags.{tag}') for tag in HOST_TAGS)})",
    )
    interface_expr = canonical(f"substring_index(_line.tags.{INTERFACE_TAG}, ',', 1)")
    aliases = {name: literal(alias) for name, alias in CATEGORY_ALIASES.items()}
    return extend(
        normalized_df,
        defect=_REJECTION_REASON,
        category=choose("category", aliases, otherwise="category"),
        entity=f"concat_ws('_', host, {interface_expr})",
        fields="_line.fields",
    ).drop("_line")


def samples(records_df: DataFrame) -> DataFrame:
    """Parse the polls and return those that pass validation."""
    return parse_polls(records_df).where("defect IS NULL").drop("defect")


def get_samples_in_range(records_df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the :func:`samples` whose event time is in the range, regardless of arrival time.

    For a topic landed in storage, partitions outside the range are pruned.
    """
    if "slot_time" in records_df.columns:
        records_df = records_df.where(
            time_range.whole(Period.FIVE_MINUTES).contains_folders()
        )
    return samples(records_df).where(time_range.contains("sample_ts"))


def explode_sample_fields(samples_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each sample into one row per field.

    The result has :data:`SAMPLE_HEADER_COLUMNS`, any ``extra_columns``, ``field_no``, ``text`` and ``field``.
    ``field_no`` is 0 for exactly one field of each sample, so samples can still be counted.
    """
    fields_df = samples_df.selectExpr(
        *SAMPLE_HEADER_COLUMNS,
        *extra_columns,
        "posexplode(fields) AS (field_no, field, text)",
    )
    return project(
        fields_df,
        *SAMPLE_HEADER_COLUMNS,
        *extra_columns,
        "field_no",
        "text",
        field="upper(trim(field))",
    )
