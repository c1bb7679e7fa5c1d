"""Input table schemas and key columns shared across modules."""

from collections.abc import Iterable

# The columns by which a rule or report filters the KPI store. With the node name, they identify a time series.
SCOPE_KEY = ("domain", "vendor", "technology", "datalevel", "frequency")
SERIES_KEY = ("nodename", *SCOPE_KEY)

# Alarm key columns, compared with null-safe equality. A clear message only needs to match CLEAR_KEY.
CLEAR_KEY = ("external_id", "alarm_code", "subentity", "entity_id", "entity_name")
ALARM_KEY = (*CLEAR_KEY, "domain", "vendor", "technology")

FEED_KEY = ("domain", "vendor", "technology")

LAKE_HEADER_COLUMNS = (
    "interface_name",
    "host",
    "vendor",
    "category",
    "frequency",
    "slot_key",
    "ptime",
)

# Cell columns present in every lake. The counter catalog may define additional ones.
BASIC_CELLS = range(1, 13)

# Readings keyed by counter id, present only in loaded lakes. When populated, it takes precedence over the cell columns.
BY_COUNTER_COLUMN = "by_counter"


def string_columns_ddl(*names: str) -> str:
    """Build a DDL fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in names)


def lake_schema(extra_cells: Iterable[int] = ()) -> str:
    """Build the lake's DDL schema from the header columns, the basic cells and ``extra_cells``."""
    return string_columns_ddl(
        *LAKE_HEADER_COLUMNS,
        *(f"c{cell}" for cell in sorted({*BASIC_CELLS, *extra_cells})),
    )


SCHEMAS = {
    "counter_messages": """
        topic string, partition_no int, offset_no bigint, message_key string, payload string, arrived_at timestamp""",
    "landing_files": "file_path string, vendor string, modified_at timestamp, content binary",
    "counter_lake": lake_schema(),
    "kpi_store": f"""
        {string_columns_ddl(*SERIES_KEY)}, slot_ts timestamp, networktype string,
        kpijson map<string, string>, metajson map<string, string>""",
    "network_elements": f"""
        element_id bigint, parent_id bigint,
        {string_columns_ddl("ne_id", "pm_ems_id", "ne_name", "ne_type", "ne_status", "band", *FEED_KEY)},
        {string_columns_ddl("l1", "l2", "l3", "l4", "zone_name")},
        latitude double, longitude double, attributes string, created_at timestamp, deleted boolean""",
    "element_history": f"""
        change_id bigint, changed_at timestamp, element_id bigint, parent_id bigint,
        {string_columns_ddl("ne_id", "pm_ems_id", "ne_name", "ne_type", "ne_status", "band", *FEED_KEY)},
        {string_columns_ddl("l1", "l2", "l3", "l4", "zone_name", "attributes")}, deleted boolean""",
    "alarms": f"""
        alarm_id bigint, {string_columns_ddl(*ALARM_KEY)},
        open_time timestamp, change_time timestamp, closure_time timestamp,
        alarm_status string, severity string, occurrence int, sender_name string, additional_detail string""",
    "alarm_messages": f"""
        message_id bigint, {string_columns_ddl(*ALARM_KEY)}, event_time timestamp,
        severity string, sender_host string, additional_detail string, received_at timestamp""",
    "counter_catalog": """
        counter_id string, category string, counter_name string, sequence_no int,
        node_aggregation string, time_aggregation string, is_delta boolean, is_attribute boolean,
        subcategories array<struct<sequence_no int, allowed string>>""",
    "kpi_formulas": "kpi_code string, kpi_name string, formula string, generic_codes array<string>, deleted boolean",
    "alert_rules": f"""
        {string_columns_ddl("alert_id", "alarm_name", *FEED_KEY, "datalevel", "expression", "configuration")},
        library struct<alarm_code string, default_severity string, classification string, enabled boolean>,
        deleted boolean""",
    "report_configs": f"""
        report_id bigint, {string_columns_ddl("report_name", "report_type", *FEED_KEY, "datalevel", "configuration")}""",
    "processing_audit": f"""
        audit_id bigint, {string_columns_ddl(*FEED_KEY, "data_level")},
        audit_time timestamp, raw_file_count bigint, processed boolean""",
}
