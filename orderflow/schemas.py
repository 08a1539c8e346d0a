"""Field lists and table schemas.

All timestamps are ``timestamp_ntz`` values in UTC. ``created_time``, ``start_at`` and ``end_at``
remain ``YYYY-MM-DDTHH:MM:SSZ`` strings, which sort chronologically.
"""

#: The fields of an order record and their types in the bronze table.
ORDER_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "item_name": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "order_date": "string",
    "created_time": "string",
}

#: Business fields used for change detection. A submission that alters any of them is a change.
VALUE_FIELDS = ("customer_id", "item_name", "quantity", "unit_price", "order_date")

#: A record's source file and ingestion timestamp.
PROVENANCE_FIELDS = ("_source_file", "_ingest_ts")

_RECORD_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in ORDER_FIELDS.items()
)
_PROVENANCE_DDL = "_source_file string, _ingest_ts timestamp_ntz"
_VALUES_DDL = """
    customer_id string, item_name string, quantity bigint, unit_price double,
    order_date timestamp_ntz
"""

INBOUND_FILES = "file_path string, landed_at timestamp_ntz, content string"
LANDED_ORDERS = f"{_RECORD_DDL}, {_PROVENANCE_DDL}"
LINE_DETAILS = (
    "line_no int, is_malformed boolean, _mistyped array<string>, _raw_line string"
)

QUARANTINE = f"""
    order_id string, raw_payload string, rejection_reason string, {_PROVENANCE_DDL},
    rejected_at timestamp_ntz
"""
STAGED = f"order_id string, {_VALUES_DDL}, created_time string, {_PROVENANCE_DDL}"
#: A staged row's source line number and the hash of the quarantined record it was recovered from.
STAGED_ORIGIN = "line_no int, _recovered_from string"
ORDER_VALUES = f"order_id string, {_VALUES_DDL}"
VERSIONS = f"order_id string, start_at string, end_at string, {_VALUES_DDL}"
HISTORY = f"{VERSIONS}, {_PROVENANCE_DDL}"
LATEST_ORDERS = f"{ORDER_VALUES}, created_time string, is_updated boolean"
EVENTS = f"{ORDER_VALUES}, created_time string, event_ts timestamp_ntz"
CHAIN_EVENTS = f"order_id string, start_at string, prior_start_at string, {_VALUES_DDL}"
ORDER_CHANGES = (
    f"order_id string, created_time string, change_kind string, {_VALUES_DDL}"
)
LOOKUPS = "lookup_id bigint, order_id string, lookup_time string"

EVENT_TOTALS = "event_ts timestamp_ntz, events bigint, amount double"
REJECTION_TOTALS = "rejected_at timestamp_ntz, rejections bigint"
HISTORY_TOTALS = "item_name string, is_current boolean, versions bigint"
HOURLY_TREND = "hour timestamp_ntz, order_count bigint"
DAILY_TREND = "day date, order_count bigint"
ITEM_COUNTS = "item_name string, order_count bigint"
TOP_ITEMS = f"item_rank int, {ITEM_COUNTS}"
SUMMARY = """
    order_count_cumulative bigint, order_count_rolling_24h bigint,
    total_amount_cumulative double, avg_order_value_cumulative double,
    rejection_count_cumulative bigint, rejection_count_rolling_24h bigint,
    active_silver_rows bigint, superseded_silver_rows bigint, computed_at timestamp_ntz
"""

DAILY_EXPECTATIONS = (
    "day date, expectation string, passed_records bigint, failed_records bigint"
)
REJECTION_WINDOWS = (
    "window_start timestamp_ntz, rejection_reason string, rejection_count bigint"
)
ARRIVAL_BURSTS = """
    folder string, first_landed_at timestamp_ntz, last_landed_at timestamp_ntz,
    file_count bigint, total_bytes bigint
"""
RUN_EVENTS = """
    event_id bigint, logged_at timestamp_ntz, deployment string, run_id bigint,
    event_type string, severity string, dataset string, message string,
    details struct<
        state: string, output_rows: bigint, inputs: array<string>,
        expectations: array<struct<name: string, passed: bigint, failed: bigint>>
    >
"""
USER_EVENTS = """
    event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string
"""
PUBLISHED_SNAPSHOTS = """
    snapshot_id bigint, deployment string, published_at timestamp_ntz, document string
"""

#: High-cardinality columns where Parquet would try dictionary encoding and then fall back to plain.
HIGH_CARDINALITY_FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "created_time",
    "start_at",
    "end_at",
    "_source_file",
)
