"""Input table schemas and schema validation."""

from pyspark.sql.types import StructType

FEED = "feed_actions"
MESSAGES = "message_actions"
FEED_EXPORTS = "feed_exports"
MESSAGE_EXPORTS = "message_exports"
SLICE_LOADS = "slice_loads"
EXPERIMENT_PLANS = "experiment_plans"
ALERT_RULES = "alert_rules"
OUTBOX = "outbox"

_EXPORTS_SCHEMA = "export_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"

SCHEMAS = {
    FEED: """
        event_time TIMESTAMP_NTZ, user_id BIGINT, action STRING, exp_group INT,
        age INT, gender INT, os STRING, arrived_at TIMESTAMP_NTZ""",
    MESSAGES: """
        event_time TIMESTAMP_NTZ, user_id BIGINT, receiver_id BIGINT,
        age INT, gender INT, os STRING, arrived_at TIMESTAMP_NTZ""",
    FEED_EXPORTS: _EXPORTS_SCHEMA,
    MESSAGE_EXPORTS: _EXPORTS_SCHEMA,
    SLICE_LOADS: """
        event_date DATE, dimension STRING, dimension_value STRING, views BIGINT, likes BIGINT,
        messages_received BIGINT, messages_sent BIGINT, users_received BIGINT, users_sent BIGINT,
        loaded_at TIMESTAMP_NTZ""",
    EXPERIMENT_PLANS: """
        plan_id BIGINT, title STRING, control_group INT, treatment_group INT,
        start_date DATE, end_date DATE""",
    ALERT_RULES: "rule_id BIGINT, metric STRING, detector STRING, setting DOUBLE",
    OUTBOX: "channel STRING, message_key STRING, ts TIMESTAMP_NTZ, text STRING",
}


class SchemaError(ValueError):
    """A table is missing a declared column or has a column of the wrong type."""


def validate_columns(actual: StructType, expected: StructType, context: str) -> None:
    """Raise ``SchemaError`` listing all missing or mistyped columns. Extra columns are allowed."""
    if errors := describe_schema_errors(actual, expected):
        raise SchemaError(f"{context}: {errors}")


def describe_schema_errors(actual: StructType, expected: StructType) -> str:
    """Describe all missing or mistyped columns, or return an empty string if there are none."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return "; ".join(errors)
