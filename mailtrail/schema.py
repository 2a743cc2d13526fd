"""Event classes and the declared schemas of raw, flat and stored mail data."""

from collections.abc import Iterable, Mapping

# Event classes reported by the mail service. Each names a landing folder and a payload field.
EVENT_CLASSES = ("open", "delivery", "complaint", "send", "reject", "bounce", "click")

# Typical order of a message's event classes, used to break timestamp ties.
JOURNEY_ORDER = ("send", "reject", "delivery", "bounce", "open", "click", "complaint")

# Maps each stage's report column to its event class.
STAGE_CLASSES = {
    "rejected": "reject",
    "sent": "send",
    "delivered": "delivery",
    "bounced": "bounce",
    "opened": "open",
    "clicked": "click",
    "complained": "complaint",
}
STAGES = tuple(STAGE_CLASSES)

# The mail struct shared by all event classes, using the service's field names.
MAIL_TYPES = {
    "timestamp": "string",
    "source": "string",
    "sendingAccountId": "string",
    "messageId": "string",
    "destination": "array<string>",
    "headersTruncated": "boolean",
    "tags": "map<string, array<string>>",
    "headers": "array<struct<name: string, value: string>>",
    "commonHeaders": (
        "struct<`from`: array<string>, `to`: array<string>, messageId: string, subject: string>"
    ),
}


def struct_ddl(field_types: Mapping[str, str]) -> str:
    """Build a struct DDL string from a mapping of field names to types."""
    return f"struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in field_types.items())}>"


def input_schema(mail_fields: Iterable[str] = tuple(MAIL_TYPES)) -> str:
    """Build the input schema shared by all event classes, keeping payloads as JSON strings.

    Spark doesn't prune nested fields when it parses JSON, so a job that needs only part of the
    mail struct should list those fields in `mail_fields`.
    """
    string_fields = (
        "eventType",
        "delivery",
        "send",
        "reject",
        "open",
        "bounce",
        "click",
        "complaint",
    )
    mail_ddl = struct_ddl({name: MAIL_TYPES[name] for name in mail_fields})
    return struct_ddl({**dict.fromkeys(string_fields, "string"), "mail": mail_ddl})


RAW_EVENT_SCHEMA = input_schema()

# Output schema of every load, regardless of event class.
FLAT_TYPES = {
    "event_class": "string",
    "etl_time": "timestamp",
    "timestamp": "string",
    "source": "string",
    "account": "string",
    "message_id": "string",
    "from": "array<string>",
    "to": "array<string>",
    "messageId": "string",
    "subject": "string",
    "event_time": "string",
    "event_type": "string",
    "event_subclass": "string",
    "event_recipients": "string",
    "event_data": "string",
    "bucket": "string",
    "filename": "string",
    "completion_time": "timestamp",
}
FLAT_COLUMNS = tuple(FLAT_TYPES)
FLAT_EVENT_SCHEMA = ", ".join(f"`{name}` {dtype}" for name, dtype in FLAT_TYPES.items())

# The event table renames the flat columns that are SQL keywords or easy to confuse.
LOG_COLUMN_RENAMES = {
    "timestamp": "mail_time",
    "from": "mail_from",
    "to": "mail_to",
    "messageId": "header_id",
}
LOG_COLUMNS = tuple(LOG_COLUMN_RENAMES.get(name, name) for name in FLAT_COLUMNS)
_LOG_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in zip(LOG_COLUMNS, FLAT_TYPES.values())
)

TABLE_SCHEMAS = {
    "mail_lines": "line_id bigint, folder string, file_uri string, line_text string",
    "mail_records": f"record_id bigint, folder string, file_uri string, raw_event {RAW_EVENT_SCHEMA}",
    "mail_log": _LOG_SCHEMA,
    "mail_history": _LOG_SCHEMA,
    "mail_requests": (
        "message_id string, recipient array<string>, request_time timestamp, region string"
    ),
    "mail_files": "file_uri string, folder string, modified_at timestamp, size_bytes bigint",
}
