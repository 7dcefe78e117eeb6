"""Typed projections per event type, including payload fields not stored in the event table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstream.operators.parsing import valid_events
from tillstream.schema import ADDRESS_PARTS, ENVELOPE, PAYLOADS


def project_typed_payload(messages: DataFrame, payload_type: str) -> DataFrame:
    """Flatten valid messages of a ``PAYLOADS`` type into offset, envelope and payload columns.

    ``event_type`` is included only when several event types share the payload type.
    """
    payload = PAYLOADS[payload_type]
    events = valid_events(
        messages, *ENVELOPE, *payload.fields, types=payload.event_types
    )
    envelope_fields = [name for name in ENVELOPE if name != "event_type"]
    if len(payload.event_types) > 1:
        envelope_fields.append("event_type")
    payload_columns = [
        column for name in payload.fields for column in flat_columns(name)
    ]
    return events.select("msg_offset", *envelope_fields, *payload_columns)


def flat_columns(name: str) -> list[Column]:
    """Flatten ``shipping_address`` into one column per part; return other fields unchanged."""
    if name == "shipping_address":
        return [col(name)[part].alias(f"shipping_{part}") for part in ADDRESS_PARTS]
    return [col(name)]
