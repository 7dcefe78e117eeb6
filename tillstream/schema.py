"""Event schema: the single source of truth for parsing, table definitions and column order."""

from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

LOGIN = "login"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PAYMENT_SUCCESS = "payment_success"
PAYMENT_FAILURE = "payment_failure"

PAYMENT_TYPES = (PAYMENT_SUCCESS, PAYMENT_FAILURE)
CART_TYPES = (ADD_TO_CART, CHECKOUT, *PAYMENT_TYPES)
EVENT_TYPES = (LOGIN, PRODUCT_VIEW, *CART_TYPES)

# Expected categorical values. Other values are still ingested, and the audits report them.
DEVICES = ("desktop", "mobile", "tablet")
CATEGORIES = ("electronics", "clothing", "books", "home")
REFERRERS = ("homepage", "search", "email", "ads")
PAYMENT_METHODS = ("credit_card", "paypal", "apple_pay")

# Fields common to all events, in request validation order.
ENVELOPE = {
    "event_id": "string",
    "event_type": "string",
    "user_id": "int",
    "session_id": "string",
    "location": "string",
    "device": "string",
    "timestamp": "timestamp",
}


class Payload(NamedTuple):
    """Fields that specific event types carry in addition to the envelope."""

    event_types: tuple[str, ...]
    fields: dict[str, str]


ADDRESS_PARTS = ("street", "city", "state", "zip")

PAYLOADS = {
    "login": Payload(
        (LOGIN,),
        {
            "ip_address": "string",
            "login_method": "string",
            "user_agent": "string",
            "success": "boolean",
        },
    ),
    "product_view": Payload(
        (PRODUCT_VIEW,),
        {
            "product_id": "string",
            "category": "string",
            "search_query": "string",
            "referrer": "string",
            "duration_seconds": "int",
        },
    ),
    "add_to_cart": Payload(
        (ADD_TO_CART,),
        {
            "product_id": "string",
            "quantity": "int",
            "price": "double",
            "cart_id": "string",
            "was_wishlist_item": "boolean",
        },
    ),
    "checkout": Payload(
        (CHECKOUT,),
        {
            "cart_id": "string",
            "total_items": "int",
            "total_value": "double",
            "shipping_address": f"struct<{','.join(f'{part}:string' for part in ADDRESS_PARTS)}>",
            "payment_method_selected": "string",
        },
    ),
    "payment": Payload(
        PAYMENT_TYPES,
        {
            "order_id": "string",
            "cart_id": "string",
            "amount": "double",
            "payment_method": "string",
            "transaction_id": "string",
            "failure_reason": "string",
        },
    ),
}

FIELD_TYPES = ENVELOPE | {
    name: sql_type
    for payload in PAYLOADS.values()
    for name, sql_type in payload.fields.items()
}

# Events missing a required field are not loaded. Those missing an identity field are also logged.
IDENTITY_FIELDS = ("event_id", "event_type")
REQUIRED_FIELDS = (*IDENTITY_FIELDS, "user_id", "timestamp")

# The columns of a new event table, in order. All except event_date are event fields.
TABLE_COLUMNS = (
    "event_id",
    "event_type",
    "user_id",
    "product_id",
    "session_id",
    "location",
    "device",
    "timestamp",
    "event_date",
    "ip_address",
    "category",
    "quantity",
    "price",
    "order_id",
    "amount",
)
PARTITION_COLUMNS = ("event_type", "event_date")

TABLE_SCHEMA = {name: FIELD_TYPES.get(name, "string") for name in TABLE_COLUMNS}
STORED_FIELDS = {
    name: FIELD_TYPES[name] for name in TABLE_COLUMNS if name in FIELD_TYPES
}

REQUEST_SCHEMA = {"request_id": "bigint", "received_at": "timestamp", "body": "string"}
MESSAGE_SCHEMA = {
    "msg_offset": "bigint",
    "key": "binary",
    "value": "binary",
    "published_at": "timestamp",
}
BACKFILL_SCHEMA = STORED_FIELDS | {"timestamp": "string"}
ERASURE_SCHEMA = {
    "erasure_id": "bigint",
    "user_id": "bigint",
    "requested_at": "timestamp",
}

# A random suffix prevents collisions with client-defined column names.
_WORKING_COLUMN_TOKEN = uuid4().hex[:12]


def working_column(name: str) -> str:
    """Return a collision-safe name for a temporary column. The column must not be stored."""
    return f"_{name}_{_WORKING_COLUMN_TOKEN}"


def field_types(*names: str) -> dict[str, str]:
    """Map the given event fields to their SQL types."""
    return {name: FIELD_TYPES[name] for name in names}


def quoted(name: str) -> str:
    """Quote a SQL identifier. Client-defined field names may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())
