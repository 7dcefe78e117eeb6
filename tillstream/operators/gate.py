"""Validation gate: validate the envelope of posted events and encode accepted ones as messages.

The gate is stricter than ingest about required fields (all seven envelope fields, with text as
JSON strings) and more lenient about values (any timestamp string, a user id in any whole-number
format). Fields outside the envelope are not validated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnull,
    json_object_keys,
    lit,
    struct,
    to_json,
    when,
)

from tillstream.functions.json_values import (
    has_duplicates,
    is_integer_literal,
    json_kind,
    parse_json_members,
    replace_member,
    parse_single_json_object,
    strict_cast,
    cast_to_long,
)
from tillstream.operators.parsing import with_computed_columns
from tillstream.operators.quality import any_null
from tillstream.schema import ENVELOPE, REQUEST_SCHEMA

REJECTED_SCHEMA = REQUEST_SCHEMA | {
    "errors": "array<struct<field_name:string,problem:string>>"
}
_QUOTED_USER_ID = r" *[+-]?[0-9]+ *"


def validate_envelope(requests: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` into envelope columns, with null for missing or mistyped fields.

    The ``envelope`` column holds the raw field values and is null for a malformed body. Use
    ``is_accepted`` and ``envelope_errors`` on the result.
    """

    def cast_field(name: str) -> Column:
        raw_value = col("envelope")[name]
        if name == "user_id":
            return cast_to_long(raw_value, _QUOTED_USER_ID)
        return strict_cast(raw_value, "string")

    parsed = with_computed_columns(
        requests, envelope=parse_single_json_object(col("body"), ENVELOPE)
    )
    return with_computed_columns(
        parsed, **{name: cast_field(name) for name in ENVELOPE}
    )


def is_accepted() -> Column:
    """Return whether a validated request passes every check."""
    return ~any_null(list(ENVELOPE))


def envelope_errors() -> Column:
    """Return a validated request's ``(field_name, problem)`` pairs in envelope field order."""
    envelope = col("envelope")

    def build_error(name: str, problem: Column) -> Column:
        return struct(lit(name).alias("field_name"), problem.alias("problem"))

    def build_field_error(name: str) -> Column:
        problem = when(isnull(envelope[name]), "missing").otherwise("wrong_type")
        return when(isnull(name), build_error(name, problem))

    return when(
        envelope.isNull(), array(build_error("body", lit("malformed")))
    ).otherwise(array_compact(array(*map(build_field_error, ENVELOPE))))


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass ``validate_envelope``, including the columns it adds."""
    return validate_envelope(requests).filter(is_accepted())


def validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per request and failed check."""
    return validated.filter(~is_accepted()).select(
        "request_id", inline(envelope_errors())
    )


def ingest_outcomes(validated: DataFrame) -> DataFrame:
    """Count validated requests by outcome, grouping rejected requests by their first error."""
    first_error = col("first_error")
    outcome = when(first_error.isNull(), "accepted").otherwise("rejected")
    reason = (
        when(first_error.isNull(), "ok")
        .when(first_error["problem"] == "malformed", "malformed")
        .otherwise(concat_ws("_", first_error["problem"], first_error["field_name"]))
    )
    return (
        validated.groupBy(
            when(~is_accepted(), envelope_errors()[0]).alias("first_error")
        )
        .agg(count("*").alias("event_count"))
        .select(outcome.alias("outcome"), reason.alias("reason"), "event_count")
    )


def keep_extra_fields(accepted: DataFrame) -> DataFrame:
    """Return one row per accepted request and non-envelope field, regardless of name or type."""
    members = explode(parse_json_members(col("body"))).alias("field_name", "sent")
    extras = accepted.select("request_id", members).filter(
        ~col("field_name").isin(*ENVELOPE)
    )
    raw_value = col("sent")
    kind = col("json_kind")
    return extras.withColumn("json_kind", json_kind(raw_value)).select(
        "request_id",
        "field_name",
        "json_kind",
        when(kind.isin("string", "boolean"), raw_value.try_cast("string")).alias(
            "text_value"
        ),
        when(kind == "number", raw_value.try_cast("double")).alias("number_value"),
        when(kind.isin("object", "array"), to_json(raw_value)).alias("nested_json"),
    )


def encode_keyed_json(accepted: DataFrame, key_field: str = "session_id") -> DataFrame:
    """Encode accepted requests as topic messages, in request order, keyed by an envelope field."""
    return accepted.select(*_message_columns(key_field))


def gate_verdicts(requests: DataFrame, key_field: str = "session_id") -> DataFrame:
    """Map each request to either a ``message`` to publish or a ``rejected`` record with errors."""
    rejected = struct(*REQUEST_SCHEMA, envelope_errors().alias("errors"))
    return validate_envelope(requests).select(
        when(is_accepted(), struct(*_message_columns(key_field))).alias("message"),
        when(~is_accepted(), rejected).alias("rejected"),
    )


def _message_columns(key_field: str) -> list[Column]:
    """Build message columns, normalizing the body to unique keys and an integer literal user id.

    Nearly every body is already normalized and is passed through byte for byte.
    """
    body = col("body")
    has_integer_user_id = is_integer_literal(col("envelope.user_id"))
    is_normalized = ~has_duplicates(json_object_keys(body)) & has_integer_user_id
    normalized_body = replace_member(body, "user_id", col("user_id").cast("string"))
    return [
        col("request_id").alias("msg_offset"),
        col(key_field).cast("string").cast("binary").alias("key"),
        when(is_normalized, body)
        .otherwise(normalized_body)
        .cast("binary")
        .alias("value"),
        col("received_at").alias("published_at"),
    ]
