"""Parsing and serialization of event JSON. These functions never raise on malformed data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    concat,
    from_json,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from tillstream.functions.event_time import parse_event_time
from tillstream.schema import to_ddl, working_column

_CORRUPT_RECORD_COLUMN = working_column("malformed")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_READ_AS_TEXT = ("string", "timestamp")


def decode_value(value: Column) -> Column:
    """Decode message bytes to a string. The JSON functions read invalid UTF-8 as U+FFFD."""
    return value.cast("string")


def parse_raw_fields(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse JSON ``text`` into a struct of raw ``fields`` (name to SQL type) for ``cast_fields``.

    Non-text fields are read as variants. Casting them inside ``from_json`` would make a type
    mismatch look like a syntax error, and would let a duplicate key keep an earlier value when
    its last value has the wrong type.
    """
    raw_schema = {
        name: "string" if sql_type in _READ_AS_TEXT else "variant"
        for name, sql_type in fields.items()
    }
    return from_json(
        text,
        to_ddl(raw_schema | {_CORRUPT_RECORD_COLUMN: "string"}),
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def cast_fields(raw_struct: Column, fields: Mapping[str, str], text: Column) -> Column:
    """Cast a ``parse_raw_fields`` result to its SQL types. Return null if the JSON is malformed.

    Nested objects are reparsed from ``text`` because variants normalize number formatting and
    reorder keys.
    """

    def cast_field(name: str, sql_type: str) -> Column:
        value = raw_struct[name]
        if sql_type in ("string", "variant"):
            return value
        if sql_type.startswith("struct<"):
            nested_struct = from_json(text, to_ddl({name: sql_type}))[name]
            return when(schema_of_variant(value).startswith("OBJECT"), nested_struct)
        return (
            parse_event_time(value)
            if sql_type == "timestamp"
            else strict_cast(value, sql_type)
        )

    columns = [
        cast_field(name, sql_type).alias(name) for name, sql_type in fields.items()
    ]
    return when(is_well_formed(raw_struct), struct(*columns))


def is_well_formed(raw_struct: Column) -> Column:
    """Check whether a ``parse_raw_fields`` result was fully parsed, with no syntax errors."""
    return raw_struct[_CORRUPT_RECORD_COLUMN].isNull()


def strict_cast(value: Column, sql_type: str) -> Column:
    """Cast a JSON variant to ``sql_type``, returning null if its JSON type doesn't match."""
    if sql_type in ("int", "bigint"):
        matches_type = is_integer_literal(value)
    elif sql_type == "double":
        matches_type = is_number(value)
    elif sql_type == "string":
        matches_type = is_string(value)
    elif sql_type == "boolean":
        matches_type = schema_of_variant(value) == "BOOLEAN"
    else:
        raise ValueError(f"event fields can't have the type {sql_type}")
    return when(matches_type, value.try_cast(sql_type))


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(value.isNotNull(), "number")
    )


def is_string(value: Column) -> Column:
    """Check whether a JSON variant is a string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether a JSON variant is an unquoted number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def is_integer_literal(value: Column) -> Column:
    """Check whether a JSON variant is an integer literal that fits in 64 bits."""
    return schema_of_variant(value) == "BIGINT"


def cast_to_long(value: Column, quoted_form: str) -> Column:
    """Cast a JSON variant to a 64-bit integer, returning null if it doesn't represent one.

    Accepts numbers such as ``12``, ``12.0`` and ``1.2e1``, and strings that fully match the
    regular expression ``quoted_form``.
    """
    variant_type = schema_of_variant(value)
    is_integral = (
        when(variant_type == "BIGINT", True)
        .when(
            variant_type == "STRING",
            value.try_cast("string").rlike(rf"^(?:{quoted_form})\z"),
        )
        .when(variant_type == "DOUBLE", value.try_cast("double") % 1 == 0)
        .otherwise(variant_type.like("DECIMAL(%,0)"))
    )
    return when(is_integral, value.try_cast("bigint"))


def parse_single_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse fields into a struct of variants, or null unless ``text`` is one strict JSON object.

    Spark's parsers stop after the first value. To reject trailing content, the text is parsed
    wrapped in braces and again in brackets, since no trailing content is valid in both.
    """
    schema = f"struct<{to_ddl(dict.fromkeys(field_names, 'variant'))}>"
    wrapper_map = from_json(
        concat(lit('{"":'), text, lit("}")),
        f"map<string,{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    value_count = json_array_length(concat(lit("["), text, lit("]")))
    return when(value_count == 1, wrapper_map[""])


def parse_json_members(text: Column, value_type: str = "variant") -> Column:
    """Parse the leading JSON object in ``text`` into a map, keeping the last value for each key."""

    def deduplicate_keys(parsed: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            later_keys = F.slice(map_keys(parsed), index + 2, size(parsed))
            return ~array_contains(later_keys, entry["key"])

        deduplicated = map_from_entries(
            F.filter(map_entries(parsed), is_last_occurrence)
        )
        return when(has_duplicates(map_keys(parsed)), deduplicated).otherwise(parsed)

    # Bind the map to a lambda argument so the JSON is parsed once rather than on every reference.
    return transform(
        array(from_json(text, f"map<string,{value_type}>")), deduplicate_keys
    )[0]


def has_duplicates(values: Column) -> Column:
    """Check whether an array contains duplicates."""
    return size(array_distinct(values)) < size(values)


def replace_member(text: Column, name: str, new_json: Column) -> Column:
    """Replace the value of ``name`` in a JSON object with ``new_json`` and deduplicate its keys.

    Numbers are read as strings because a variant would normalize ``2.0`` to ``2``, changing the
    type that downstream readers infer.
    """

    def serialize_member(key: Column, value: Column, raw_value: Column) -> Column:
        value_json = (
            when(key == name, new_json)
            .when(json_kind(value).isin("string", "null"), to_json(value))
            .otherwise(raw_value)
        )
        return concat(to_json(key.cast("variant")), lit(":"), value_json)

    members = map_zip_with(
        parse_json_members(text), parse_json_members(text, "string"), serialize_member
    )
    return concat(lit("{"), array_join(map_values(members), ","), lit("}"))
