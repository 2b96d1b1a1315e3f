"""JSON parsing that enforces strict syntax but tolerates schema mismatches.

Plain ``from_json`` does the opposite: it accepts trailing text after the document, and a single
mismatched element nulls the entire array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    ltrim,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tomelens.functions.structs import bind, struct_of

_CORRUPT_RECORD_COLUMN = "_misfit"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _shallow_schema(data_type: DataType) -> DataType:
    """Return ``data_type`` with array elements and map values typed as unparsed strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: _shallow_schema(field.dataType) for field in data_type}
        )
    return data_type


def _parse_nested(shallow_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            shallow_value,
            lambda element: _parse_by_element(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            shallow_value,
            lambda _, value: _parse_by_element(value, data_type.valueType),
        )
    if isinstance(data_type, StructType):
        fields = (
            _parse_nested(shallow_value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(shallow_value.isNotNull(), struct(*fields))
    return shallow_value


def _parse_by_element(text: Column, schema: StructType) -> Column:
    """Parse array elements and map values individually, so a schema mismatch nulls only the affected element."""
    shallow_value = from_json(text, _shallow_schema(schema), _JSON_OPTIONS)
    return (
        shallow_value
        if _shallow_schema(schema) == schema
        else bind(shallow_value, lambda parsed: _parse_nested(parsed, schema))
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``; return null unless it is exactly one JSON object. Map key order is preserved.

    The text is wrapped in a JSON envelope whose last field is parsed only if the object has no trailing
    content. That field holds a hash of the text, so the input cannot close the envelope itself. Input that
    matches the schema is parsed in one pass; anything else falls back to element-by-element parsing.
    """
    text_hash = xxhash64(text)
    wrapped_json = concat(
        lit('{"documents":['),
        text,
        lit('],"seal":'),
        text_hash.cast("string"),
        lit("}"),
    )

    def unwrap_document(envelope: Column) -> Column:
        is_valid = (
            (envelope["seal"] == text_hash)
            & envelope[_CORRUPT_RECORD_COLUMN].isNull()
            & (array_size(envelope["documents"]) == 1)
        )
        return when(is_valid, envelope["documents"][0])

    def parse_as(data_type: DataType) -> Column:
        envelope_schema = struct_of(
            documents=ArrayType(data_type), seal=LongType()
        ).add(_CORRUPT_RECORD_COLUMN, StringType())
        return bind(
            from_json(wrapped_json, envelope_schema, _JSON_OPTIONS), unwrap_document
        )

    parsed = coalesce(
        parse_as(schema), _parse_by_element(parse_as(StringType()), schema)
    )
    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), parsed)
