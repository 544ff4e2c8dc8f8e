"""Strict JSON payload parsing using only built-in Spark expressions.

`from_json` alone cannot validate a message: it parses `5` and `"5"` to the same string, rounds
decimals to doubles, and ignores anything after the first value. Three cheap rewrites fix this.
Every string is prefixed with a tag, so a value's JSON type can be inferred from its parsed text.
Decimals are quoted with a different tag, which preserves their original text. The payload is also
wrapped in an array whose end marker is reached only if the payload is exactly one value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

Converter = Callable[[Column, DataType], Column]

# A space is safe after any quote: it tags the string after an opening quote and is ignored after a
# closing quote.
_STRING_TAG = " "
_NUMBER_TAG = "#"
_END_MARKER = "end"
# Rewritten as Unicode escapes first, so the only remaining quotes are string delimiters.
_ESCAPES = {"\\\\": r"\u005c", '\\"': r"\u0022"}
# Skips strings and plain integers to match the next number whose text the parser would alter.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"]*+"|(?:-?[1-9][0-9]*+|0)(?![.eE]))*+)'
    r"(-?(?:[1-9][0-9]*+|0)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,}\]])"
)
# Cheaper pre-check, since most payloads contain no such number.
_LOSSY_NUMBER_HINT_PATTERN = r"[0-9](?:[.eE]|(?<=-0)[^0-9])"
_TAGGED_VALUE_PATTERN = (
    rf'("){_STRING_TAG}((?:[^"\\]++|\\.)*+")|"{_NUMBER_TAG}([^"]*+)"'
)
_INTEGER_PATTERN = r"-?[0-9]+\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    # The parser's default limits would reject valid messages with long or deeply nested values.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}


def parse_payload(payload_col: str, field_names: Sequence[str] | None = None) -> Column:
    """Parse `field_names`, or all fields if None. Pass the result to `get_payload_object`."""
    if field_names is None:
        object_type = MapType(StringType(), StringType())
    else:
        tagged_names = [_STRING_TAG + name for name in field_names]
        object_type = StructType(
            [StructField(name, StringType()) for name in [*tagged_names, _END_MARKER]]
        )
    schema = (
        StructType().add("items", ArrayType(object_type)).add("damaged", StringType())
    )
    text = unicode_escaped = F.col(payload_col).cast("string")
    for escape, replacement in _ESCAPES.items():
        unicode_escaped = F.replace(unicode_escaped, F.lit(escape), F.lit(replacement))
    normalized = F.try_validate_utf8(
        F.when(text.contains("\\"), unicode_escaped).otherwise(text)
    )
    tagged = F.replace(normalized, F.lit('"'), F.lit('"' + _STRING_TAG))
    with_number_tags = F.regexp_replace(
        tagged, _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )
    tagged = F.when(text.rlike(_LOSSY_NUMBER_HINT_PATTERN), with_number_tags).otherwise(
        tagged
    )
    wrapped = F.concat(
        F.lit('{"items":['), tagged, F.lit(f',{{"{_END_MARKER}":""}}]}}')
    )
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def get_payload_object(parsed: Column) -> Column:
    """Return the parsed fields, or null unless the payload was one complete UTF-8 JSON object."""
    items = parsed["items"]
    is_complete = parsed["damaged"].isNull() & F.get(items, 1)[_END_MARKER].isNotNull()
    return F.when(is_complete, F.get(items, 0))


def get_json_field(json_object: Column, name: str) -> Column:
    """Return a field's tagged value for the functions below, or null if missing or JSON null."""
    return json_object[_STRING_TAG + name]


def deduplicate_keys(json_object: Column) -> Column:
    """Deduplicate the field map, keeping the last occurrence of each key."""
    keys = F.map_keys(json_object)
    deduplicated_entries = F.filter(
        F.map_entries(json_object),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, json_object).otherwise(
        F.map_from_entries(deduplicated_entries)
    )


def json_type(value: Column) -> Column:
    """Return the value's JSON type: string, integer, float, boolean, object or array.

    The result is null for a missing field or JSON null.
    """
    return (
        F.when(value.startswith(_STRING_TAG), "string")
        .when(value.rlike(rf"\A{_NUMBER_TAG}?{_INTEGER_PATTERN}"), "integer")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isNotNull(), "float")
    )


def expected_json_type(kind: DataType) -> str:
    """Return the JSON type used to serialize the given Spark type."""
    if isinstance(kind, StringType):
        return "string"
    if isinstance(kind, IntegralType):
        return "integer"
    raise TypeError(
        f"message fields are text or whole numbers, not {kind.simpleString()}"
    )


def get_string_value(value: Column) -> Column:
    """Return the untagged text of a JSON string, or null for any other type."""
    return F.when(
        value.startswith(_STRING_TAG), F.substr(value, F.lit(len(_STRING_TAG) + 1))
    )


def strict_value(value: Column, kind: DataType) -> Column:
    """Cast the value to `kind`, returning null on a JSON type mismatch or overflow."""
    if expected_json_type(kind) == "string":
        return get_string_value(value)
    return F.when(
        ~value.startswith(_STRING_TAG), _get_number_text(value).try_cast(kind)
    )


def lenient_value(value: Column, kind: DataType) -> Column:
    """Cast like `strict_value`, but let string columns accept other types as their JSON text."""
    if expected_json_type(kind) != "string":
        return strict_value(value, kind)
    json_text = F.regexp_replace(
        _get_number_text(value), _TAGGED_VALUE_PATTERN, "$1$2$3"
    )
    return F.coalesce(get_string_value(value), json_text)


def repaired_value(value: Column, kind: DataType) -> Column:
    """Cast like `strict_value`, but coerce numbers to strings and quoted digits to integers."""
    if expected_json_type(kind) == "string":
        coerced = F.when(
            json_type(value).isin("integer", "float"), _get_number_text(value)
        )
    else:
        coerced = F.when(
            value.rlike(rf"\A{_STRING_TAG}{_INTEGER_PATTERN}"),
            get_string_value(value).try_cast(kind),
        )
    return F.coalesce(strict_value(value, kind), coerced)


def _get_number_text(value: Column) -> Column:
    return F.ltrim(value, F.lit(_NUMBER_TAG))
