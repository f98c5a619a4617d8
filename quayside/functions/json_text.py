"""Expressions over JSON text, built on the parser used by Spark's JSON data source.

These helpers take and return SQL strings, so they work in both SQL lambdas and projections.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# By default, Spark's parser accepts invalid JSON ('single quotes', NaN) and rejects valid long strings.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}
_STRICT_JSON_OPTIONS_SQL = "map({})".format(
    ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items())
)

# Matches a complete JSON string, capturing everything after the opening quote.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+")'
# Captures the JSON text before the next unquoted number, then the number itself.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# In `mark_values` output, captures a string's opening quote and the text after its marker, or a number without quotes.
_MARKED_VALUE = r'(")\$([^"\\]*+(?:\\.[^"\\]*+)*+")|"([^"]*+)"'


def from_json(text: str, sql_type: str) -> str:
    """Parse the first value in ``text`` as ``sql_type``. Strings accept any JSON; other type mismatches become null."""
    return f"from_json({text}, '{sql_type}', {_STRICT_JSON_OPTIONS_SQL})"


def first_non_whitespace_char(text: str) -> str:
    """Return the first character that is not JSON whitespace, or an empty string if there is none."""
    trimmed = f"trim(LEADING concat(' ', char(9), char(10), char(13)) FROM {text})"
    return f"if(startswith({text}, '{{'), '{{', left({trimmed}, 1))"


def count_objects(text: str) -> str:
    """Return 1 if ``text`` starts with a complete object, n for an array of n objects, and null otherwise.

    With an empty struct schema, the parser only validates syntax and cannot skip over an error.
    """
    return f"aggregate({from_json(text, 'array<struct<>>')}, 0, (n, item) -> if(item IS NULL, NULL, n + 1))"


def is_single_object(text: str) -> str:
    """Check whether ``text`` is exactly one JSON object, ignoring surrounding whitespace.

    The parser ignores trailing content, so the text is parsed twice: as the only element of an
    array, and as the first of two elements.
    """
    single_count, pair_count = (
        count_objects(f"concat('[', {text}, '{suffix}')") for suffix in ("]", ",{}]")
    )
    return f"({single_count} = 1 AND {pair_count} = 2)"


def mark_strings(text: str) -> str:
    """Prefix every JSON string, including field names, with a ``$`` marker.

    When parsed into a string column, ``"12"`` becomes ``$12`` and is distinguishable from the number 12.
    """
    return rf"""regexp_replace({text}, r'{_STRING}', r'"\$$1')"""


def extract_marked_string(value: str) -> str:
    """Strip the marker from a value parsed from marked JSON, or return null if it was not a string."""
    return f"if(startswith({value}, '$'), substring({value}, 2), NULL)"


def has_long_number(text: str) -> str:
    """Check whether ``text`` may contain a number that exceeds the precision or range of a double."""
    return f"({text} RLIKE '[0-9](?:[0-9.]{{16}}|[eE][+-]?[0-9]{{3}})')"


def mark_values(text: str) -> str:
    """Mark the strings in valid JSON and quote its numbers to prevent precision loss during parsing."""
    return f"""regexp_replace({mark_strings(text)}, r'{_UP_TO_NUMBER}', '$1"$2"')"""


def unmarked_json(value: str) -> str:
    """Restore the JSON text of a value parsed as a string from :func:`mark_values` output."""
    quoted_string = f"trim(BOTH '[]' FROM to_json(array(substring({value}, 2))))"
    return f"if(startswith({value}, '$'), {quoted_string}, coalesce({unmark_values(value)}, 'null'))"


def convert_marked(value: str, data_type: DataType) -> str:
    """Convert a marked value to ``data_type``, or null on a type mismatch. Struct fields are ordered but unnamed.

    Each nesting level is parsed as text before conversion. This is slow, but a duplicate key resolves
    to its last value even on a type mismatch, and numbers converted to strings keep their exact digits.
    """
    match data_type:
        case StringType():
            return f"coalesce({extract_marked_string(value)}, {unmark_values(value)})"
        case NumericType():
            return f"try_cast({value} AS {data_type.simpleString()})"
        case ArrayType():
            elements = from_json(
                f"if(startswith({value}, '['), {value}, NULL)", "array<string>"
            )
            return f"transform({elements}, part -> {convert_marked('part', data_type.elementType)})"
        case StructType():
            marked_schema = StructType(
                [StructField(f"${field.name}", StringType()) for field in data_type]
            )
            parsed = _parse(
                f"if({first_non_whitespace_char(value)} = '{{', {value}, NULL)",
                marked_schema,
            )
            positional_fields = ", ".join(
                f"f{index}: string" for index in range(len(data_type))
            )
            field_exprs = (
                convert_marked(f"part.f{index}", field.dataType)
                for index, field in enumerate(data_type)
            )
            converter = (
                f"part -> if(part IS NULL, NULL, struct({', '.join(field_exprs)}))"
            )
            return f"transform(array(cast({parsed} AS struct<{positional_fields}>)), {converter})[0]"
    return f"get({_parse(f"concat('[', {unmarked_json(value)}, ']')", ArrayType(data_type))}, 0)"


def unmark_values(value: str) -> str:
    """Undo :func:`mark_values`."""
    return f"regexp_replace({value}, r'{_MARKED_VALUE}', '$1$2$3')"


def _parse(text: str, data_type: DataType) -> str:
    # Field names are untrusted input, so pass the schema as a hex literal to prevent SQL injection.
    return f"from_json({text}, string(X'{data_type.json().encode().hex()}'), {_STRICT_JSON_OPTIONS_SQL})"


def minify_json(text: str) -> str:
    """Return the first value in ``text`` without whitespace between tokens or unnecessary escapes."""
    return f"get_json_object({text}, '$')"
