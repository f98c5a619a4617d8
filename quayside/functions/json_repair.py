"""Recover intact fields from malformed JSON objects. Truncated values are dropped, never guessed."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_FIELD_NAME = r"""(?:"((?:[^"\\]|\\.)*+)"|'([^']*+)'|(\w++))\s*:\s*"""
_NEXT_FIELD = re.compile(rf"[\s,]*+{_FIELD_NAME}")
_NEXT_OBJECT = re.compile(r"[\s,\[\]]*+\{")
_OBJECT_END = re.compile(r"[\s,]*+\}")
_VALUE_END = re.compile(r"\s*+[,}]")
_TEXT_END = re.compile(r"\s*+\Z")
# A single- or double-quoted string that may contain unescaped quotes. It ends at the next field or closing brace.
_LOOSE_STRING = re.compile(
    rf"""(["'])(.*?)\1(?=[\s,]*+\}}|\s*+,\s*+{_FIELD_NAME})""", re.DOTALL
)


def recover_objects(text: str) -> Iterator[tuple[dict, bool]]:
    """Yield ``(fields, is_complete)`` for each object in ``text`` that has recoverable fields."""
    position = text.find("{") + 1
    while position:
        fields, position = _read_fields(text, position)
        end_match = _OBJECT_END.match(text, position)
        if fields:
            yield fields, end_match is not None
        next_match = end_match and _NEXT_OBJECT.match(text, end_match.end())
        position = next_match.end() if next_match else 0


def _read_fields(text: str, position: int) -> tuple[dict, int]:
    """Parse fields up to the first malformed one, tolerating extra commas and unquoted names."""
    fields = {}
    while field_match := _NEXT_FIELD.match(text, position):
        try:
            name = json.loads(f'"{field_match[field_match.lastindex]}"')
            fields[name], position = _read_value(text, field_match.end())
        except (ValueError, RecursionError):
            break
    return fields, position


def _read_value(text: str, position: int) -> tuple[object, int]:
    if not text.startswith("'", position):
        value, end = json.JSONDecoder(
            strict=False, parse_constant=lambda _: None
        ).raw_decode(text, position)
        # A closing quote or bracket proves a value is complete, but a number at the end of input may be truncated.
        if _VALUE_END.match(text, end) or (
            _TEXT_END.match(text, end) and not text[end - 1].isdigit()
        ):
            return value, end
    if string_match := _LOOSE_STRING.match(text, position):
        return string_match[2], string_match.end()
    raise ValueError("the value is damaged")
