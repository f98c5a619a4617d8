"""Reduce a JSON record of any size to a compact outline with the same fields and value types."""

from __future__ import annotations

import json

# Maximum precision of a decimal column. In an outline, this many digits represent an integer that exceeds it.
MAX_DIGITS = 38


class _ReducedJson(str):
    """The JSON text of a value that has already been reduced."""


def reduce_json(record: str) -> str:
    """Return the first value in ``record`` with scalars replaced by per-type placeholders and arrays deduplicated.

    Each object is reduced as soon as it is parsed, so the full object tree is never held in memory.
    """
    cache: dict[str, _ReducedJson] = {}

    def intern(text: str) -> _ReducedJson:
        return cache.get(text) or cache.setdefault(text, _ReducedJson(text))

    def reduce_int(digits: str) -> _ReducedJson:
        if len(digits.lstrip("-")) > MAX_DIGITS:
            return intern("9" * MAX_DIGITS)
        return intern(
            "0" if -(2**63) <= int(digits) < 2**63 else "9" * (MAX_DIGITS - 1)
        )

    def reduce_object(fields: dict) -> _ReducedJson:
        return intern(
            "{"
            + ",".join(
                f"{json.dumps(name)}:{_to_json(value)}"
                for name, value in fields.items()
            )
            + "}"
        )

    decoder = json.JSONDecoder(
        object_hook=reduce_object,
        parse_int=reduce_int,
        parse_float=lambda _: intern("1e0"),
    )
    return _to_json(decoder.raw_decode(record.lstrip())[0])


def _to_json(value: object) -> str:
    match value:
        case _ReducedJson():
            return value
        case str():
            return '""'
        case list():
            return "[" + ",".join(dict.fromkeys(map(_to_json, value))) + "]"
    return json.dumps(value)
