"""Manifest parsing, and validation that requires only the manifest itself.

A sender writes a manifest to signal that an upload is complete::

    {"batch_id": "...", "status": "COMPLETE", "files": [{"key": "...", "size_bytes": 1, "sha256": "..."}]}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    count,
    lit,
    posexplode,
    posexplode_outer,
)

from quayside.functions.columns import first_matching_code, with_column_evaluated_once
from quayside.functions.json_text import (
    from_json,
    is_single_object,
    mark_strings,
    extract_marked_string,
)
from quayside.functions.keys import is_json

COMPLETE = "COMPLETE"
OK = "OK"

# Strings are prefixed with a marker before parsing, so "12" is not accepted as a size, nor 12 as a key.
# Every field is first read as a string, so duplicate JSON keys resolve to the last value regardless of type.
_DOCUMENT_FIELDS = "`$status` string, `$batch_id` string, `$files` string"
_ENTRY_FIELDS = "`$key` string, `$size_bytes` string, `$sha256` string"

_DOCUMENT = f"""if(
    is_valid_utf8(string(body)) AND {is_single_object("string(body)")},
    {from_json(mark_strings("string(body)"), _DOCUMENT_FIELDS)},
    NULL)"""
_DECLARED_ID = f"""coalesce(
    nullif({extract_marked_string("_document.`$batch_id`")}, ''),
    regexp_substr(_document.`$batch_id`, '^-?[1-9][0-9]*$'))"""
_RAW_ENTRY = f"""named_struct(
    'text', element,
    'fields', if(startswith(element, '{{'), {from_json("element", _ENTRY_FIELDS)}, NULL))"""
_KEY = f"""trim(LEADING '/' FROM {extract_marked_string("coalesce(raw.fields.`$key`, raw.text)")})"""
_ENTRY = rf"""named_struct(
    'object_key', if({_KEY} RLIKE r'\P{{IsWhite_Space}}', {_KEY}, NULL),
    'size_bytes', try_cast(regexp_substr(raw.fields.`$size_bytes`, '^[1-9][0-9]*$') AS bigint),
    'sha256', if(raw.fields.`$sha256` RLIKE r'\A\$[0-9a-f]{{64}}\z', substring(raw.fields.`$sha256`, 2), NULL),
    'is_object', left(raw.text, 1) <=> '{{')"""
_ELEMENTS = from_json("_document.`$files`", "array<string>")
_ENTRIES = (
    f"transform(transform({_ELEMENTS}, element -> {_RAW_ENTRY}), raw -> {_ENTRY})"
)


def parse_manifests(raw_manifests_df: DataFrame) -> DataFrame:
    """Replace each manifest's ``body`` with its parsed fields. A malformed manifest never fails the job.

    ``readable``
        Whether the body is exactly one JSON object in UTF-8, without a byte order mark.
    ``status``
        The status, if it is a string.
    ``batch_id``, ``id_from_key``
        The declared ID if it is a non-empty string or a non-zero integer. Otherwise the manifest's
        key is used and ``id_from_key`` is true.
    ``entries``
        One struct per element of ``files``: ``object_key`` without leading slashes, ``size_bytes`` and
        ``sha256``, each null unless well-formed, and ``is_object``.
    """
    documents_df = with_column_evaluated_once(raw_manifests_df, "_document", _DOCUMENT)
    return with_column_evaluated_once(
        documents_df, "entries", f"coalesce({_ENTRIES}, array())"
    ).selectExpr(
        "* EXCEPT (body, _document)",
        "_document IS NOT NULL AS readable",
        f"{extract_marked_string('_document.`$status`')} AS status",
        f"coalesce({_DECLARED_ID}, manifest_key) AS batch_id",
        f"{_DECLARED_ID} IS NULL AS id_from_key",
    )


def explode_entries(manifests_df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per entry, with its zero-based position ``pos``. ``keep_empty`` retains empty manifests."""
    explode = posexplode_outer if keep_empty else posexplode
    exploded_df = manifests_df.select("*", explode("entries").alias("pos", "entry"))
    return exploded_df.selectExpr("* EXCEPT (entries, entry)", "entry.*")


def distinct_keys() -> Column:
    """Return the distinct non-null object keys listed in a parsed manifest."""
    return array_distinct(array_compact("entries.object_key"))


def document_error_code() -> Column:
    """Return the document-level error code for a parsed manifest, or null if there is none."""
    return first_matching_code(
        MALFORMED_MANIFEST="NOT readable",
        NOT_COMPLETE=f"status IS DISTINCT FROM '{COMPLETE}'",
        NO_FILES="array_size(entries) = 0",
    )


def key_error_code() -> Column:
    """Return the error code for an entry's key, or null if it is valid."""
    return first_matching_code(
        INVALID_KEY="object_key IS NULL", NOT_JSON=~is_json("object_key")
    )


def metadata_error_code() -> Column:
    """Return the error code for an entry's declared size or checksum, or null if both are valid."""
    return first_matching_code(
        ENTRY_NOT_OBJECT="NOT is_object",
        INVALID_SIZE_METADATA="size_bytes IS NULL",
        INVALID_SHA256_METADATA="sha256 IS NULL",
    )


def first_error_or_ok(*error_codes: Column | str) -> Column:
    """Return the first non-null error code, or ``OK`` if there is none."""
    return coalesce(*error_codes, lit(OK))


def duplicate_keys(entries_df: DataFrame) -> DataFrame:
    """Return keys that are duplicated within a manifest, with their first and last positions."""
    return (
        entries_df.filter("object_key IS NOT NULL")
        .groupBy("manifest_key", "object_key")
        .agg(
            count("*").alias("n_entries"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
        .filter("n_entries > 1")
    )
