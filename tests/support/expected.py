"""Brute-force expected results for the queries that parse JSON. Each function is named after its query."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime, time, timedelta
from operator import itemgetter

from tests.support.rules import (
    CORE_COLUMNS,
    JSON_TYPE_NAMES,
    RESERVED_COLUMNS,
    RAW_ZONE_URI,
    as_bigint,
    as_row,
    first_true,
    is_hidden,
    is_json,
    infer_merged_type,
    get_week_start,
    sha256,
    filter_valid_records,
    group_values_by_field,
)
from tests.support.world import ReferenceModel, group_by

_BATCH_KEY = itemgetter("target_table", "_batch_id")
_VALUE_COLUMNS = "record_id revision status title amount _corrupt_record"


def _select_columns(rows, columns: str) -> list[tuple]:
    return [itemgetter(*columns.split())(row) for row in rows]


def _count_distinct(rows, column: str) -> int:
    return len({row[column] for row in rows})


def _count_corrupt(rows) -> int:
    return sum(row["_corrupt_record"] is not None for row in rows)


def _get_feed_rows(model: ReferenceModel, feeds) -> list[dict]:
    return [row for feed in feeds for row in model.tables.get(feed.table, [])]


def _load_times(file) -> list[datetime]:
    return sorted(row["_ingested_at"] for row in file.rows)


def ingest_prefix(model):
    model.load_prefix_feeds()
    return _select_columns(
        model.appended,
        f"target_table _batch_id _manifest_key _source_file {_VALUE_COLUMNS}",
    )


def ingest_manifest(model):
    model.load_manifest_feeds()
    return _select_columns(
        model.appended,
        f"target_table _batch_id _manifest_key _source_file {_VALUE_COLUMNS}",
    )


def ingest_prefix_first_load(model):
    model.tables.clear()
    for run_no in (1, 2):
        for feed, result in model.load_prefix_feeds():
            yield feed.table, run_no, *result, result.n_rows, len(
                model.tables.get(feed.table, [])
            ) or None


def ingest_manifest_rebuild(model):
    model.tables.clear()
    for feed, manifest, result in model.load_manifest_feeds():
        yield feed.table, manifest.key, *result, result.n_rows


def ingest_prefix_scheduled(model):
    model.tables.clear()
    for feed in model.prefix_feeds:
        for week in sorted(
            {get_week_start(file.last_modified) for file in model.files([feed])}
        ):
            run_at = datetime.combine(week + timedelta(days=7), time(), UTC)
            result = model.load(
                feed.table,
                feed.multiline,
                prefix=feed.prefix,
                as_of=run_at - timedelta.resolution,
            )
            yield feed.table, run_at, *result, len(model.tables.get(feed.table, []))


def run_load_requests(model):
    for request in sorted(model.requests, key=itemgetter("requested_at", "request_id")):
        result = model.load(
            (
                "lake.bronze.raw_json"
                if request["target_table"] is None
                else request["target_table"]
            ),
            bool(request["multiline"]),
            prefix=request["prefix"],
            manifest_key=request["manifest_key"],
            as_of=request["requested_at"],
        )
        yield request["request_id"], *result


def audit_batch(model):
    for feed, result in model.load_prefix_feeds():
        if result.outcome == "LOADED":
            yield feed.table, *result[1:], result.n_rows


def append_batch(model):
    model.tables.clear()
    model.load_prefix_feeds()
    for batch_key, rows in group_by(model.appended, _BATCH_KEY).items():
        yield *batch_key, _count_distinct(rows, "_source_file"), len(
            rows
        ), _count_corrupt(rows)


def ingest_prefix_restart(model):
    model.load_prefix_feeds()
    rows_by_file = group_by(
        _get_feed_rows(model, model.prefix_feeds),
        itemgetter("target_table", "_batch_id", "_source_file"),
    )
    return [
        (*key, len(rows), _count_corrupt(rows), _count_distinct(rows, "_ingested_at"))
        for key, rows in rows_by_file.items()
    ]


def ingest_manifest_restart(model):
    model.load_manifest_feeds()
    for batch_key, rows in group_by(
        _get_feed_rows(model, model.manifest_feeds), _BATCH_KEY
    ).items():
        manifest_key = min(
            {row["_manifest_key"] for row in rows} - {None}, default=None
        )
        yield *batch_key, manifest_key, _count_distinct(rows, "_source_file"), len(
            rows
        ), _count_distinct(rows, "_ingested_at")


def stream_ingest_files(model):
    for file in list(model.files(model.prefix_feeds)):
        if not file.rows:
            model.append(file.table, file.key, file.records, "any")
    return _select_columns(
        model.appended, f"target_table _source_file {_VALUE_COLUMNS}"
    )


def stream_ingest_manifests(model):
    model.load_manifest_feeds()
    for batch_key, rows in group_by(model.appended, _BATCH_KEY).items():
        yield *batch_key, rows[0]["_manifest_key"], _count_distinct(
            rows, "_source_file"
        ), len(rows), _count_corrupt(rows)


def stream_batch_readiness(model):
    for manifest in model.manifests.values():
        arrival_times = [
            model.objects[key]["last_modified"]
            for key in manifest.keys
            if key in model.objects
        ]
        if manifest.status == "COMPLETE" and manifest.keys:
            n_late = sum(
                landed_at > manifest.last_modified for landed_at in arrival_times
            )
            ready_at = (
                max(manifest.last_modified, *arrival_times)
                if len(arrival_times) == len(manifest.keys)
                else None
            )
            yield manifest.key, len(manifest.keys), len(arrival_times), n_late, ready_at


def ingest_evolving_schema(model):
    def is_compatible(source_type, target_type):
        can_widen = (
            target_type == "string"
            and source_type not in ("array", "object")
            or (source_type, target_type) == ("integer", "fraction")
        )
        return source_type in (target_type, "null") or can_widen

    for feed in model.prefix_feeds:
        table_schema = {}
        for week, files in sorted(
            group_by(
                model.files([feed]), lambda file: get_week_start(file.last_modified)
            ).items()
        ):
            records = [record for file in files for record in file.records]
            fields = group_values_by_field(filter_valid_records(records))
            batch_schema = {
                name: infer_merged_type(values)
                for name, values in fields.items()
                if name not in RESERVED_COLUMNS
            }
            conflicts = sorted(
                name
                for name in batch_schema.keys() & table_schema.keys()
                if not is_compatible(batch_schema[name], table_schema[name])
            )
            added_columns = sorted(batch_schema.keys() - table_schema.keys())
            if not filter_valid_records(records):
                yield feed.table, week, "NO_RECORDS", "", "", 0
            elif conflicts:
                yield feed.table, week, "INCOMPATIBLE_SCHEMA", "", ",".join(
                    conflicts
                ), 0
            else:
                table_schema |= {
                    name: batch_schema[name].replace("null", "string")
                    for name in added_columns
                }
                yield feed.table, week, "LOADED", ",".join(added_columns), "", len(
                    records
                )


def evolve_table_schema(model):
    def flatten_fields(row, record):
        place = {**record["place"], **row["place"]} if row["place"] else {}
        return {
            **record,
            **row,
            **{f"place.{name}": value for name, value in place.items()},
        }

    for feed in model.feeds:
        if feed.table not in model.tables:
            continue
        old_fields = group_values_by_field(
            flatten_fields(row, row) for row in model.tables[feed.table]
        )
        del old_fields["target_table"]
        pending = [
            record
            for file in model.files([feed])
            if not file.rows
            for record in filter_valid_records(file.records)
        ]
        new_fields = group_values_by_field(
            flatten_fields(as_row(record), record) for record in pending
        )
        for name in (old_fields.keys() | new_fields.keys()) - set(RESERVED_COLUMNS):
            old_values, new_values = (
                [item for item in fields.get(name, []) if item is not None]
                for fields in (old_fields, new_fields)
            )
            if any(value != {} for value in old_values + new_values):
                is_new = name not in [*CORE_COLUMNS, "place.district", "place.ward"]
                yield feed.table, name, is_new, len(old_values), len(new_values)


def _scan(model, multiline):
    for file in model.files(
        [feed for feed in model.feeds if feed.multiline == multiline]
    ):
        for row in map(as_row, file.records):
            place = row["place"] or {}
            values = [row[name] for name in CORE_COLUMNS[:-1]]
            yield file.table, file.uri, *values, place.get("district"), place.get(
                "ward"
            ), row["_corrupt_record"]


def scan_json_lines(model):
    return _scan(model, False)


def scan_json_multiline(model):
    return _scan(model, True)


def capture_corrupt_records(model):
    for file in model.files():
        corrupt_records = [record for record in file.records if isinstance(record, str)]
        yield from (
            (file.table, file.uri, text, len(file.records), len(corrupt_records))
            for text in corrupt_records
        )


def infer_batch_schema(model):
    def infer_leaf_types(path, values):
        json_type = infer_merged_type(values)
        if json_type == "object":
            for name, field_values in group_values_by_field(values).items():
                yield from infer_leaf_types(f"{path}.{name}", field_values)
        elif json_type == "array":
            yield from infer_leaf_types(
                f"{path}[]", [element for value in values for element in value or []]
            )
        elif json_type == "integer":
            yield path, (
                "bigint"
                if all(as_bigint(value) == value for value in values)
                else "decimal"
            )
        else:
            yield path, {"fraction": "double", "null": "string"}.get(
                json_type, json_type
            )

    for feed in model.feeds:
        records = [record for file in model.files([feed]) for record in file.records]
        fields = group_values_by_field(
            {"_corrupt_record": item} if isinstance(item, str) else item
            for item in records
        )
        yield from (
            (feed.table, *leaf)
            for name, values in fields.items()
            for leaf in infer_leaf_types(name, values)
        )


def schema_drift_report(model):
    def walk_types(path, value):
        yield path, JSON_TYPE_NAMES[type(value)]
        for name, field_value in value.items() if isinstance(value, dict) else []:
            yield from walk_types(f"{path}.{name}", field_value)
        for element in value if isinstance(value, list) else []:
            yield from walk_types(f"{path}[]", element)

    occurrences = [
        (file.table, *path_and_type, file)
        for file in model.files()
        for record in filter_valid_records(file.records)
        for field in record.items()
        for path_and_type in walk_types(*field)
    ]
    groups = group_by(occurrences, lambda occurrence: occurrence[:3])
    type_counts = Counter(
        (table, path) for table, path, json_type in groups if json_type != "null"
    )
    for key, group in groups.items():
        mtimes = {file.key: file.last_modified for *_, file in group}
        yield *key, len(group), len(mtimes), min(mtimes.values()), max(
            mtimes.values()
        ), type_counts[key[:2]] > 1


def find_misread_files(model):
    for file in model.files():
        valid_records = filter_valid_records(file.records)
        other_mode_records = model.records(file.key, not file.feed.multiline)
        single_record = (
            valid_records[0] if len(valid_records) == len(file.records) == 1 else {}
        )
        reason = first_true(
            HIDDEN_NAME=is_hidden(file.key),
            MANIFEST_AS_DATA=isinstance(single_record.get("status"), str)
            and isinstance(single_record.get("files"), list),
            WRONG_LAYOUT=len(other_mode_records)
            == len(filter_valid_records(other_mode_records))
            > len(valid_records),
            NO_RECORDS=not valid_records,
        )
        if reason:
            yield file.table, file.key, reason, len(valid_records), len(
                filter_valid_records(other_mode_records)
            )


def find_risky_field_names(model):
    for key in model.listing(""):
        records = filter_valid_records(
            model.records(key, any(feed.multiline for feed in model.feeds_of(key)))
        )
        for name, values in group_values_by_field(records).items():
            lower_name = name.encode().lower().decode()
            if risk := first_true(
                RESERVED=lower_name in RESERVED_COLUMNS,
                CASE_VARIANT=lower_name in CORE_COLUMNS and name != lower_name,
            ):
                yield key, name, risk, len(values)


def read_manifests(model):
    return [
        (manifest.key, manifest.status, len(manifest.entries), manifest.code)
        for manifest in model.manifests.values()
    ]


def explode_manifest_files(model):
    for manifest, entry in model.entries():
        yield manifest.key, entry.pos, entry.key, entry.key and RAW_ZONE_URI + entry.key, entry.size, entry.digest


def check_manifest_entries(model):
    return [
        (manifest.key, entry.pos, entry.key_code, entry.metadata_code)
        for manifest, entry in model.entries()
    ]


def check_manifest_keys(model):
    for manifest, entry in model.entries():
        if entry.key_code != "OK":
            yield manifest.key, entry.pos, entry.key, entry.key_code


def check_integrity_metadata(model):
    for manifest, entry in model.entries():
        if entry.metadata_code != "OK":
            yield manifest.key, entry.pos, entry.key, entry.metadata_code


def _entry_positions(model) -> dict[tuple, list[int]]:
    groups = group_by(model.entries(), lambda pair: (pair[0].key, pair[1].key))
    return {
        keys: [entry.pos for _, entry in pairs]
        for keys, pairs in groups.items()
        if keys[1]
    }


def find_duplicate_keys(model):
    return [
        (*keys, len(positions), positions[0], positions[-1])
        for keys, positions in _entry_positions(model).items()
        if len(positions) > 1
    ]


def find_missing_objects(model):
    return [
        (*keys, positions[0])
        for keys, positions in _entry_positions(model).items()
        if keys[1] not in model.objects
    ]


def _stored_entries(model):
    for manifest, entry in model.entries():
        if entry.key in model.objects:
            yield manifest, entry, model.objects[entry.key]


def check_object_sizes(model):
    for manifest, entry, obj in _stored_entries(model):
        if entry.size:
            code = "OK" if entry.size == obj["size_bytes"] else "SIZE_MISMATCH"
            yield manifest.key, entry.pos, entry.key, entry.size, obj[
                "size_bytes"
            ], code


def check_object_checksums(model):
    for manifest, entry, obj in _stored_entries(model):
        if entry.digest and entry.size == obj["size_bytes"]:
            code = entry.content_code(entry.size, obj["body"])
            yield manifest.key, entry.pos, entry.key, entry.digest, sha256(
                obj["body"]
            ), code


def verify_payloads(model):
    for manifest, entry, obj in _stored_entries(model):
        if entry.is_object:
            yield manifest.key, entry.pos, len(obj["body"]), entry.content_code(
                len(obj["body"]), obj["body"]
            )


def verify_manifests(model):
    return [
        (manifest.key, *manifest.verdict(model.objects))
        for manifest in model.manifests.values()
    ]


def build_manifests(model):
    keys = [
        key
        for key in model.listing("")
        if not is_hidden(key) and model.objects[key]["size_bytes"] > 0
    ]
    for folder, folder_keys in group_by(
        keys, lambda key: key[: key.rfind("/") + 1]
    ).items():
        for index, key in enumerate(folder_keys):
            obj = model.objects[key]
            yield f"{folder}#{index // 1000}", index % 1000, key, obj[
                "size_bytes"
            ], sha256(obj["body"])


def resolve_manifest_batch(model):
    for manifest in model.manifests.values():
        if manifest.verdict(model.objects)[0] == "OK":
            for entry in manifest.entries:
                yield manifest.key, entry.pos, manifest.batch_id, manifest.id_from_key, entry.key, RAW_ZONE_URI + entry.key


def count_batch_rows(model):
    for feed, manifest in model.feed_manifests():
        keys = [key for key in manifest.keys if key in model.objects and is_json(key)]
        records = [
            record for key in keys for record in model.records(key, feed.multiline)
        ]
        if manifest.entries:
            yield feed.table, manifest.key, len(keys), len(records), len(records) - len(
                filter_valid_records(records)
            ), not records


def skip_loaded_batches(model):
    rows_by_batch = group_by(_get_feed_rows(model, model.feeds), _BATCH_KEY)
    for feed, manifest in model.feed_manifests():
        load_times = [
            row["_ingested_at"] for row in rows_by_batch[feed.table, manifest.batch_id]
        ]
        if manifest.readable:
            yield feed.table, manifest.key, manifest.batch_id, bool(load_times), min(
                load_times, default=None
            )


def find_reused_batch_ids(model):
    complete = [
        (feed, manifest)
        for feed, manifest in model.feed_manifests()
        if manifest.status == "COMPLETE" and manifest.keys
    ]
    for batch_key, pairs in group_by(
        complete, lambda pair: (pair[0].table, pair[1].batch_id)
    ).items():
        key_sets = {frozenset(manifest.keys) for _, manifest in pairs}
        first_manifest = pairs[0][1]
        if len(key_sets) > 1:
            yield *batch_key, len(pairs), len(key_sets), first_manifest.key, len(
                frozenset.union(*key_sets) - first_manifest.keys
            )


def manifest_overlap_groups(model):
    for table, pairs in group_by(
        model.feed_manifests(), lambda pair: pair[0].table
    ).items():
        groups = []
        for manifest in (manifest for _, manifest in pairs if manifest.readable):
            overlapping = [
                members
                for members in groups
                if any(
                    other.batch_id == manifest.batch_id or other.keys & manifest.keys
                    for other in members
                )
            ]
            groups = [members for members in groups if members not in overlapping] + [
                sum(overlapping, [manifest])
            ]
        for members in groups:
            keys = [
                key
                for _, key in sorted(
                    (member.last_modified, member.key) for member in members
                )
            ]
            yield from (
                (table, key, min(keys), len(keys), rank)
                for rank, key in enumerate(keys, start=1)
            )


def find_orphan_files(model):
    referenced_keys = {entry.key for _, entry in model.entries()}
    for key in set(model.listing("")) - referenced_keys:
        feeds = model.feeds_of(key)
        if all(feed.manifest_prefix is not None for feed in feeds):
            metadata = itemgetter("size_bytes", "last_modified", "uploader")(
                model.objects[key]
            )
            yield key, "UNLISTED" if feeds else "NO_FEED", *metadata


def reconcile_file_rows(model):
    source_counts = {
        (file.table, file.uri): len(file.records) for file in model.files()
    }
    target_counts = Counter(
        _select_columns(_get_feed_rows(model, model.feeds), "target_table _source_file")
    )
    for key in source_counts.keys() | target_counts.keys():
        n_source = source_counts.get(key, 0)
        n_target = target_counts[key]
        status = first_true(
            SOURCE_GONE=key not in source_counts,
            EMPTY=n_source == n_target == 0,
            PENDING=n_target == 0,
            SHORT=n_target < n_source,
            SURPLUS=n_target > n_source,
            MATCH=True,
        )
        yield *key, source_counts.get(key), n_target, status


def plan_landing_cleanup(model):
    loaded_batches = set(map(_BATCH_KEY, _get_feed_rows(model, model.feeds)))
    pending = [
        (feed, manifest)
        for feed, manifest in model.feed_manifests()
        if (feed.table, manifest.batch_id) not in loaded_batches
    ]
    required_files = {
        (feed.table, key) for feed, manifest in pending for key in manifest.keys
    }
    now = max((obj["last_modified"] for obj in model.objects.values()), default=None)
    for file in model.files():
        decision = first_true(
            KEEP_NOT_LOADED=not file.rows,
            KEEP_CHANGED=all(
                file.last_modified > loaded_at for loaded_at in _load_times(file)
            ),
            KEEP_NEEDED=(file.table, file.key) in required_files,
            KEEP_RECENT=now - file.last_modified < timedelta(days=28),
            DELETE=True,
        )
        yield file.table, file.key, file.size_bytes, decision


def reload_overwritten_files(model):
    for file in list(model.files()):
        if file.rows and file.last_modified > _load_times(file)[-1]:
            model.tables[file.table] = [
                row
                for row in model.tables[file.table]
                if row["_source_file"] != file.uri
            ]
            model.append(file.table, file.key, file.records, "reload")
    rows = [row for table in model.tables.values() for row in table]
    return _select_columns(
        rows,
        "target_table _batch_id _source_file record_id revision status _corrupt_record",
    )


def repair_incomplete_files(model):
    get_content = itemgetter(*CORE_COLUMNS, "_corrupt_record")
    for file in list(model.files()):
        if file.rows and file.last_modified <= _load_times(file)[0]:
            _, batch_id = min(_select_columns(file.rows, "_ingested_at _batch_id"))
            unmatched = [get_content(row) for row in file.rows]
            for record in file.records:
                if get_content(as_row(record)) in unmatched:
                    unmatched.remove(get_content(as_row(record)))
                else:
                    model.append(file.table, file.key, [record], batch_id)
    return _select_columns(
        model.appended,
        "target_table _batch_id _source_file record_id revision title _corrupt_record",
    )


def compact_landing_files(model):
    non_empty_files = [file for file in model.files() if file.records]
    for partition_key, files in group_by(
        non_empty_files, lambda file: (file.table, file.last_modified.date())
    ).items():
        rows = [as_row(record) for file in files for record in file.records]
        amounts = [row["amount"] for row in rows if row["amount"] is not None]
        yield *partition_key, len(files), len(rows) - _count_corrupt(
            rows
        ), _count_corrupt(rows), (sum(amounts) if amounts else None)


def _array_leaves(path: str, array_path: str | None, values: list[tuple]):
    """Yield a row for each non-null leaf value nested in an array.

    ``values`` holds every value for one feed and path as a (record key, array positions, value) tuple.
    """
    values = [occurrence for occurrence in values if occurrence[2] is not None]
    json_type = infer_merged_type(value for *_, value in values)
    if json_type == "object":
        fields = [
            (name, (*location, field))
            for *location, value in values
            for name, field in value.items()
        ]
        for name, group in group_by(fields, itemgetter(0)).items():
            yield from _array_leaves(
                f"{path}.{name}", array_path, [occurrence for _, occurrence in group]
            )
    elif json_type == "array":
        elements = [
            (record_key, (*positions, index), item)
            for record_key, positions, value in values
            for index, item in enumerate(value)
        ]
        yield from _array_leaves(f"{path}[]", path, elements)
    elif array_path is not None:
        for record_key, positions, value in values:
            text = (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            )
            typed_values = (
                (None, float(value))
                if json_type in ("integer", "fraction")
                else (text, None)
            )
            yield *record_key, array_path[1:], positions, path[1:], *typed_values


def flatten_nested_arrays(model):
    for feed in model.feeds:
        records = [
            (
                (feed.table, file.uri, record_no),
                (),
                {name: record[name] for name in record.keys() - RESERVED_COLUMNS},
            )
            for file in model.files([feed])
            for record_no, record in enumerate(filter_valid_records(file.records))
        ]
        yield from _array_leaves("", None, records)
