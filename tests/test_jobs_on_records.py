"""Test the jobs that cast and clean JSON records against row-by-row Python reference versions."""

import base64
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from tests.support import assert_rows, landed, rows_of
from tributary.jobs.crm.audits import audit_schema_drift
from tributary.jobs.product.events import ingest_product_profiles
from tributary.jobs.records.conform import (
    conform_nested,
    conform_scalars,
    conform_times,
)
from tributary.sinks.table import Warehouse

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
CONVERSION_ERRORS = (TypeError, ValueError, KeyError, AttributeError, ArithmeticError)


def objects(data_dir, feed=""):
    for row in {
        r["record_id"]: r for r in landed(data_dir, "source_records", feed)
    }.values():
        try:
            record = json.loads(row["payload"])
        except (TypeError, ValueError):
            continue
        if isinstance(record, dict):
            yield row, record


def walk_json(value, path=()):
    yield path, value
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from walk_json(child, (*path, key))


def compact(value):
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def convert(record, **converters):
    values, failed = [], []
    for name, converter in converters.items():
        try:
            values.append(None if record.get(name) is None else converter(record[name]))
        except CONVERSION_ERRORS:
            values.append(None)
            failed.append(name)
    return *values, sorted(failed)


def convert_with_fallback(value, *converters):
    for converter in converters[:-1]:
        try:
            return converter(value)
        except ValueError:
            continue
    return converters[-1](value)


def below(limit, number):
    if abs(number) >= limit:
        raise OverflowError(number)
    return number


def whole(value):
    return None if value is None else below(2**63, int(Decimal(str(value))))


def test_conform_scalars(spark, data_dir):
    def to_boolean(value):
        return (
            value.lower() not in ("", "false", "f", "no", "n", "0")
            if isinstance(value, str)
            else bool(value)
        )

    def to_hex(value):
        if isinstance(value, list):
            return bytes(value).hex()
        strict_base64 = partial(base64.b64decode, validate=True)
        return convert_with_fallback(
            value, strict_base64, bytes.fromhex, str.encode
        ).hex()

    converters = {
        "label": lambda x: str(x) if isinstance(x, bool) else compact(x),
        "quantity": whole,
        "ratio": float,
        "price": lambda x: below(
            1e10, Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        ),
        "active": to_boolean,
        "blob": to_hex,
    }
    expected = [
        (row["record_id"], *convert(rec, **converters))
        for row, rec in objects(data_dir, "custom.")
    ]
    assert_rows(conform_scalars(spark, data_dir), expected)


def test_conform_times(spark, data_dir):
    def parse_date(value):
        format_parsers = [
            lambda text, fmt=fmt: datetime.strptime(text, fmt)
            for fmt in ("%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d")
        ]
        return convert_with_fallback(
            value, datetime.fromisoformat, *format_parsers
        ).date()

    def parse_timestamp(value, now):
        if not isinstance(value, str):
            return EPOCH + timedelta(seconds=value)
        if millis := re.fullmatch(r"/Date\((-?\d+)([+-]\d{4})?\)/", value):
            return EPOCH + timedelta(milliseconds=int(millis[1]))
        if offset := re.fullmatch(r"\*(?:-(\d+)([mhd]))?", value):
            return now - timedelta(
                minutes=int(offset[1] or 0) * {"h": 60, "d": 1440}.get(offset[2], 1)
            )
        parsed = datetime.fromisoformat(value.replace("/", "-"))
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)

    def convert_row(row, record):
        return row["record_id"], *convert(
            record,
            day=parse_date,
            seenAt=lambda x: parse_timestamp(x, row["fetched_at"]),
            sentMs=lambda x: EPOCH + timedelta(milliseconds=int(x)),
        )

    assert_rows(
        conform_times(spark, data_dir),
        [convert_row(*pair) for pair in objects(data_dir, "custom.")],
    )


def test_conform_nested(spark, data_dir):
    expected = []
    for row, record in objects(data_dir, "custom."):
        owner, codes, limits, extra, failed = convert(
            record,
            owner=lambda x: (int(whole(x["id"])), x.get("name")),
            codes=lambda x: [
                whole(code) for code in (x if isinstance(x, list) else [x])
            ],
            limits=lambda x: (sorted(x.keys()), [whole(x[key]) for key in sorted(x)]),
            extra=lambda x: json.loads(x) if isinstance(x, str) else x,
        )
        source = extra.get("source") if isinstance(extra, dict) else None
        null_pair = (None, None)
        expected.append(
            (
                row["record_id"],
                *(owner or null_pair),
                codes,
                *(limits or null_pair),
                source,
                failed,
            )
        )
    assert_rows(conform_nested(spark, data_dir), expected)


def test_error_policies(spark, tables, tmp_path):
    data_dir = tables / "sf0.01"
    all_rows = rows_of(conform_scalars(spark, data_dir))
    valid_df = conform_scalars(spark, data_dir, tmp_path, on_error="quarantine")
    assert_rows(valid_df, [row for row in all_rows if not row[-1]])

    payloads = {
        row["record_id"]: row["payload"] for row, _ in objects(data_dir, "custom.")
    }
    quarantined_df = Warehouse(spark, tmp_path)["custom_scalars_quarantine"].read()
    expected = [(row[0], payloads[row[0]], row[-1]) for row in all_rows if row[-1]]
    assert_rows(quarantined_df.select("record_id", "payload", "failed"), expected)

    with pytest.raises(Exception, match="Fields do not conform"):
        conform_scalars(spark, data_dir, on_error="fail")


def test_product_profiles(spark, data_dir):
    standard_keys = ("$email", "$city", "$country_code")
    expected = {}
    for _, record in objects(data_dir, "product.profiles"):
        properties = record.get("$properties") or {}
        timestamp_match = re.fullmatch(
            r"[\d-]{10}[T ][\d:]{8}(\.\d+)?Z?", properties.pop("$last_seen", None) or ""
        )
        last_seen = timestamp_match and datetime.fromisoformat(
            timestamp_match[0]
        ).replace(tzinfo=UTC)
        standard_values = [properties.pop(name, None) for name in standard_keys]
        custom_pairs = sorted(
            f"{k}={compact(v)}" for k, v in properties.items() if v is not None
        )
        key = record.get("$distinct_id")
        if key is not None and (
            key not in expected or (last_seen or EPOCH) >= (expected[key][1] or EPOCH)
        ):
            expected[key] = (key, last_seen, *standard_values, custom_pairs)
    assert_rows(ingest_product_profiles(spark, data_dir), expected.values())


def test_schema_drift(spark, data_dir):
    subfields_by_type = {
        "lookup": ("id", "name", "email"),
        "ownerlookup": ("id", "name", "email"),
        "subform": ("id",),
    }
    declared_paths = defaultdict(set)
    schemaless_fields = set()
    path_counts = Counter()
    for entry in landed(data_dir, "field_catalog"):
        name = entry["field_name"]
        declared_paths[entry["feed"]] |= {
            name,
            *(
                f"{name}.{subfield}"
                for subfield in subfields_by_type.get(entry["data_type"], ())
            ),
        }
        if entry["data_type"] == "jsonobject":
            schemaless_fields.add((entry["feed"], name))
    for row, record in objects(data_dir):
        if row["feed"] in declared_paths:
            paths = {
                ".".join(segment for segment in path if isinstance(segment, str))
                for path, _ in walk_json(record)
                if path
            }
            path_counts.update((row["feed"], path) for path in paths)

    expected = [
        (feed, path, "never_seen", 0)
        for feed in declared_paths
        for path in declared_paths[feed]
        if not path_counts[feed, path]
    ]
    for (feed, path), count in path_counts.items():
        is_covered = (
            path in declared_paths[feed]
            or (feed, path.split(".")[0]) in schemaless_fields
        )
        expected.append((feed, path, "matching" if is_covered else "undeclared", count))
    assert_rows(audit_schema_drift(spark, data_dir), expected)
