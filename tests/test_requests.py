"""Check request decoding against a strict JSON parser. The corrupted payloads are synthetic."""

import json
import math
import random

from flatcast import schemas
from flatcast.operators import requests
from tests.support import create_df, make_message, make_request

VALID_PAYLOAD = json.dumps(make_request())


def reference_decode(payload):
    """Return the payload's thirteen decoded fields, or the rejection reason if it is invalid."""
    if not payload:
        return "empty"
    try:
        body = json.loads(payload, parse_int=float)
    except ValueError:
        return "malformed"
    if not isinstance(body, dict):
        return "malformed"
    values = {}
    for name, data_type in schemas.REQUEST_SCHEMA.items():
        value = body.get(name)
        is_valid = (
            isinstance(value, str)
            if data_type == "string"
            else isinstance(value, float) and math.isfinite(value)
        )
        values[name] = value if is_valid else None
    return next(
        (name for name in requests.REQUIRED_FIELDS if values[name] is None), values
    )


def assert_decoding_matches_reference(spark, payloads):
    messages_df = create_df(
        spark,
        [
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads)
        ],
        schemas.MESSAGE_SCHEMA,
    )
    validated_rows = requests.validate_messages(messages_df).collect()
    assert len(validated_rows) == len(payloads)
    for row in validated_rows:
        decoded = row.reason or {name: row[name] for name in schemas.REQUEST_SCHEMA}
        assert decoded == reference_decode(row.payload), row.payload


def payload_with_member(member):
    return f"{VALID_PAYLOAD[:-1]}, {member}}}"


def test_surrounding_text_and_non_object_payloads_match_reference(spark):
    suffixes = [
        " x",
        VALID_PAYLOAD,
        f",{VALID_PAYLOAD}",
        "]",
        ',{"timestamp":0}]',
        ",",
        "\n\t ",
        "//note",
        "\x00",
    ]
    other_payloads = [
        f" \r\n{VALID_PAYLOAD}",
        f"[{VALID_PAYLOAD}]",
        f"\N{BYTE ORDER MARK}{VALID_PAYLOAD}",
        "null",
        "5",
        '"text"',
        " ",
        "",
        None,
    ]
    assert_decoding_matches_reference(
        spark, [VALID_PAYLOAD + suffix for suffix in suffixes] + other_payloads
    )


def test_duplicate_key_uses_last_value_of_any_type(spark):
    numbers = [
        "5",
        "-0.0",
        "1E2",
        "1e999",
        "1" + "0" * 45,
        "0.1234567890123456789",
        "01",
        "1.",
        ".5",
        "+1",
        "0x1",
    ]
    literals = [
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "+INF",
        "-INF",
        "nan",
        "true",
        "null",
        "None",
    ]
    strings_and_containers = [
        '"5"',
        '"NaN"',
        '""',
        '"+INF"',
        '"\\u00e9\\n\\"INF"',
        '"\\q"',
        '"a\nb"',
        "'a'",
        "[1]",
        '{"town": "a"}',
    ]
    keys = ["town", "psm", "resale_price", "Town", "extra", "\\u0070sm"]
    values = numbers + literals + strings_and_containers
    assert_decoding_matches_reference(
        spark,
        [payload_with_member(f'"{key}": {value}') for key in keys for value in values],
    )


def test_fuzzed_payloads_match_reference(spark):
    rng = random.Random(3)
    payloads = []
    for _ in range(3000):
        payload = rng.choice(
            [
                VALID_PAYLOAD,
                payload_with_member('"sender": {"town": "desk 4", "tries": [1, 2]}'),
            ]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload))
            payload = (
                payload[:position]
                + rng.choice(["", *'{}[]",:\\ e-.0'])
                + payload[position + rng.randrange(3) :]
            )
        payloads.append(payload)
    assert_decoding_matches_reference(spark, payloads)


def test_missing_values_are_encoded_as_null(spark):
    fields = make_request(town='ÉAST "2"', floor_area_sqm=None, lag_1=1 / 3)
    encoded = (
        requests.encode_requests(
            create_df(spark, [fields], schemas.PUBLISHED_REQUEST_SCHEMA)
        )
        .first()
        .payload
    )
    assert json.loads(encoded) == {
        name: fields[name] for name in schemas.PUBLISHED_REQUEST_SCHEMA
    }
