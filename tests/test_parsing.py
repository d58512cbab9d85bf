import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgemart.functions.parsing import parse_text, json_object
from lodgemart.model import DATE, INT, MONEY, TEXT, TIMESTAMP


def evaluate(spark, texts, build_expr):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", build_expr(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("target", "accepted", "refused"),
    [
        (
            INT,
            {"2.5": 3, "-2.5": -3, " +7 ": 7, "2.4" + "9" * 50: 2, "0" * 50 + "1": 1},
            ["2147483647.5", "1e2", "1.", ".5", "", "\t1", "1\n", "٣", "9" * 60],
        ),
        (
            MONEY,
            {
                "-0.004": 0,
                "1.005": Decimal("1.01"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["99999999.995", "NaN", "1,5", "- 1"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), " 1582-10-10": date(1582, 10, 10)},
            ["2026-02-30", "2026-04", "2026-4-1", "2026-04-01 00:00:00", "0000-01-01"],
        ),
        (
            TIMESTAMP,
            {"2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000)},
            [
                "2026-01-01",
                "2026-01-01 24:00:00",
                "2026-01-01 23:59:60",
                "2026-01-01T10:00:00",
                "2026-01-01 10:00:00Z",
                "2026-01-01 10:00:00.1234567",
            ],
        ),
        (TEXT, {" as sent ": " as sent ", "": ""}, [None]),
    ],
)
def test_parse_text_accepts_only_declared_formats(spark, target, accepted, refused):
    expected = {**accepted, **dict.fromkeys(refused)}
    assert evaluate(spark, expected, lambda text: parse_text(text, target)) == expected


def parse_strict_json_object(text):
    """Parse a JSON object in Python, keeping numbers as strings. Return None for other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_object_matches_strict_json_parser(spark):
    # Synthetic seed payloads, fuzzed below with random mutations.
    payloads = [
        '{"a": "x", "b": null, "c": 12345678.50}',
        '{"a":-0.0,"n":{"a":1.5,"k":[1,2.5,true]},"b":1e2}',
        ' {"note": "said \\"a\\": 1.5, \\u00e9\\\\", "a": 99999999.994999999999}\n',
    ]
    texts = {
        "{}",
        "[]",
        "null",
        "",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":1},{"end":"1"}] x',
        *payloads,
    }
    rng = random.Random(1)
    for payload in payloads * 1500:
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(payload))
            replacement = rng.choice(["", *'{}[]",:\\ \t\n\f0-.e/x'])
            payload = (
                payload[:offset] + replacement + payload[offset + rng.randint(0, 2) :]
            )
        texts.add(payload)
    for text, fields in evaluate(spark, texts, json_object).items():
        expected = parse_strict_json_object(text)
        assert (fields is None) == (expected is None), text
        assert set(fields or ()) == set(expected or ()), text
        for name, value in (expected or {}).items():
            assert isinstance(value, (bool, list, dict)) or fields[name] == value, text


def test_nested_values_are_preserved_as_raw_json(spark):
    values = [
        '{"a":1.5}',
        "[1.50, 2]",
        '[ {"b": ["]\\"}", 1e2]},\n"é\\u00e9\\\\" ]',
        "[]",
    ]
    payloads = {
        f'{{"status": {value}, "text": ":[", "n": 1.50}}': value for value in values
    }
    for text, fields in evaluate(spark, payloads, json_object).items():
        assert fields == {"status": payloads[text], "text": ":[", "n": "1.50"}


def test_large_payload_is_parsed_without_truncation(spark):
    note = 'a "quoted": 1.5, \\ ' * 30_000
    text = json.dumps(
        {"note": note, "list": [0.5] * 30_000, "huge": 10**2000, "last": 0.25}
    )
    fields = evaluate(spark, [text], json_object)[text]
    assert (fields["note"], fields["huge"], fields["last"]) == (
        note,
        str(10**2000),
        "0.25",
    )
