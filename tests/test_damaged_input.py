"""Fuzz tests: parsing of synthetic, randomly corrupted text must match a plain Python reference."""

import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import at, collect_column, create_df, collect_records
from wickline.functions.labels import price_label
from wickline.operators.cleaning import coerce_numeric
from wickline.sources import responses
from wickline.sources.tables import SCHEMAS

SAMPLES = {
    "candle_pages": [
        [1748736000000, "1", "2", "3", "4", "5", 17487, "0", 4, "0", "0", "0"]
    ]
    * 2,
    "cap_responses": {
        "prices": [[1, 2]],
        "market_caps": [[1, 2.5], [2, None]],
        "more": [[3]],
    },
    "market_snapshots": [
        {
            "id": "a",
            "current_price": 2.5,
            "sparkline_in_7d": {"price": [1, 2]},
            "market_cap": 7,
        }
    ]
    * 2,
}
MISTYPED_VALUES = [
    None,
    True,
    0,
    1.5,
    "",
    "x",
    "NaN",
    [],
    {},
    [1],
    [[1]],
    [{}],
    {"id": "z"},
    {"value": []},
]


def inject_type_errors(value, rng):
    if rng.random() < 0.06:
        return rng.choice(MISTYPED_VALUES)
    if isinstance(value, dict):
        return {key: inject_type_errors(child, rng) for key, child in value.items()}
    return (
        [inject_type_errors(child, rng) for child in value]
        if isinstance(value, list)
        else value
    )


def generate_corrupt_bodies(source):
    rng = random.Random(source)
    for _ in range(3000):
        body = json.dumps(inject_type_errors(SAMPLES[source], rng))
        for _ in range(rng.choice([0, 0, 1, 2])):
            start = rng.randrange(len(body) + 1)
            end = start + rng.choice([0, 1, 1, 5, 999])
            body = body[:start] + rng.choice(["", *"[]{},:\"'\\ .e-0"]) + body[end:]
        yield body


def is_number(value):
    return type(value) in (int, float)


def is_number_list(value):
    return isinstance(value, list) and all(
        item is None or is_number(item) for item in value
    )


def reference_parse(source, body):
    """Return the parsed items, or the rejection reason if the body is invalid."""
    if not body.strip():
        return "no_body"
    try:
        items = json.loads(body, parse_constant=int)
    except ValueError:
        return "not_json"
    is_valid_item = {
        "candle_pages": lambda item: isinstance(item, list),
        "market_snapshots": lambda item: isinstance(item, dict),
        "cap_responses": is_number_list,
    }[source]
    if source == "cap_responses":
        items = items.get("market_caps") if isinstance(items, dict) else None
    return (
        items
        if isinstance(items, list) and all(map(is_valid_item, items))
        else "wrong_shape"
    )


def create_responses_df(spark, source, bodies):
    request_key = 1 if source == "market_snapshots" else "x"
    rows = [
        (response_id, request_key, at(0), 200, body)
        for response_id, body in enumerate(bodies)
    ]
    return create_df(spark, rows, SCHEMAS[source])


@pytest.mark.parametrize("source", SAMPLES)
def test_rejection_reasons_match_reference(spark, source):
    bodies = list(generate_corrupt_bodies(source))
    rejected_df = responses.rejected_responses(
        {source: create_responses_df(spark, source, bodies)}
    )
    reasons = dict(rejected_df.select("source_id", "reason").collect())
    for response_id, body in enumerate(bodies):
        expected = reference_parse(source, body)
        assert reasons.get(response_id) == (
            expected if isinstance(expected, str) else None
        ), body


def test_quote_fields_match_reference(spark):
    source = "market_snapshots"
    bodies = list(generate_corrupt_bodies(source))
    quotes = collect_records(
        responses.decode_quotes(create_responses_df(spark, source, bodies))
    )
    quotes_by_key = {
        (quote["snapshot_id"], quote["position"]): quote for quote in quotes
    }
    for snapshot_id, body in enumerate(bodies):
        items = reference_parse(source, body)
        for position, raw_quote in enumerate(items if isinstance(items, list) else []):
            quote = quotes_by_key.pop((snapshot_id, position))
            for name in ("current_price", "market_cap"):
                assert quote[name] == (
                    raw_quote[name] if is_number(raw_quote.get(name)) else None
                ), body
            sparkline = raw_quote.get("sparkline_in_7d")
            points = sparkline.get("price") if isinstance(sparkline, dict) else None
            assert quote["sparkline"] == (
                points if is_number_list(points) else None
            ), body
    assert not quotes_by_key


def test_decimal_parsing_matches_reference(spark):
    rng = random.Random(1)
    tokens = [
        *"0123456789" * 2,
        *".eE+-dDfFxXpP, \t\n\v\x00\x1f\x7f_",
        "0x",
        "Infinity",
        "NaN",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(50_000)]
    decimal_pattern = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII
    )
    parsed_df = coerce_numeric(
        create_df(spark, enumerate(texts), "place int, volume string")
    )
    for text, number in zip(texts, collect_column(parsed_df, "volume", "place")):
        is_decimal = decimal_pattern.fullmatch(text) and math.isfinite(float(text))
        assert number == (float(text) if is_decimal else None), repr(text)


def test_price_labels_round_half_up(spark):
    rng = random.Random(2)
    prices = [
        float(f"{rng.randrange(10**6)}5e-{rng.choice([3, 9])}") for _ in range(20_000)
    ]
    prices_df = create_df(spark, enumerate(prices), "place int, price double")
    labels = collect_column(
        prices_df.withColumn("label", price_label(col("price"))), "label", "place"
    )
    for price, label in zip(prices, labels):
        step = Decimal("0.01" if price >= 1 else "1e-8")
        expected = Decimal(repr(price)).quantize(step, ROUND_HALF_UP)
        assert Decimal(label[1:].replace(",", "")) == expected
