"""Fuzz-test Spark's payload parsing against Python's `json` on thousands of randomly mutated synthetic bodies."""

import json
import subprocess
import sys
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from random import Random

from rankshelf.plans.ingest.cards import ranked_cards
from rankshelf.plans.ingest.screening import validate_pages
from tests.building import body, card, make_df, make_response
from tests.comparing import assert_same_rows

VALID_BODY = body(
    card('шапка "\\"', "Ours", 100500, 7, id=12),
    card(None, "Б", id=-3),
    card("x", None, 2499.5, id=2**62),
)
FUZZ_TOKENS = [
    *'{}[]",:\\ \t\n\x00\x0c\ufeff\xa0-+.019ex/',
    *["null", "true", "[]", "{}", '""', "\\u0041", ',"brand":1', "NaN"],
]


def generate_fuzzed_bodies(count: int) -> list[str]:
    rng = Random(0)
    bodies = []
    for _ in range(count):
        text = VALID_BODY
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *FUZZ_TOKENS])
                + text[offset + rng.choice([0, 0, 1, 2, 6]) :]
            )
        bodies.append(text)
    return bodies


def parse_products(text: str) -> list | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        page = json.loads(
            text, parse_constant=reject_constant, parse_float=Decimal, parse_int=Decimal
        )
    except ValueError:
        return None
    products = page.get("products", []) if isinstance(page, dict) else None
    return products if isinstance(products, list) else None


def get_nested(value, *path, expect: type):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, expect) else None


def to_exact_int(number: Decimal | None, bits: int) -> int | None:
    in_range = number is not None and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
    return int(number) if in_range and number == int(number) else None


def extract_price(product) -> int | None:
    if get_nested(product, "sizes", expect=object) in (None, []):
        return -1
    raw_price = get_nested(product, "sizes", 0, "price", "basic", expect=Decimal)
    return (
        None
        if raw_price is None
        else to_exact_int(raw_price.scaleb(-3).to_integral_value(ROUND_HALF_UP), 32)
    )


def decode_product(product) -> tuple:
    brand, name = (get_nested(product, key, expect=str) for key in ("brand", "name"))
    return (
        to_exact_int(get_nested(product, "id", expect=Decimal), 64),
        brand,
        name,
        extract_price(product),
    )


def test_fuzzed_bodies_are_parsed_as_strict_json(spark):
    bodies = generate_fuzzed_bodies(20_000)
    responses = make_df(
        spark,
        "search_responses",
        [make_response(i, text, query=str(i)) for i, text in enumerate(bodies)],
    )
    products_by_query = {str(i): parse_products(text) for i, text in enumerate(bodies)}

    validated_df = validate_pages(responses, make_df(spark, "watch_brands", []))
    expected_invalid = [
        (query,) for query, products in products_by_query.items() if products is None
    ]
    assert 0.2 < len(expected_invalid) / len(bodies) < 0.8
    assert_same_rows(
        validated_df.where("reason = 'invalid_body'").select("query"), expected_invalid
    )

    expected = [
        (query, rank, *decode_product(product))
        for query, products in products_by_query.items()
        for rank, product in enumerate(products or [], 1)
    ]
    assert_same_rows(
        ranked_cards(responses).drop("created_at", "city", "page"), expected
    )


def test_body_with_forged_end_marker_is_rejected(spark):
    script = "from rankshelf.functions import payload; print(payload._END_MARK)"
    other_process_marker = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1]
    )
    forged_bodies = [
        f'{VALID_BODY},"{marker}"] <html>'
        for marker in ("end of body", other_process_marker.decode().strip())
    ]
    pages = make_df(
        spark,
        "search_responses",
        [make_response(page, text, page) for page, text in enumerate(forged_bodies, 1)],
    )
    assert ranked_cards(pages).isEmpty()
    assert_same_rows(
        validate_pages(pages, make_df(spark, "watch_brands", [])).select("reason"),
        [("invalid_body",)] * 2,
    )
