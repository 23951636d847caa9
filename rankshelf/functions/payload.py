"""Strict parsing of the services' JSON responses.

Bodies are parsed to VARIANT rather than with `from_json`, because validation must distinguish a missing
key from a null value and the number 7 from the string "7". A field declared as `variant` is SQL null
only if its key is absent. Keys that are not in the schema are ignored.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from rankshelf.functions import ColumnOrName
from rankshelf.functions.numbers import round_to_int
from rankshelf.model import NO_PRICE

# The search service returns prices in thousandths of the stored unit.
PRICE_DIVISOR = 1000

# Maps Spark variant types to JSON type names. All other types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}

# Random sentinel, generated per application so that no response body can contain it.
_END_MARK = uuid.uuid4().hex


def parse_body(body: ColumnOrName) -> Column:
    """Parse a raw response body once, for use with `extract_body_value`.

    Spark stops parsing after the first JSON value and would accept trailing content. The body is
    therefore wrapped in an array, whose second element is the sentinel only if there is no trailing content.
    """
    return try_parse_json(concat(lit("["), body, lit(f',"{_END_MARK}"]')))


def extract_body_value(
    parsed_body: ColumnOrName, path: str, data_type: str = "variant"
) -> Column:
    """Extract the value at `path` (e.g. `.products`) as `data_type`.

    Return null if the value is missing, the cast fails or the JSON is invalid.
    """
    is_valid_json = try_variant_get(parsed_body, "$[1]", "string") == _END_MARK
    return when(is_valid_json, try_variant_get(parsed_body, f"$[0]{path}", data_type))


def card_schema(*keys: str) -> str:
    """Build the DDL schema of a product card, with one variant field for each of `keys`."""
    return "struct<" + ", ".join(f"{key}: variant" for key in keys) + ">"


def products(parsed_body: ColumnOrName, card_type: str) -> Column:
    """Return a page's cards in rank order, or null if it has no `products` array. Non-object cards become null."""
    return extract_body_value(parsed_body, ".products", f"array<{card_type}>")


def is_missing_products_key(parsed_body: ColumnOrName) -> Column:
    """Check whether the body is a JSON object without a `products` key, which signals an empty search result."""
    page = extract_body_value(parsed_body, "", "struct<products: variant>")
    return page.isNotNull() & page["products"].isNull()


def json_string(value: Column) -> Column:
    """Decode a JSON string. Other types return null because they cannot be cast to binary."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Convert a JSON number to a double. Other types, including numeric strings, return null."""
    return to_json(value).try_cast("double")


def json_long(value: Column) -> Column:
    """Convert an integral JSON number that fits in 64 bits, including forms like `1e2`. Otherwise return null."""
    json_text = to_json(value)
    decimal_value = json_text.try_cast("decimal(38,18)")
    long_value = when(
        (decimal_value % 1 == 0) & (decimal_value == json_number(value)),
        decimal_value.try_cast("bigint"),
    )
    return coalesce(json_text.try_cast("bigint"), long_value)


def json_type(value: Column) -> Column:
    """Return the name of a value's JSON type."""
    type_map = create_map(
        *[lit(type_name) for entry in JSON_TYPES.items() for type_name in entry]
    )
    return coalesce(
        type_map[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def card_price(sizes: Column) -> Column:
    """Return the first size's price, `NO_PRICE` if the card has no sizes, or null if the price is invalid."""
    basic_price = json_number(try_variant_get(sizes, "$[0].price.basic", "variant"))
    has_no_sizes = coalesce(to_json(sizes), lit("null")).isin("null", "[]")
    return coalesce(
        round_to_int(basic_price / PRICE_DIVISOR), when(has_no_sizes, NO_PRICE)
    )


def size_prices(sizes: Column) -> Column:
    """Return each size's price in the service's raw unit, with null for sizes that have no price."""
    typed_sizes = sizes.try_cast("array<struct<price: struct<basic: variant>>>")
    return transform(typed_sizes, lambda size: json_number(size["price"]["basic"]))
