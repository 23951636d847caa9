"""Helpers for building synthetic test rows and tables."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rankshelf.model import SCHEMAS
from rankshelf.session import create_local_df

RUN = datetime(2025, 10, 31, 23, 0, 1)
NEXT_RUN = datetime(2025, 11, 1, 0, 0, 1)
MOSCOW_OFFSET = timedelta(hours=3)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def card(name, brand, *basic_prices, **extra) -> dict:
    """Build a product card with one size entry per price in `basic_prices`."""
    return {
        "name": name,
        "brand": brand,
        "sizes": [{"price": {"basic": price}} for price in basic_prices],
        **extra,
    }


def body(*cards) -> str:
    return json.dumps({"products": cards}, ensure_ascii=False)


def make_response(
    response_id, text, page=1, status=200, query="hat", city="Казань", run=RUN
) -> tuple:
    """Build a `search_responses` row fetched `response_id` seconds after the start of its run."""
    error = "timed out" if status is None else None
    fetched_at = run - MOSCOW_OFFSET + timedelta(seconds=response_id)
    return response_id, run, city, query, page, status, text, error, fetched_at


def make_impression(
    position, run=RUN, price=100, name="A", brand="Ours", query="hat", city="Казань"
) -> tuple:
    """Build a `positions` row."""
    return name, brand, position, price, run, query, city


def make_df(spark, table: str, rows):
    """Create a DataFrame with an input table's schema. Watchlist rows may be plain strings."""
    return create_local_df(spark, [_as_tuple(row) for row in rows], SCHEMAS[table])


def write_parquet_file(path: Path, table: str, rows) -> None:
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, _as_tuple(row))) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _as_tuple(row) -> tuple:
    return (row,) if isinstance(row, str) else tuple(row)
