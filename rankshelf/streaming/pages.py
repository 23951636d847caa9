"""Streaming jobs over raw search responses.

A page may be superseded at any time, so its state can never expire. It is therefore kept in tables
partitioned by run rather than in the state store, and a micro-batch touches only the runs it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from rankshelf.model import HTTP_OK, REQUEST_KEY, SEARCH_KEY
from rankshelf.operators.picking import latest_per_key
from rankshelf.plans.ingest.cards import filter_by_depth
from rankshelf.plans.ingest.loading import store_runs
from rankshelf.plans.ingest.screening import validate_attempts
from rankshelf.sources.runs import Runs
from rankshelf.sources.table import PARTITION_BY_RUN
from rankshelf.sources.warehouse import Warehouse
from rankshelf.streaming.plumbing import cached, for_each_batch

PAGE_COLUMNS = {1: "page_1", 2: "page_2"}


def start_ingest(
    responses: DataFrame,
    brands: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the history and `rejected_runs` so that they match a batch ingest of all responses received so far.

    Each body is parsed once and the result is stored in `screened_pages`. A run that receives new pages
    is re-ranked from that table and replaced atomically, or removed if any page fails validation.
    """
    warehouse.history()
    pages_table = warehouse.table(
        "screened_pages", validate_attempts(responses, brands).schema, PARTITION_BY_RUN
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.select("created_at").distinct()) as run_timestamps:
            runs = Runs(run_timestamps)
            attempts = runs.read(pages_table).unionByName(
                validate_attempts(batch_df, brands)
            )
            store_runs(
                runs.replace(
                    pages_table, latest_per_key(attempts, REQUEST_KEY, "response_id")
                ),
                runs,
                warehouse,
            )

    return for_each_batch(
        filter_by_depth(responses),
        process_batch,
        warehouse.checkpoint("positions"),
        every,
    )


def start_search_completeness(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `search_completeness`: which of each search's two pages were fetched successfully.

    'ranks_shifted' marks searches where page one is missing, so its ranks went to the product cards on page two.
    """
    attempt = struct("response_id", "status", "fetched_at")
    page_columns = [
        when(col("page") == page, attempt).alias(name)
        for page, name in PAGE_COLUMNS.items()
    ]
    attempts = filter_by_depth(responses, len(PAGE_COLUMNS)).select(
        *SEARCH_KEY, *page_columns
    )
    table = warehouse.table(
        "search_completeness", _pair_pages(attempts).schema, PARTITION_BY_RUN
    )

    def process_batch(batch_df: DataFrame) -> None:
        table.rewrite(
            batch_df,
            lambda existing_df: _pair_pages(
                existing_df.select(batch_df.columns).union(batch_df)
            ),
        )

    return for_each_batch(
        attempts, process_batch, warehouse.checkpoint("search_completeness"), every
    )


def _pair_pages(attempts: DataFrame) -> DataFrame:
    first_ok, second_ok = (
        col(name)["status"] == HTTP_OK for name in PAGE_COLUMNS.values()
    )
    state = (
        when(first_ok & second_ok, "complete")
        .when(first_ok, "cut_short")
        .when(second_ok, "ranks_shifted")
    )
    latest_df = attempts.groupBy(*SEARCH_KEY).agg(
        *[F.max(name).alias(name) for name in PAGE_COLUMNS.values()]
    )
    return latest_df.withColumns(
        {
            "status_1": col("page_1.status"),
            "status_2": col("page_2.status"),
            "state": state.otherwise("lost"),
            "last_fetched_at": greatest("page_1.fetched_at", "page_2.fetched_at"),
        }
    )
