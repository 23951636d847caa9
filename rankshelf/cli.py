"""Track where brands rank in a marketplace's search."""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rankshelf.catalog import get_named_queries
from rankshelf.model import PAGE_DEPTH, SCHEMAS
from rankshelf.plans.collection.job import Marketplace, collect_run
from rankshelf.plans.collection.watchlists import (
    Watchlists,
    check_entries,
    store_watchlists,
)
from rankshelf.plans.dashboard.matrix import publish_matrix
from rankshelf.plans.dashboard.queries import SAVED_BRAND
from rankshelf.plans.dashboard.refresh import refresh_dashboard
from rankshelf.plans.dashboard.selection import Selection
from rankshelf.plans.history import maintenance
from rankshelf.plans.history.totals import merge_into_daily_summary
from rankshelf.plans.ingest import loading
from rankshelf.plans.ingest.unpacked import unpack_pages
from rankshelf.plans.models.queries import TRAINING_CUTOFF
from rankshelf.plans.monitoring.logs import store_log_audit
from rankshelf.plans.sketches.reach import merge_into_daily_reach
from rankshelf.session import apply_defaults
from rankshelf.sources.database import DatabaseTable
from rankshelf.sources.inputs import Inputs
from rankshelf.sources.table import PARTITION_BY_DAY, PARTITION_BY_RUN
from rankshelf.sources.transport import HttpTransport
from rankshelf.sources.warehouse import Warehouse
from rankshelf.streaming import alerts, pages, ranks, trends
from rankshelf.streaming.plumbing import read_stream

# Each stream's input table and the function that starts it.
STREAMS = {
    "ingest": ("search_responses", pages.start_ingest),
    "search-completeness": ("search_responses", pages.start_search_completeness),
    "failure-rates": ("search_responses", trends.start_failure_rates),
    "hourly-trends": ("positions", trends.start_hourly_trends),
    "latest-positions": ("positions", ranks.start_latest_positions),
    "rank-drop-alerts": ("positions", alerts.start_rank_drop_alerts),
}
CREDENTIAL_ENV_VARS = {
    "user": "RANKSHELF_JDBC_USER",
    "password": "RANKSHELF_JDBC_PASSWORD",
}

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of input tables: a warehouse, or NAME.parquet exports",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the tables that the jobs keep",
    },
    "--database": {
        "help": "catalog database in which to keep a view of each table written, for plain SQL"
    },
    "--cities": {"required": True, "help": "text file with one city per line"},
    "--phrases": {
        "required": True,
        "help": "text file with one search phrase per line",
    },
    "--brands": {"required": True, "help": "text file with one brand per line"},
    "--gazetteer": {
        "required": True,
        "help": "CSV file with a header: city, latitude, longitude",
    },
    "--geo-url": {"required": True, "help": "address of the city service"},
    "--search-url": {"required": True, "help": "address of the search service"},
    "--stamp": {
        "type": datetime.fromisoformat,
        "help": "start of a run to resume (default: now, in Moscow)",
    },
    "--depth": {"type": int, "default": PAGE_DEPTH, "help": "result pages per search"},
    "--tasks": {
        "type": int,
        "default": HttpTransport.tasks,
        "help": "tasks that fetch pages at once",
    },
    "--threads": {
        "type": int,
        "default": HttpTransport.threads,
        "help": "requests that each task has open at once",
    },
    "--slices": {
        "type": int,
        "default": Marketplace.slices,
        "help": "commits in which the pages land",
    },
    "--escape-phrases": {
        "action": "store_true",
        "help": "send phrases percent-encoded, with their spaces",
    },
    "--start": {"type": datetime.fromisoformat, "help": "earliest run, inclusive"},
    "--end": {"type": datetime.fromisoformat, "help": "latest run, exclusive"},
    "--city": {
        "action": "append",
        "help": "a city to keep; may be repeated (default: all)",
    },
    "--brand": {
        "default": SAVED_BRAND,
        "help": "the brand of the two single-figure cards",
    },
    "--phrase": {
        "action": "append",
        "help": "a column of the product by phrase matrix; may be repeated",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": TRAINING_CUTOFF,
        "help": "first day a model is not trained on",
    },
    "--load-id": {
        "required": True,
        "help": "name of this load; a name counts only once",
    },
    "--jdbc-url": {
        "required": True,
        "help": f"database; the login comes from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    },
    "--source": {
        "required": True,
        "help": "folder into which Parquet files are delivered",
    },
    "--every": {
        "help": 'keep running at this interval, like "5 minutes" (default: stop when caught up)'
    },
    "--output": {
        "help": "new folder for the result as plain Parquet (default: print the first rows)"
    },
    "stream": {"choices": list(STREAMS)},
    "name": {"help": "one of the names that `list` prints"},
    "table": {
        "help": "a table of the warehouse, like run_audit or dashboard/hourly_impressions"
    },
}


def watch(spark: SparkSession, args: Namespace) -> None:
    """Store the watchlists and the gazetteer, and show entries that look like spelling variants."""
    warehouse = _get_warehouse(spark, args)
    watchlists = Watchlists.from_text(spark, args.cities, args.phrases, args.brands)
    store_watchlists(watchlists, warehouse)
    gazetteer = spark.read.csv(
        args.gazetteer, SCHEMAS["gazetteer"], header=True, mode="FAILFAST"
    )
    warehouse["gazetteer"].overwrite(gazetteer.dropna().dropDuplicates(["city"]))
    _write_or_show(check_entries(watchlists).where("lookalikes > 0"))


def collect(spark: SparkSession, args: Namespace) -> int:
    """Run one collection against the live services. Exits with 1 if the run is rejected or a city lookup fails."""
    inputs = Inputs(spark, args.warehouse)
    marketplace = Marketplace(
        args.geo_url,
        args.search_url,
        search=HttpTransport(args.tasks, args.threads),
        depth=args.depth,
        escape_phrases=args.escape_phrases,
        slices=args.slices,
    )
    warehouse = _get_warehouse(spark, args)
    status = collect_run(
        Watchlists.read(inputs), inputs.gazetteer, marketplace, warehouse, args.stamp
    )
    _write_or_show(status)
    return int(status.first().error is not None)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Backfill the history from landed pages, write audit records and quarantine invalid pages."""
    inputs = Inputs(spark, args.data)
    warehouse = _get_warehouse(spark, args)
    responses = inputs.search_responses
    audit = loading.load_runs(responses, inputs.watch_brands, warehouse)
    rejected_responses = responses.join(
        audit.where("outcome = 'rejected'"), "created_at", "left_semi"
    )
    loading.quarantine_pages(rejected_responses, inputs.watch_brands, warehouse)
    _write_or_show(audit.orderBy("created_at"))


def unpack(spark: SparkSession, args: Namespace) -> None:
    """Parse and store the landed pages of a period, so the market reports do not have to reparse them."""
    responses = Selection(args.start, args.end).apply(
        Inputs(spark, args.warehouse).search_responses
    )
    print(
        f"unpacked {unpack_pages(responses, _get_warehouse(spark, args)).count()} pages"
    )


def append(spark: SparkSession, args: Namespace) -> None:
    """Append exported impressions to the history unchanged."""
    appended = (
        _get_warehouse(spark, args, PARTITION_BY_DAY)
        .history()
        .append(Inputs(spark, args.data).positions)
    )
    print(f"added {appended.count()} rows")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Upsert impressions from landed pages into the history by result slot, to repair partial loads."""
    inputs = Inputs(spark, args.data)
    impressions = loading.extract_accepted_impressions(
        inputs.search_responses, inputs.watch_brands
    )
    maintenance.upsert_slots(_get_warehouse(spark, args).history(), impressions)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the history with one row per result slot."""
    compacted = maintenance.compact(
        Inputs(spark, args.data).positions, _get_warehouse(spark, args)
    )
    print(f"kept {compacted.count()} rows")


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Merge the impressions of a period into the daily summary and the daily reach sketches."""
    impressions = _read_positions_in_period(spark, args)
    warehouse = _get_warehouse(spark, args)
    merge_into_daily_summary(impressions, args.load_id, warehouse)
    merge_into_daily_reach(impressions, args.load_id, warehouse)


def audit_logs(spark: SparkSession, args: Namespace) -> None:
    """Parse worker logs into audit records, and show the unsuccessful runs."""
    audit_table = store_log_audit(
        Inputs(spark, args.data).run_logs, _get_warehouse(spark, args)
    )
    _write_or_show(
        audit_table.read()
        .where("outcome != 'ok'")
        .orderBy("file_name", ascending=False)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute and publish every dashboard card."""
    history = Inputs(spark, args.data).snapshot("positions")
    selection = Selection(args.start, args.end, args.city)
    warehouse = _get_warehouse(spark, args)
    if warehouse["positions"].exists():
        warehouse["positions"].update_view()
    dashboard = refresh_dashboard(history, selection, args.brand, warehouse)
    if args.phrase:
        publish_matrix(
            dashboard.cards["product_query_position"], warehouse, args.phrase
        )
    _write_or_show(dashboard.clock)


def to_database(spark: SparkSession, args: Namespace) -> None:
    """Append the impressions of a period to the `positions` table of a relational database."""
    print(
        f"added {_get_database_table(spark, args).append(_read_positions_in_period(spark, args))} rows"
    )


def from_database(spark: SparkSession, args: Namespace) -> None:
    """Append the `positions` table of a relational database to the history."""
    positions = _get_database_table(spark, args).read()
    print(
        f"added {_get_warehouse(spark, args, PARTITION_BY_DAY).history().append(positions).count()} rows"
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from files arriving in a directory. Resumes from the last checkpoint."""
    table_name, start_stream = STREAMS[args.stream]
    static_inputs = (
        [Inputs(spark, args.warehouse).watch_brands]
        if start_stream is pages.start_ingest
        else []
    )
    source = read_stream(spark, args.source, table_name)
    start_stream(
        source, *static_inputs, _get_warehouse(spark, args), args.every
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query. The filters and brand apply to dashboard cards; the cutoff applies to models."""
    query_fn = get_named_queries()[args.name]
    parameters = inspect.signature(query_fn).parameters
    options = {
        "selection": Selection(args.start, args.end, args.city),
        "brand": args.brand,
        "cutoff": args.cutoff,
    }
    if options["selection"] != Selection() and "selection" not in parameters:
        raise SystemExit(f"{args.name} cannot be filtered by date or city")
    query_kwargs = {
        name: value for name, value in options.items() if name in parameters
    }
    _write_or_show(query_fn(spark, args.data, **query_kwargs), args.output)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current snapshot of a warehouse table."""
    _write_or_show(_get_warehouse(spark, args)[args.table].read(), args.output)


def unused(spark: SparkSession, args: Namespace) -> None:
    """List a warehouse table's directories that its current snapshot does not reference, for retention cleanup."""
    for folder in _get_warehouse(spark, args)[args.table].unused_folders():
        print(folder)


COMMANDS = {
    watch: "--warehouse --cities --phrases --brands --gazetteer",
    collect: "--warehouse --geo-url --search-url --stamp --depth --tasks --threads --slices --escape-phrases",
    ingest: "--data --warehouse",
    unpack: "--warehouse --start --end",
    append: "--data --warehouse",
    repair: "--data --warehouse",
    compact: "--data --warehouse",
    summarize: "--data --warehouse --load-id --start --end",
    audit_logs: "--data --warehouse",
    refresh: "--data --warehouse --brand --start --end --city --phrase",
    to_database: "--data --jdbc-url --start --end",
    from_database: "--warehouse --jdbc-url",
    stream: "stream --source --warehouse --every",
    query: "name --data --output --start --end --city --brand --cutoff",
    show: "table --warehouse --output",
    unused: "table --warehouse",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="rankshelf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options.replace("--warehouse", "--warehouse --database").split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query_fn in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in get_named_queries():
        parser.error(f"there is no query {args.name}; see `rankshelf list`")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rankshelf").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"rankshelf {args.command}").getOrCreate()
    return args.run(apply_defaults(spark, for_streams=args.run is stream), args) or 0


def _get_warehouse(
    spark: SparkSession, args: Namespace, partition_grain: str = PARTITION_BY_RUN
) -> Warehouse:
    return Warehouse(spark, args.warehouse, partition_grain, args.database)


def _read_positions_in_period(spark: SparkSession, args: Namespace) -> DataFrame:
    return Selection(args.start, args.end).read(
        Inputs(spark, args.data).snapshot("positions")
    )


def _get_database_table(spark: SparkSession, args: Namespace) -> DatabaseTable:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return DatabaseTable(spark, args.jdbc_url, options=credentials)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
