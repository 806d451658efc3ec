"""Run the lake's jobs from a shell or a scheduler."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from churnlake.datasets import TRANSACTIONS, get_dataset_for_table
from churnlake.jobs import (
    cataloging,
    erasure,
    incremental,
    ingest,
    land,
    model,
    scoring,
    typed,
)
from churnlake.jobs.by_uri import UriLoader
from churnlake.jobs.reporting import (
    REPORTS,
    Build,
    StoredModel,
    reconcile_lake,
    save_business_reports,
)
from churnlake.live_tables import DATED_TABLES, LIVE_TABLES
from churnlake.operators.conform import cast_columns_on_read
from churnlake.operators.star import CHANNEL, TRANSACTION_TYPE, CategoryLookups
from churnlake.plans import get_query_registry
from churnlake.run import Run
from churnlake.session import build_session, materialize_with_metric
from churnlake.sources.categories import read_category_list
from churnlake.sources.files import create_file_stream_reader
from churnlake.sources.lake import Lake
from churnlake.sources.results import save_result
from churnlake.sources.table_folder import SCHEMAS
from churnlake.streaming.files import Hook, LandingIngest, NotificationIngest, UriIngest
from churnlake.streaming.transactions import close_loads, start_transaction_streams
from churnlake.streaming.uploads import start_notification_streams

MAX_DISPLAY_ROWS = 100

OPTIONS = {
    "--input": {"required": True, "help": "a CSV file, or a folder of them"},
    "--file-name": {
        "help": "the name that selects the dataset; by default that of the input"
    },
    "--table-name": {
        "required": True,
        "help": "clientes_transacciones or maestra_clientes",
    },
    "--database": {"help": "the database of the raw table; by default the lake's own"},
    "--landing": {"required": True, "help": "the folder that receives uploads"},
    "--events": {
        "required": True,
        "help": "a folder of upload notifications in Parquet files",
    },
    "--uploads": {
        "help": "a Parquet list of a versioned landing folder; else that is plain"
    },
    "--bucket": {
        "help": "the bucket that a plain landing folder is; else it has one folder each"
    },
    "--refresh-model": {
        "action": "store_true",
        "help": "keep the model current after every load",
    },
    "--complete-through": {
        "type": date.fromisoformat,
        "help": "the last load that the feed holds in full; alerts wait for the next one otherwise",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "a later day than the stream has reached",
    },
    "--ids": {"required": True, "help": "a CSV list of id_cliente, with a header"},
    "--into": {"required": True, "help": "a new folder to save the reports in as CSV"},
    "--feed": {
        "required": True,
        "help": "a folder to which raw transactions are only ever added",
    },
    "--tables": {
        "help": "a folder of raw Parquet tables; by default the lake's raw layer"
    },
    "--models": {"required": True, "help": "the folder of one training's models"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "as yyyy-MM-dd",
    },
    "--since": {
        "required": True,
        "type": date.fromisoformat,
        "help": "an earlier run date",
    },
    "--master-date": {
        "type": date.fromisoformat,
        "help": "the master snapshot to use; by default the latest up to the run date",
    },
    "--channel-categories": {"help": "a CSV list of canal and categoria"},
    "--type-categories": {"help": "a CSV list of tipo_transaccion and categoria"},
    "--interval": {
        "help": "such as '5 minutes'; by default, stop once nothing is left"
    },
    "--results": {
        "help": "a new folder to save all rows in as CSV; by default, show the first"
    },
    "report": {"choices": sorted(REPORTS)},
    "table": {"choices": sorted(LIVE_TABLES)},
    "query": {
        "choices": sorted(get_query_registry()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "statement": {"help": "Spark SQL; model tables need no database name"},
}
RUN_OPTIONS = ("--run-date", "--master-date")
CATEGORY_OPTIONS = ("--channel-categories", "--type-categories")
MODEL_OPTIONS = (*RUN_OPTIONS, *CATEGORY_OPTIONS)
INGEST_OPTIONS = ("--landing", "--interval", "--refresh-model", *CATEGORY_OPTIONS)


def land_command(lake: Lake, args: Namespace) -> None:
    """Land one CSV file in the raw layer."""
    land.land_file(args.input, args.file_name or args.input, lake.raw, args.run_date)


def type_command(lake: Lake, args: Namespace) -> None:
    """Cast one run of a raw table and write it to the typed layer."""
    typed.type_run(
        args.database or lake.raw.database, args.table_name, args.run_date, lake.typed
    )


def load_command(lake: Lake, args: Namespace) -> None:
    """Ingest one CSV file into the raw and typed layers."""
    ingest.ingest_file(args.input, args.file_name or args.input, lake, args.run_date)


def backfill_command(lake: Lake, args: Namespace) -> None:
    """Backfill the typed layer from every load of a raw table, resuming any earlier attempt."""
    dataset = get_dataset_for_table(args.table_name)
    typed.backfill(lake.raw.read(dataset.name), dataset, lake.typed)


def quarantine_command(lake: Lake, args: Namespace) -> None:
    """Split one load of raw transactions into valid and quarantined rows."""
    raw_df = lake.raw.read_run(TRANSACTIONS.name, args.run_date)
    typed.quarantine_transactions(raw_df, lake.typed)


def ingest_command(lake: Lake, args: Namespace) -> None:
    """Ingest files into the raw and typed layers based on upload notifications."""
    events_df = _read_upload_events(lake, args)
    refresh_hook = _build_model_refresh_hook(lake, args)
    if args.uploads:
        read_uploads = partial(lake.spark.read.parquet, args.uploads)
        job = NotificationIngest.in_lake(lake, args.interval)
        _await_queries(
            [job.start(events_df, read_uploads, args.landing, lake, refresh_hook)]
        )
    else:
        loader = UriLoader(lake, args.landing, args.bucket)
        _await_queries(
            [
                UriIngest.in_lake(lake, args.interval).start(
                    events_df, loader, refresh_hook
                )
            ]
        )


def watch_command(lake: Lake, args: Namespace) -> None:
    """Watch the landing folder and ingest new files into the raw and typed layers."""
    job = LandingIngest.in_lake(lake, args.interval)
    _await_queries(
        [
            job.start(
                args.landing, lake, after_loading=_build_model_refresh_hook(lake, args)
            )
        ]
    )


def monitor_command(lake: Lake, args: Namespace) -> None:
    """Stream upload notifications to track hourly counts, dead letters and readiness."""
    _await_queries(
        start_notification_streams(_read_upload_events(lake, args), lake, args.interval)
    )


def follow_command(lake: Lake, args: Namespace) -> None:
    """Stream a transaction feed to update statuses, alerts, and channel and segment totals."""
    feed_df = (
        create_file_stream_reader(lake.spark)
        .schema(TRANSACTIONS.raw_schema)
        .parquet(args.feed)
    )
    transactions_df = cast_columns_on_read(feed_df, TRANSACTIONS)
    customers_df = _build_run(lake, args).customer_dimension
    _await_queries(
        start_transaction_streams(
            transactions_df, customers_df, args.run_date, lake, args.interval
        )
    )
    if args.complete_through:
        close_loads(lake, args.complete_through)


def merge_command(lake: Lake, args: Namespace) -> None:
    """Merge new and corrected loads into the running totals, reactivations and customer list."""
    incremental.merge_new_loads(lake, args.run_date)


def unify_command(lake: Lake, args: Namespace) -> None:
    """Build the customer 360 view, with one row per customer."""
    run = Run(lake.typed, args.run_date, args.master_date, last_load=args.run_date)
    load_versions = lake.typed.run_versions(TRANSACTIONS.name)
    model.build_customer_360(
        incremental.build_incremental_run(lake, run, load_versions), lake.typed
    )


def model_command(lake: Lake, args: Namespace) -> None:
    """Build one run of the star schema and restate stored runs affected by corrections."""
    model.update_model(
        lake, _load_categories(lake, args), Build.as_of(args.run_date, args.master_date)
    )


def restate_command(lake: Lake, args: Namespace) -> None:
    """Restate and list the stored runs affected by corrected loads."""
    print(*model.update_model(lake, _load_categories(lake, args)))


def erase_command(lake: Lake, args: Namespace) -> None:
    """Erase customers from every table in all three layers and report audit counts."""
    ids_df = lake.spark.read.csv(args.ids, "id_cliente string", header=True)
    _output_result(erasure.erase_customers(lake, ids_df), args)


def refresh_command(lake: Lake, args: Namespace) -> None:
    """Process new uploads through every layer and show the dashboard."""
    categories = _load_categories(lake, args)
    stored_model = model.refresh_lake(
        args.landing, lake, args.run_date, categories, args.master_date
    )
    _output_result(stored_model.dashboard(), args)


def audit_command(lake: Lake, args: Namespace) -> None:
    """Reconcile every load across the layers and fail on any mismatch."""
    reconciliation_df, mismatch_count = materialize_with_metric(
        reconcile_lake(lake, args.run_date), count_if(~col("is_consistent"))
    )
    _output_result(reconciliation_df.orderBy("is_consistent", "fecha_rutina"), args)
    if mismatch_count:
        raise SystemExit(f"loads that differ between layers: {mismatch_count}")


def train_command(lake: Lake, args: Namespace) -> None:
    """Train the churn, reactivation and amount models and print their evaluation metrics."""
    print(
        json.dumps(scoring.train_models(_build_run(lake, args), args.models), indent=2)
    )


def score_command(lake: Lake, args: Namespace) -> None:
    """Score each customer with the trained models and store the predictions."""
    scoring.score_customers(_build_run(lake, args), args.models, lake.model)


def crawl_command(lake: Lake, args: Namespace) -> None:
    """Discover schemas and partitions in the lake's files and register them in the catalog."""
    for layer in lake.layers:
        print(layer.database, *cataloging.crawl(layer))


def stats_command(lake: Lake, args: Namespace) -> None:
    """Record and show the row count and size of each load of a typed table."""
    _output_result(cataloging.record_statistics(lake.typed, [args.table_name]), args)


def report_command(lake: Lake, args: Namespace) -> None:
    """Run a business report on the stored model."""
    _output_result(REPORTS[args.report](StoredModel(lake.model, args.run_date)), args)


def reports_command(lake: Lake, args: Namespace) -> None:
    """Save the six business reports for one run."""
    save_business_reports(lake.model, args.run_date, args.into)


def changes_command(lake: Lake, args: Namespace) -> None:
    """List the customers whose status has changed since an earlier run."""
    _output_result(
        model.find_status_changes(lake.typed, args.since, args.run_date), args
    )


def show_command(lake: Lake, args: Namespace) -> None:
    """Show a live table maintained by incremental merges or a streaming query."""
    if not args.as_of:
        _output_result(LIVE_TABLES[args.table](lake), args)
    elif args.table in DATED_TABLES:
        _output_result(DATED_TABLES[args.table](lake, args.as_of), args)
    else:
        raise SystemExit(f"{args.table} takes no --as-of")


def sql_command(lake: Lake, args: Namespace) -> None:
    """Run SQL on the stored model for one run date."""
    StoredModel(lake.model, args.run_date).publish(lake.name)
    lake.spark.catalog.setCurrentDatabase(lake.name)
    _output_result(lake.spark.sql(args.statement), args)


def queries_command(lake: Lake, args: Namespace) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in get_query_registry().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def query_command(lake: Lake, args: Namespace) -> None:
    """Run a predefined query on raw tables."""
    query = get_query_registry()[args.query]
    date_args = {"run_date": args.run_date, "master_date": args.master_date}
    query_params = inspect.signature(query).parameters
    if args.master_date and "master_date" not in query_params:
        raise SystemExit(f"{args.query} takes no --master-date")
    query_kwargs = {
        name: value for name, value in date_args.items() if name in query_params
    }
    _output_result(
        query(lake.spark, args.tables or lake.raw.base, **query_kwargs), args
    )


COMMANDS: dict[str, tuple[Callable[[Lake, Namespace], None], Sequence[str]]] = {
    "land": (land_command, ["--input", "--file-name", "--run-date"]),
    "type": (type_command, ["--database", "--table-name", "--run-date"]),
    "load": (load_command, ["--input", "--file-name", "--run-date"]),
    "backfill": (backfill_command, ["--table-name"]),
    "quarantine": (quarantine_command, ["--run-date"]),
    "ingest": (ingest_command, [*INGEST_OPTIONS, "--events", "--uploads", "--bucket"]),
    "watch": (watch_command, INGEST_OPTIONS),
    "monitor": (monitor_command, ["--events", "--interval"]),
    "follow": (
        follow_command,
        ["--feed", *RUN_OPTIONS, "--interval", "--complete-through"],
    ),
    "merge": (merge_command, ["--run-date"]),
    "unify": (unify_command, RUN_OPTIONS),
    "model": (model_command, MODEL_OPTIONS),
    "refresh": (refresh_command, ["--landing", *MODEL_OPTIONS, "--results"]),
    "restate": (restate_command, CATEGORY_OPTIONS),
    "erase": (erase_command, ["--ids", "--results"]),
    "audit": (audit_command, ["--run-date", "--results"]),
    "train": (train_command, ["--models", *RUN_OPTIONS]),
    "score": (score_command, ["--models", *RUN_OPTIONS]),
    "crawl": (crawl_command, []),
    "stats": (stats_command, ["--table-name", "--results"]),
    "report": (report_command, ["report", "--run-date", "--results"]),
    "reports": (reports_command, ["--run-date", "--into"]),
    "changes": (changes_command, ["--since", "--run-date", "--results"]),
    "show": (show_command, ["table", "--as-of", "--results"]),
    "sql": (sql_command, ["statement", "--run-date", "--results"]),
    "queries": (queries_command, []),
    "query": (query_command, ["query", "--tables", *RUN_OPTIONS, "--results"]),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="churnlake", description=__doc__)
    parser.add_argument("--lake", required=True, help="the lake's root folder")
    parser.add_argument(
        "--name", default="churnlake", help="the stem of its database names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("churnlake").setLevel(logging.INFO)
    lake = Lake(build_session(), args.lake, args.name)
    # Without a metastore the catalog starts empty, so re-register tables from earlier commands.
    for layer in lake.layers:
        cataloging.crawl(layer, only_unregistered=True)
    args.command(lake, args)


def _build_run(lake: Lake, args: Namespace) -> Run:
    return Run(lake.typed, args.run_date, args.master_date)


def _build_model_refresh_hook(lake: Lake, args: Namespace) -> Hook:
    if args.refresh_model:
        return lambda: model.sync_model_with_loads(lake, _load_categories(lake, args))
    return None


def _read_upload_events(lake: Lake, args: Namespace) -> DataFrame:
    return (
        create_file_stream_reader(lake.spark)
        .schema(SCHEMAS["upload_events"])
        .parquet(args.events)
    )


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate, raising as soon as any of them fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(timeout=1)]


def _load_categories(lake: Lake, args: Namespace) -> CategoryLookups:
    return CategoryLookups(
        read_category_list(lake.spark, args.channel_categories, CHANNEL.column),
        read_category_list(lake.spark, args.type_categories, TRANSACTION_TYPE.column),
    )


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.results:
        save_result(result_df, args.results)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
