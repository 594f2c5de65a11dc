"""Command-line interface. Run ``python -m aislewise COMMAND --help`` for details of each job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise import queries
from aislewise.functions.calendar import TimeWindow
from aislewise.operators.audits import column_profile
from aislewise.operators.embedding import QueryEncoder
from aislewise.operators.transformer import TransformerEncoder
from aislewise.operators.word_vectors import word_encoder
from aislewise.plans import event_load, segmentation
from aislewise.plans.catalogue import Catalogue, StoredRevenue
from aislewise.plans.cohort_report import publish_cohort_report
from aislewise.plans.extract import extract_snapshot
from aislewise.plans.refresh import read_published_metrics, refresh
from aislewise.plans.search_log import SearchLog, compact, compaction_report
from aislewise.plans.search_totals import StoredSearchTotals
from aislewise.plans.segment_refresh import CURRENT_SEGMENTS, refresh_segments
from aislewise.plans.sql_reports import run_sql, with_database_names
from aislewise.plans.store import EVENT, Delivery, Store
from aislewise.plans.stored_activity import StoredRetention, StoredWeeklyUsers
from aislewise.plans.vector_cache import VectorCache
from aislewise.session import build_session
from aislewise.sources.database import Database
from aislewise.sources.document_log import read_raw_documents
from aislewise.sources.journal import Journal
from aislewise.sources.memory import create_local_df
from aislewise.sources.tables import ShopData
from aislewise.streaming import loads, reports
from aislewise.streaming.landing import read_landing

# Spark settings with this prefix become JDBC properties. Spark redacts passwords from its logs.
_JDBC_SETTINGS = "spark.aislewise.jdbc."

_STREAMS = {
    "event-load": lambda shop, out: loads.EventLoadStream(Store(shop.spark, out)),
    "search-ingest": lambda shop, out: loads.SearchIngestStream(
        SearchLog(shop.spark, out)
    ),
    "weekly-users": lambda shop, out: reports.WeeklyUsersStream(
        Journal(shop.spark, out)
    ),
    "revenue": lambda shop, out: reports.RevenueStream(
        Journal(shop.spark, out), shop.products
    ),
    "retention": lambda shop, out: reports.RetentionStream(
        Journal(shop.spark, out), shop.users
    ),
    "search-profiles": lambda shop, out: reports.SearchProfileStream(
        Journal(shop.spark, out)
    ),
}


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``aislewise.queries`` functions taking ``(spark, data_dir)``, by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query."""
    query = get_builtin_queries()[args.name]
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    return query(spark, args.data, **({"as_of": args.as_of} if accepts_as_of else {}))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the tables in a data directory or a job's output directory."""
    tables = ShopData(spark, args.data).present_tables()
    return run_sql(spark, with_database_names(tables), args.text)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the feeds, rebuild the table layouts and publish the main reports (resumable)."""
    refresh(spark, args.data, args.output, args.run, extend=args.extend)
    return read_published_metrics(spark, args.output)


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fully reload a store from the feeds, overwriting its contents."""
    store = Store(spark, args.output)
    store.reload(Delivery.of(ShopData(spark, args.data)))
    return column_profile(store.tables())


def _load_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the event feed into a store in daily batches (resumable)."""
    store = Store(spark, args.output)
    feed = ShopData(spark, args.data).incoming_events
    event_load.load_batches(store, feed)
    return event_load.batch_report(store, feed)


def _retry_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the quarantined events whose user and product have arrived; count those that remain."""
    store = Store(spark, args.output)
    store.retry_rejected_events()
    return store.rejected(EVENT).groupBy("outcome").count()


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy users, products and events from a live database into a store."""
    properties = {
        key.removeprefix(_JDBC_SETTINGS): value
        for key, value in spark.sparkContext.getConf().getAll()
        if key.startswith(_JDBC_SETTINGS)
    }
    database = Database(spark, args.url, properties, args.connections)
    return column_profile(extract_snapshot(database, args.output).tables())


def _read_raw_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.files:
        return read_raw_documents(spark, args.files)
    return ShopData(spark, args.data).incoming_searches


def _ingest_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw search documents, from a table or from JSON-lines files, into a search log."""
    counts = SearchLog(spark, args.output).ingest(_read_raw_documents(spark, args))
    return create_local_df(spark, counts.items(), "result string, documents bigint")


def _compact_searches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate the search log and rewrite it partitioned by day."""
    searches = ShopData(spark, args.data).searches
    return compaction_report(searches, compact(searches, args.output))


def _merge_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the product feed into a stored catalogue and count products by merge action."""
    shop = ShopData(spark, args.data)
    catalogue = Catalogue(spark, args.output)
    if catalogue.is_new:
        catalogue.start(shop.products)
    catalogue.merge(shop.incoming_products)
    return catalogue.read().groupBy("action").count()


def _merge_revenue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the stored revenue per category with incoming purchases and product changes."""
    shop = ShopData(spark, args.data)
    revenue = StoredRevenue(spark, args.output)
    if revenue.is_new:
        revenue.start(shop.products, shop.events)
    revenue.merge(shop.incoming_products, shop.incoming_events)
    return revenue.read().orderBy("revenue", ascending=False)


def _merge_weekly_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the event feed into the stored weekly active users."""
    shop = ShopData(spark, args.data)
    weekly_users = StoredWeeklyUsers(spark, args.output)
    if weekly_users.is_new:
        weekly_users.start(shop.events)
    weekly_users.merge(shop.incoming_events)
    return weekly_users.read().orderBy("week")


def _merge_retention(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the user and event feeds into the stored retention table."""
    shop = ShopData(spark, args.data)
    retention = StoredRetention(spark, args.output)
    if retention.is_new:
        retention.start(shop.users, shop.events)
    retention.merge_feeds(shop.incoming_users, shop.incoming_events)
    return retention.read().orderBy("cohort_month", "week_number")


def _advance_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Advance the sliding window of stored per-user search totals and count users by action."""
    totals = StoredSearchTotals(spark, args.output)
    totals.advance(
        ShopData(spark, args.data).searches, TimeWindow(args.as_of, args.days)
    )
    return totals.changes().groupBy("action").count()


def _cohorts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the cohort analysis."""
    shop = ShopData(spark, args.data)
    tables = publish_cohort_report(shop.users, shop.events, args.output, args.weeks)
    return tables["retention_summary"].orderBy("metric", "week_number")


def _encoder(shop: ShopData, args: Namespace) -> QueryEncoder:
    if args.model:
        files = (f"{args.model}/{name}" for name in ("model.onnx", "tokenizer.json"))
        encoder = TransformerEncoder.from_onnx(
            shop.spark, *files, dimensions=args.dimensions
        )
    elif args.transformer:
        encoder = TransformerEncoder.from_tables(
            shop.encoder_vocab, shop.encoder_weights
        )
    else:
        encoder = word_encoder(shop.token_vectors)
    return (
        VectorCache(shop.spark, args.vector_cache, encoder)
        if args.vector_cache
        else encoder
    )


def _segment(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Fit user segments, and publish their model, report and chart data."""
    shop = ShopData(spark, args.data)
    settings = (args.as_of, args.days, args.components, args.clusters)
    tables = segmentation.segment_users(
        shop.searches, _encoder(shop, args), args.output, *settings
    )
    if not tables:
        return None
    return tables["segment_report"].drop("semantic_profile").orderBy("cluster")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign users to segments with the model saved in the output directory."""
    shop = ShopData(spark, args.data)
    window = TimeWindow(args.as_of, args.days)
    return segmentation.score_users(
        shop.searches, _encoder(shop, args), args.output, window
    )


def _refresh_segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load search documents and rescore recent users with a saved model (resumable)."""
    log = SearchLog(spark, args.output)
    encoder = _encoder(ShopData(spark, args.data), args)
    window = TimeWindow(args.as_of, args.days)
    refresh_segments(
        _read_raw_documents(spark, args), log, args.segments, encoder, window, args.run
    )
    return log.journal.table(CURRENT_SEGMENTS)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job over the Parquet files arriving in a landing directory."""
    job = _STREAMS[args.job](ShopData(spark, args.data), args.output)
    job.start(
        read_landing(spark, args.landing, job.source), args.every
    ).awaitTermination()
    return job.read()


def _tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each table's data paths in an output directory; unused paths have a null table."""
    journal = Journal(spark, args.output)
    paths_by_table = {name: journal.paths(name) for name in journal.folders}
    paths_by_table[None] = journal.unused_paths()
    rows = ((table, path) for table, paths in paths_by_table.items() for path in paths)
    return create_local_df(spark, rows, "table string, path string")


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text} is not a whole number of 0 or more")
    return int(text)


def _positive(text: str) -> int:
    if not _count(text):
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_ARGUMENTS = {
    "name": {"help": "a query named by the list command", "metavar": "NAME"},
    "text": {"help": "a Spark SQL statement"},
    "job": {"choices": _STREAMS},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder in which the job keeps its tables"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "wall-clock time (default: now)",
    },
    "--run": {"required": True, "help": "name of this refresh, such as its date"},
    "--extend": {
        "action": "store_true",
        "help": "add to the layouts instead of rebuilding them",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--connections": {
        "type": _positive,
        "default": 8,
        "help": "parallel connections per table",
    },
    "--weeks": {"type": _positive, "default": 8, "help": "weeks of retention"},
    "--days": {"type": _positive, "default": 30, "help": "length of the search window"},
    "--components": {
        "type": _count,
        "default": 5,
        "help": "principal components to keep",
    },
    "--clusters": {"type": _positive, "default": 5, "help": "segments to find"},
    "--model": {
        "help": "folder with model.onnx and tokenizer.json (default: word vectors)"
    },
    "--transformer": {
        "action": "store_true",
        "help": "use the encoder in the data's tables",
    },
    "--dimensions": {
        "type": _positive,
        "default": 384,
        "help": "length of the model's vectors",
    },
    "--vector-cache": {"help": "folder in which encoded queries are kept between runs"},
    "--landing": {"required": True, "help": "folder in which new Parquet files arrive"},
    "--every": {
        "help": "trigger interval, such as '1 minute' (default: catch up and stop)"
    },
    "--files": {
        "help": "folder of JSON-lines files to load instead of the table of documents"
    },
    "--segments": {"required": True, "help": "output folder of the segment command"},
}

_ENCODER = "--model --transformer --dimensions --vector-cache"
_COMMANDS = {
    "query": (_query, "name --data --as-of"),
    "sql": (_sql, "text --data"),
    "refresh": (_refresh, "--data --output --run --extend"),
    "reload": (_reload, "--data --output"),
    "load-events": (_load_events, "--data --output"),
    "retry-events": (_retry_events, "--output"),
    "extract": (_extract, "--url --output --connections"),
    "ingest-searches": (_ingest_searches, "--data|--files --output"),
    "compact-searches": (_compact_searches, "--data --output"),
    "merge-products": (_merge_products, "--data --output"),
    "merge-revenue": (_merge_revenue, "--data --output"),
    "merge-weekly-users": (_merge_weekly_users, "--data --output"),
    "merge-retention": (_merge_retention, "--data --output"),
    "advance-totals": (_advance_totals, "--data --output --as-of --days"),
    "cohorts": (_cohorts, "--data --output --weeks"),
    "segment": (
        _segment,
        f"--data --output --as-of --days --components --clusters {_ENCODER}",
    ),
    "score": (_score, f"--data --output --as-of --days {_ENCODER}"),
    "refresh-segments": (
        _refresh_segments,
        f"--data --files --segments --output --run --as-of --days {_ENCODER}",
    ),
    "stream": (_stream, "job --data --landing --output --every"),
    "tables": (_tables, "--output"),
}


def _add_argument(command: argparse.ArgumentParser, argument: str) -> None:
    """Add one argument, or a required mutually exclusive group of ``|``-separated options."""
    if "|" in argument:
        group = command.add_mutually_exclusive_group(required=True)
        for option in argument.split("|"):
            group.add_argument(option, **_ARGUMENTS[option] | {"required": False})
    else:
        choices = {"choices": get_builtin_queries()} if argument == "name" else {}
        command.add_argument(argument, **_ARGUMENTS[argument], **choices)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Shop analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.")
    for name, (action, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for argument in arguments.split():
            _add_argument(command, argument)
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--explain", action="store_true", help="print the result's plan"
        )
        command.set_defaults(action=action, as_of=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    result = args.action(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.explain:
        result.explain("formatted")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
