"""Command-line interface. Exits with status 1 if an input is missing or a check or stage fails."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfline.catalog import AREAS, get_named_queries
from shelfline.errors import ShelflineError
from shelfline.forecasting.forest import ForestSettings
from shelfline.model import WAREHOUSE_TABLES
from shelfline.plans import saved_forest
from shelfline.plans.planning import take_over_forecast
from shelfline.plans.queries import business_questions_publish
from shelfline.plans.refresh import STAGES, Refresh, reconcile_dashboards
from shelfline.session import get_session
from shelfline.sources.csv_files import write_csv
from shelfline.sources.publishing import Output
from shelfline.sources.tables import open_tables
from shelfline.streaming import intake, sales, stock
from shelfline.streaming.runner import open_streaming_tables

FEEDS = {
    "ledger_intake": intake.ledger_feed,
    "weekly_demand": intake.demand_feed,
    "monthly_sales": sales.monthly_sales_feed,
    "stock_alerts": lambda streams, _master_tables: stock.stock_status_feed(streams),
    "sales_reconciliation": lambda streams, _master_tables: sales.reconciliation_feed(
        streams
    ),
}

_MAX_DISPLAY_ROWS = 40
# Directory options that some queries accept in addition to data_dir.
_QUERY_DIR_OPTIONS = {
    "output_dir": "where a job publishes its tables",
    "delivery_dir": "the delivery, if it does not lie with the warehouse",
    "model_dir": "where a forest was saved, to score with it and fit nothing",
    "kpi_dir": "where KPIs were published, to check those",
}

log = logging.getLogger("shelfline")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ShelflineError as error:
        is_unexpected = not isinstance(error.__cause__ or error, ShelflineError)
        log.error("%s", error, exc_info=is_unexpected)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shelfline", description="Retail sales and inventory analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        choices = {"query": get_named_queries(), "feed": FEEDS}
        for positional in positionals:
            subparser.add_argument(
                positional, choices=choices.get(positional), metavar=positional
            )
        return subparser

    add_command("list", _list)
    refresh = add_command("refresh", _run_refresh, "data_dir", "output_dir")
    reconcile = add_command("reconcile", _run_reconcile, "data_dir", "output_dir")
    add_command("questions", _run_questions, "data_dir", "output_dir")
    train = add_command("train", _run_train, "data_dir", "output_dir")
    handover = add_command(
        "handover", _run_handover, "forecast_path", "data_dir", "output_dir"
    )
    query = add_command("query", _run_query, "query", "data_dir")
    sql = add_command("sql", _run_sql, "data_dir", "statement")
    stream = add_command(
        "stream", _run_stream, "feed", "landing_dir", "data_dir", "output_dir"
    )
    published = add_command("published", _published, "job_dir")
    table = add_command("table", _table, "job_dir", "name")

    stage_names = [stage.name for stage in STAGES]
    stage_group = refresh.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--from", dest="first", choices=stage_names, help="resume at this stage"
    )
    stage_group.add_argument("--only", choices=stage_names, help="run just this stage")
    refresh.add_argument(
        "--demo-orders",
        action="store_true",
        help="make the orders from the ledger's units sold",
    )
    for subparser in (refresh, reconcile):
        subparser.add_argument(
            "--stored-facts",
            action="store_true",
            help="use the facts in data_dir, not loaded ones",
        )
    for subparser in (refresh, reconcile, handover, query):
        subparser.add_argument(
            "--strict", action="store_true", help="stop at any failed check"
        )
    for subparser in (refresh, train, query):
        subparser.add_argument(
            "--forest-depth",
            dest="forest",
            type=_parse_forest_settings,
            metavar="LEVELS",
            help="of each tree",
        )
    for subparser in (query, sql, table):
        subparser.add_argument(
            "--save", help="write all rows to this new .parquet or .csv folder"
        )
        subparser.add_argument("--order-by", nargs="+", default=(), metavar="COLUMN")
    for name, help_text in _QUERY_DIR_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", help=help_text)
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument(
        "--every", help='keep running, with a batch every "5 minutes", say'
    )
    published.add_argument(
        "--unused", action="store_true", help="list what is no longer in use"
    )
    return parser


def _parse_forest_settings(depth: str) -> ForestSettings:
    return ForestSettings(max_depth=int(depth))


def _list(_arguments: Namespace) -> None:
    """List the named queries."""
    for area in AREAS:
        print(area)
        for name, query in get_named_queries(area).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def _create_refresh(arguments: Namespace, **options: object) -> Refresh:
    options |= {"strict": arguments.strict, "stored_facts": arguments.stored_facts}
    return Refresh(get_session(), arguments.data_dir, arguments.output_dir, **options)


def _run_refresh(arguments: Namespace) -> None:
    """Run all seven refresh stages, or a subset."""
    stage_names = [stage.name for stage in STAGES]
    start = stage_names.index(arguments.only or arguments.first or stage_names[0])
    stages = STAGES[start : start + 1] if arguments.only else STAGES[start:]
    forest = arguments.forest or ForestSettings()
    refresh = _create_refresh(
        arguments, demo_orders=arguments.demo_orders, forest=forest
    )
    refresh.run(*stages)
    _show(refresh.summary(stages))


def _run_reconcile(arguments: Namespace) -> None:
    """Check that the dashboard fact tables published by a refresh are consistent."""
    _show(reconcile_dashboards(_create_refresh(arguments), strict=arguments.strict))


def _run_questions(arguments: Namespace) -> None:
    """Publish the answers to the business questions, and fail if any is unanswered."""
    dirs = arguments.data_dir, arguments.output_dir
    _show(
        business_questions_publish(get_session(), *dirs, strict=True).orderBy(
            "question"
        )
    )


def _run_train(arguments: Namespace) -> None:
    """Train the random forest on the stored inventory and save it for scoring later deliveries."""
    spark = get_session()
    inventory = open_tables(spark, arguments.data_dir).inventory
    output = Output(spark, arguments.output_dir, saved_forest.TRAINING)
    weekly_results = saved_forest.train_and_save(
        inventory, output, arguments.forest or ForestSettings()
    )
    _show(weekly_results.orderBy("date"))


def _run_handover(arguments: Namespace) -> None:
    """Validate an external Parquet forecast and publish the resulting inventory risks."""
    spark = get_session()
    forecast = spark.read.parquet(arguments.forecast_path)
    inventory = open_tables(spark, arguments.data_dir).inventory
    output = Output(spark, arguments.output_dir, "forecast_handover")
    outcomes = take_over_forecast(forecast, inventory, output, strict=arguments.strict)
    _show(
        outcomes.groupBy("outcome", "risk_status")
        .count()
        .orderBy("outcome", "risk_status")
    )


def _run_query(arguments: Namespace) -> None:
    """Run one named query."""
    query = get_named_queries()[arguments.query]
    cli_options = {
        name: getattr(arguments, name)
        for name in (*_QUERY_DIR_OPTIONS, "strict", "forest")
    }
    options = {name: value for name, value in cli_options.items() if value}
    unsupported = sorted(options.keys() - inspect.signature(query).parameters.keys())
    if unsupported:
        raise ShelflineError(
            f"{arguments.query} has no option {' or '.join(unsupported)}"
        )
    _output_result(query(get_session(), arguments.data_dir, **options), arguments)


def _run_sql(arguments: Namespace) -> None:
    """Run a Spark SQL statement on the five warehouse tables."""
    spark = get_session()
    tables = open_tables(spark, arguments.data_dir)
    for table in WAREHOUSE_TABLES:
        tables[table].createOrReplaceTempView(table.name)
    _output_result(spark.sql(arguments.statement), arguments)


def _run_stream(arguments: Namespace) -> None:
    """Incrementally update a feed's tables from new files under landing_dir/TABLE."""
    spark = get_session()
    streams = open_streaming_tables(spark, arguments.landing_dir, arguments.format)
    feed = FEEDS[arguments.feed](streams, open_tables(spark, arguments.data_dir))
    output = Output(spark, arguments.output_dir, f"stream_{arguments.feed}")
    feed.start(output, arguments.every).awaitTermination()


def _published(arguments: Namespace) -> None:
    """Print the data paths of a job's latest release, for other tools to load."""
    output = Output.at(get_session(), arguments.job_dir)
    if arguments.unused:
        print(*output.unused_folders(), *output.superseded_manifests(), sep="\n")
        return
    release = output.current()
    for table in sorted(release.tables):
        for folder in release.folders(table):
            print(table, folder, sep="\t")


def _table(arguments: Namespace) -> None:
    """Show or export one table of a job's latest release."""
    _output_result(
        Output.at(get_session(), arguments.job_dir).current().read(arguments.name),
        arguments,
    )


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    output_df = result.orderBy(*arguments.order_by) if arguments.order_by else result
    if arguments.save is None:
        _show(output_df)
    elif arguments.save.endswith(".csv"):
        write_csv(output_df, arguments.save)
    else:
        output_df.write.parquet(arguments.save)


def _show(result: DataFrame) -> None:
    result.show(_MAX_DISPLAY_ROWS, truncate=40)
