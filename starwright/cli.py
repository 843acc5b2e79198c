"""The jobs that a scheduler or a person runs from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.analytics import search
from starwright.analytics.dashboard import publish_dashboard
from starwright.analytics.export import export_order_lines
from starwright.audit.relations import Comparison, Relationship
from starwright.audit.run import MARKDOWN_REPORT, audit_database, publish_audit
from starwright.audit.spec import infer_spec, shop_spec
from starwright.cleaning.clean_load import clean_and_load
from starwright.functions.flags import ERROR
from starwright.operators.reshape import row_counts
from starwright.plans.listing import all_jobs
from starwright.quality.checks import publish_quality_report
from starwright.session import build_session
from starwright.sources.database import DEFAULT_CONNECTIONS, Database, fetch_source
from starwright.sources.files import read_text
from starwright.sources.scratch import Scratch
from starwright.sources.store import (
    JSON_RECORDS,
    NotPublishedError,
    Snapshot,
    compact,
    open_snapshot,
    publish,
)
from starwright.sources.tables import (
    catalog_tables,
    discover_tables,
    read_source,
    read_table,
)
from starwright.synth.generate import (
    DEFAULT_CUSTOMERS,
    DEFAULT_SEED,
    generate_source,
    seed_warehouse,
)
from starwright.warehouse import merges
from starwright.warehouse.load import refresh_from_database, refresh_warehouse
from starwright.warehouse.reconciliation import DIFFERENCE_COUNTS, reconcile
from starwright.warehouse.star import read_star
from starwright.warehouse.views import StoredWarehouse

EXIT_CHECKS_FAILED = 1
EXIT_REFUSED = 2

JDBC_PREFIX = "jdbc:"

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("starwright").setLevel(logging.INFO)
    try:
        return (
            arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
            or 0
        )
    except (
        ValueError,
        FileNotFoundError,
        NotPublishedError,
        AnalysisException,
    ) as error:
        print(f"starwright: {error}", file=sys.stderr)
        return EXIT_REFUSED


def _generate(spark: SparkSession, arguments: Arguments) -> None:
    source = generate_source(
        spark, arguments.source, arguments.as_of, arguments.rows, arguments.seed
    )
    _print_rows(row_counts(source.tables(prefix="")))


def _seed(spark: SparkSession, arguments: Arguments) -> None:
    locations = arguments.source, arguments.warehouse
    source, star = seed_warehouse(
        spark, *locations, arguments.as_of, arguments.rows, arguments.seed
    )
    _print_rows(row_counts(source.tables(prefix="") | star.tables()))


def _load(spark: SparkSession, arguments: Arguments) -> None:
    if arguments.source.startswith(JDBC_PREFIX):
        database = Database(arguments.source, connections=arguments.connections)
        star = refresh_from_database(spark, database, arguments.warehouse)
    else:
        star = refresh_warehouse(spark, arguments.source, arguments.warehouse)
    _print_rows(row_counts(star.tables()))


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    feeds = (
        read_table(spark, arguments.feeds, f"{name}_feed")
        for name in ("customer", "product", "order")
    )
    merges.apply_feeds(*feeds, arguments.warehouse)
    _print_rows(row_counts(read_star(spark, arguments.warehouse).tables()))


def _clean(spark: SparkSession, arguments: Arguments) -> None:
    _print_paths(
        clean_and_load(spark, arguments.source, arguments.warehouse, arguments.as_of)
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    _print_paths(compact(spark, arguments.location))


def _reconcile(spark: SparkSession, arguments: Arguments) -> int:
    diff_counts = reconcile(
        spark, arguments.source, arguments.warehouse, arguments.output
    ).read(DIFFERENCE_COUNTS)
    _print_rows(diff_counts.orderBy("table_name", "status"))
    return 0 if diff_counts.isEmpty() else EXIT_CHECKS_FAILED


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    _print_paths(
        publish_dashboard(
            StoredWarehouse.at(spark, arguments.warehouse),
            arguments.as_of,
            arguments.output,
        )
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    _print_paths(
        export_order_lines(
            StoredWarehouse.at(spark, arguments.warehouse), arguments.output
        )
    )


def _check(spark: SparkSession, arguments: Arguments) -> int:
    report = publish_quality_report(
        StoredWarehouse.at(spark, arguments.warehouse),
        arguments.as_of,
        arguments.output,
    )
    findings = report.read("findings")
    _print_rows(findings.orderBy("ordinal"))
    errors = findings.filter((F.col("severity") == ERROR) & (F.col("affected") > 0))
    return EXIT_CHECKS_FAILED if arguments.fail_on_error and not errors.isEmpty() else 0


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    location = arguments.database
    as_of = arguments.as_of
    output = arguments.output
    comparisons = _build_comparisons(arguments.compare, arguments.key)
    database = (
        Database(location, connections=arguments.connections)
        if location.startswith(JDBC_PREFIX)
        else None
    )
    if arguments.shop:
        source = (
            fetch_source(database, Scratch(spark))
            if database
            else read_source(spark, location)
        )
        report = publish_audit(
            source.tables(), shop_spec(as_of), output, arguments.html
        )
    elif database:
        report = audit_database(
            spark, database, output, as_of, arguments.key, comparisons, arguments.html
        )
    else:
        tables = (catalog_tables if arguments.catalog else discover_tables)(
            spark, location
        )
        report = publish_audit(
            tables,
            infer_spec(tables, as_of, arguments.key, comparisons),
            output,
            arguments.html,
        )
    print(read_text(spark, report.document_path(MARKDOWN_REPORT)))
    _print_paths(report)


def _customers(spark: SparkSession, arguments: Arguments) -> None:
    warehouse = StoredWarehouse.at(spark, arguments.warehouse)
    _print_rows(
        search.search_customers(
            warehouse, arguments.text, arguments.country, arguments.limit
        )
    )


def _products(spark: SparkSession, arguments: Arguments) -> None:
    warehouse = StoredWarehouse.at(spark, arguments.warehouse)
    _print_rows(
        search.search_products(
            warehouse, arguments.text, arguments.category, arguments.limit
        )
    )


def _orders(spark: SparkSession, arguments: Arguments) -> None:
    warehouse = StoredWarehouse.at(spark, arguments.warehouse)
    _print_rows(
        search.search_orders(
            warehouse, arguments.text, arguments.since, arguments.until, arguments.limit
        )
    )


def _job(spark: SparkSession, arguments: Arguments) -> None:
    with publish(spark, arguments.output) as publication:
        publication.replace_table(
            arguments.job.__name__, arguments.job(spark, arguments.extract)
        )
    _print_paths(publication.current)


def _paths(spark: SparkSession, arguments: Arguments) -> None:
    snapshot = open_snapshot(spark, arguments.location)
    if arguments.unused:
        sys.stdout.writelines(f"{path}\n" for path in snapshot.unused_paths())
    else:
        _print_paths(snapshot)


def _print_rows(df: DataFrame) -> None:
    """Print rows as JSON Lines. Collects to the driver, so use only for results of bounded size."""
    for (record,) in df.select(
        F.to_json(F.struct("*"), JSON_RECORDS.options)
    ).collect():
        print(record)


def _print_paths(snapshot: Snapshot) -> None:
    for name in sorted(snapshot.tables):
        sys.stdout.writelines(f"{name}\t{path}\n" for path in snapshot.paths(name))
    sys.stdout.writelines(
        f"{name}\t{snapshot.document_path(name)}\n"
        for name in sorted(snapshot.documents)
    )


def _relationship(text: str) -> Relationship:
    names = [name for side in text.split("=") for name in side.rsplit(".", 1)]
    if len(names) != 4:
        raise argparse.ArgumentTypeError("expected TABLE.COLUMN=PARENT.COLUMN")
    return Relationship(*names)


def _build_comparisons(
    column_pairs: Sequence[Relationship], foreign_keys: Sequence[Relationship]
) -> list[Comparison]:
    """Build a comparison for each column pair. Exactly one foreign key must join the pair's tables."""
    comparisons = []
    for pair in column_pairs:
        join_keys = [
            key
            for key in foreign_keys
            if (key.table, key.parent_table) == (pair.table, pair.parent_table)
        ]
        if len(join_keys) != 1:
            raise ValueError(
                f"--compare needs exactly one --key from {pair.table} to {pair.parent_table}"
            )
        comparisons.append(Comparison(join_keys[0], pair.column, pair.parent_column))
    return comparisons


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, handler: Callable, summary: str, *locations: str, as_of: bool = False
    ):
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        for location in locations:
            sub.add_argument(location)
        if as_of:
            sub.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="the day taken as today",
            )
        return sub

    for sub in (
        command(
            "generate", _generate, "store a dirty test database", "source", as_of=True
        ),
        command(
            "seed",
            _seed,
            "generate a database and load a warehouse from it",
            "source",
            "warehouse",
            as_of=True,
        ),
    ):
        sub.add_argument(
            "--rows",
            type=int,
            default=DEFAULT_CUSTOMERS,
            help="the number of customers",
        )
        sub.add_argument("--seed", type=int, default=DEFAULT_SEED)

    connection_opts = {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "how many JDBC connections read a table",
    }
    sub = command(
        "load",
        _load,
        "replace the warehouse from a folder or a jdbc: URL",
        "source",
        "warehouse",
    )
    sub.add_argument("--connections", **connection_opts)
    command(
        "clean",
        _clean,
        "load a warehouse of merged people and sound lines",
        "source",
        "warehouse",
        as_of=True,
    )
    command(
        "reconcile",
        _reconcile,
        "compare a warehouse with its source row by row",
        "source",
        "warehouse",
        "output",
    )
    command(
        "compact",
        _compact,
        "fold merged and streamed changes into a location's tables",
        "location",
    )
    command(
        "merge",
        _merge,
        "apply the three change feeds in a folder",
        "feeds",
        "warehouse",
    )
    command(
        "dashboard",
        _dashboard,
        "publish the dashboard's panels as JSON",
        "warehouse",
        "output",
        as_of=True,
    )
    command(
        "export", _export, "publish every order line as JSON", "warehouse", "output"
    )

    sub = command(
        "check",
        _check,
        "run and publish the 24 warehouse checks",
        "warehouse",
        "output",
        as_of=True,
    )
    sub.add_argument(
        "--fail-on-error",
        action="store_true",
        help="exit with 1 if a check of severity ERROR fails",
    )

    sub = command(
        "audit",
        _audit,
        "run the seven-step audit on any tables",
        "database",
        "output",
        as_of=True,
    )
    sub.add_argument("--html", action="store_true", help="write an HTML report as well")
    sub.add_argument(
        "--catalog",
        action="store_true",
        help="the database is one in Spark's catalog, not a folder",
    )
    sub.add_argument("--connections", **connection_opts)
    pair_opts = {
        "type": _relationship,
        "action": "append",
        "default": [],
        "metavar": "TABLE.COLUMN=PARENT.COLUMN",
    }
    sub.add_argument(
        "--compare",
        **pair_opts,
        help="a value that should be within 1 of its parent's; needs their --key",
    )
    checks = sub.add_mutually_exclusive_group()
    checks.add_argument(
        "--shop",
        action="store_true",
        help="use the checks written for the shop's source tables",
    )
    checks.add_argument(
        "--key", **pair_opts, help="a column that refers to another table"
    )

    for name, handler, filters, limit in (
        ("customers", _customers, ["--country"], search.DEFAULT_MEMBER_RESULTS),
        ("products", _products, ["--category"], search.DEFAULT_MEMBER_RESULTS),
        ("orders", _orders, ["--since", "--until"], search.DEFAULT_LINE_RESULTS),
    ):
        sub = command(name, handler, f"search the warehouse's {name}", "warehouse")
        sub.add_argument("text", nargs="?")
        sub.add_argument("--limit", type=int, default=limit)
        for option in filters:
            sub.add_argument(option)

    jobs = command(
        "job", _job, "publish the result of a ready-made job"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        sub = jobs.add_parser(name, help=(job.__doc__ or "").replace("%", "%%"))
        sub.set_defaults(job=job)
        sub.add_argument("extract")
        sub.add_argument("output")

    sub = command(
        "paths", _paths, "list where a location's current tables lie", "location"
    )
    sub.add_argument(
        "--unused",
        action="store_true",
        help="list the paths that are no longer needed instead",
    )
    return parser
