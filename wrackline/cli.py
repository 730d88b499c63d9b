"""The command line. Cluster settings are left to spark-submit."""

from __future__ import annotations

import json
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from wrackline.catalog import all_jobs
from wrackline.functions.dates import DateWindow
from wrackline.intake.inference import read_inferred
from wrackline.plans.refresh import full_refresh, incremental_refresh
from wrackline.plans.reporting import write_reports
from wrackline.profiling.columns import select_numeric_columns, select_text_columns
from wrackline.profiling.exact import (
    describe_columns,
    describe_numeric_columns,
    describe_text_columns,
    preview,
)
from wrackline.session import build_session
from wrackline.sources.jdbc import Database
from wrackline.sources.store import Snapshot, changing
from wrackline.sources.tables import raw_tables, read_table
from wrackline.warehouse.export import export_star
from wrackline.warehouse.model import PRIMARY_KEYS
from wrackline.warehouse.queries import warehouse_reconciliation
from wrackline.warehouse.storage import Warehouse, count_rows

MAX_DISPLAY_ROWS = 100


def refresh(
    samples: str,
    species: str,
    output: str,
    start: date | None,
    end: date | None,
    single_line: bool,
) -> None:
    """Rebuild the warehouse and all reports from two CSV deliveries."""
    _show(
        full_refresh(
            build_session(),
            samples,
            species,
            output,
            DateWindow(start, end),
            multi_line=not single_line,
        )
    )


def update(warehouse: str, data_dir: str, output: str) -> None:
    """Apply the feed of the data folder that a warehouse was loaded from, and republish its reports."""
    spark = build_session()
    feed = read_table(spark, data_dir, "sample_feed")
    incremental_refresh(
        Warehouse(spark, warehouse), *raw_tables(spark, data_dir), feed, output
    )


def audit(warehouse: str, data_dir: str) -> None:
    """Count the rows that a warehouse lacks or has too many of, against a data folder and its feed."""
    _show(warehouse_reconciliation(build_session(), data_dir, warehouse))


def report(warehouse: str, output: str, start: date | None, end: date | None) -> None:
    """Write each report of a warehouse, for one date window, to OUTPUT/NAME."""
    write_reports(
        Warehouse(build_session(), warehouse).tables(), output, DateWindow(start, end)
    )


def reset(warehouse: str) -> None:
    """Leave a warehouse with eleven empty tables."""
    Warehouse(build_session(), warehouse).reset()


def status(warehouse: str) -> None:
    """Show the size and the first rows of every table in a warehouse."""
    tables = Warehouse(build_session(), warehouse).tables()
    _show(count_rows(tables))
    for name, rows in tables.items():
        print(name)
        _show(preview(rows, PRIMARY_KEYS[name], n_rows=5))


def sql(warehouse: str, statement: str, parameters: dict, output: str | None) -> None:
    """Run SQL on the tables of a warehouse."""
    _write_or_show(
        Warehouse(build_session(), warehouse).sql(statement, parameters), output
    )


def export(
    warehouse: str, url: str, properties: Path | None, foreign_keys: bool
) -> None:
    """Copy a warehouse into a relational database, replacing its eleven tables there."""
    spark = build_session()
    database = Database(
        spark, url, json.loads(properties.read_text()) if properties else {}
    )
    export_star(Warehouse(spark, warehouse).tables(), database, foreign_keys)


def files(store: str, unused: bool) -> None:
    """List where the tables of a warehouse or any other store lie."""
    snapshot = Snapshot(build_session(), store)
    in_use = [
        f"{name}\t{path}" for name in snapshot.names for path in snapshot.paths(name)
    ]
    for line in snapshot.unused_folders() if unused else in_use:
        print(line)


def compact(store: str) -> None:
    """Gather the many small files that a stream leaves in a store. The stream must be stopped meanwhile."""
    with changing(build_session(), store) as change:
        for name in change.names:
            change.compact(name)


def profile(path: str) -> None:
    """Describe the columns of CSV files of any layout."""
    rows = read_inferred(build_session(), path)
    _show(describe_columns(rows))
    if select_numeric_columns(rows).columns:
        _show(describe_numeric_columns(rows))
    if select_text_columns(rows).columns:
        _show(describe_text_columns(rows))


def jobs() -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name}\t{job.__doc__}")


def run(name: str, data_dir: str, output: str | None) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    _write_or_show(all_jobs()[name](build_session(), data_dir), output)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wrackline",
        description="Marine microplastic and biodiversity analytics on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *positionals: str) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for name in positionals:
            own.add_argument(name)
        return own

    def with_window(own: ArgumentParser) -> ArgumentParser:
        own.add_argument(
            "--start", type=date.fromisoformat, help="the first day to report on"
        )
        own.add_argument(
            "--end", type=date.fromisoformat, help="the day after the last"
        )
        return own

    def with_output(own: ArgumentParser) -> ArgumentParser:
        own.add_argument(
            "--output",
            help="write all rows as Parquet to this new folder, instead of showing some",
        )
        return own

    with_window(command(refresh, "samples", "species", "output")).add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so large files may be split",
    )
    command(update, "warehouse", "data_dir", "output")
    command(audit, "warehouse", "data_dir")
    with_window(command(report, "warehouse", "output"))
    command(reset, "warehouse")
    command(status, "warehouse")
    with_output(command(sql, "warehouse", "statement")).add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="a JSON object with a value for each :name",
    )
    exporter = command(export, "warehouse", "url")
    exporter.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the login",
    )
    exporter.add_argument(
        "--foreign-keys",
        action=BooleanOptionalAction,
        default=True,
        help="declare these too",
    )
    command(files, "store").add_argument(
        "--unused",
        action="store_true",
        help="list the folders that the newest version no longer needs",
    )
    command(compact, "store")
    command(profile, "path")
    command(jobs)
    runner = with_output(command(run))
    runner.add_argument("name", choices=all_jobs(), metavar="name")
    runner.add_argument("data_dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = vars(_build_parser().parse_args(arguments))
    options.pop("action")(**options)
