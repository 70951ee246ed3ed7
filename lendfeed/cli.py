"""The jobs on the command line: ``python -m lendfeed <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendfeed import schemas
from lendfeed.analytics.catalog import REPORTS
from lendfeed.operators.workbooks import MAX_TXN_WORKBOOK_BYTES
from lendfeed.plans import (
    daily_run,
    erasure,
    loan_backfill,
    loan_funnel,
    loan_progress,
    loan_withdrawal,
    profile_export,
    spend_snapshot,
)
from lendfeed.queries import (
    audits,
    estimates,
    exports,
    loan_reports,
    loans,
    named_tables,
    snapshots,
    spend_reports,
    streams,
    workbooks,
)
from lendfeed.session import build_session
from lendfeed.sinks.delivery import RetryPolicy
from lendfeed.sinks.receivers import (
    HEADERS_ENV_VAR,
    URL_ENV_VAR,
    FolderReceiver,
    HttpReceiver,
    Receiver,
)
from lendfeed.sources.catalog import CatalogTable
from lendfeed.sources.dataset import read_external
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.folder import Folder
from lendfeed.sources.tables import Table
from lendfeed.sources.warehouse import Warehouse
from lendfeed.streaming.workbooks import watch_loan_workbooks, watch_txn_workbooks

logger = logging.getLogger(__name__)

_JOB_MODULES = (snapshots, exports, workbooks, loans, named_tables, streams)
_REPORT_MODULES = (spend_reports, loan_reports, audits, estimates)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (*_JOB_MODULES, *_REPORT_MODULES)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


class Run:
    """One command with its arguments. Each public method is a command, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def spend_snapshot(self) -> None:
        """Make the newest transaction workbook the active snapshot, add it to the history and archive it."""
        spend_snapshot.run_spend_snapshot(
            *self._spend_arguments(), self.args.max_bytes
        ).raise_if_refused()

    def spend_backlog(self) -> None:
        """Load every waiting transaction workbook into dated snapshots."""
        spend_snapshot.run_spend_backlog(*self._spend_arguments(), self.args.max_bytes)

    def repair_history(self) -> None:
        """Rewrite the snapshot history with one row per date, account and user."""
        spend_snapshot.repair_history(self._warehouse())

    def export_profiles(self) -> None:
        """Deliver the active snapshot as batches of profiles."""
        profile_export.run_profile_export(
            self._warehouse(),
            self._receiver(),
            self._export_options(),
            self.args.resume,
        )

    def snapshot_and_export(self) -> None:
        """Run spend-snapshot and, if it made a snapshot, export-profiles."""
        export = self._receiver(), self._export_options()
        load, _ = profile_export.run_snapshot_and_export(
            *self._spend_arguments(), *export, self.args.max_bytes
        )
        load.raise_if_refused()

    def loan_funnel(self) -> None:
        """Load the new loan workbooks, rebuild the final funnel and advance the watermark."""
        options = {
            "incremental": self.args.incremental,
            "add_columns": self.args.add_columns,
        }
        loan_funnel.run_loan_funnel(self._drop_folder(), self._warehouse(), **options)

    def daily(self) -> None:
        """Run snapshot-and-export and loan-funnel side by side."""
        spend_drop, *tables_and_date = self._spend_arguments()
        loan_drop = DropFolder(
            self.spark,
            self.args.loan_drop,
            self.args.loan_processed,
            self.args.recursive,
        )
        export = self._receiver(), self._export_options()
        day = daily_run.run_daily_feeds(
            spend_drop, loan_drop, *tables_and_date, *export, self.args.max_bytes
        )
        day.snapshot.raise_if_refused()

    def export_loan_progress(self) -> None:
        """Deliver each known user's place in the loan funnel as batches of profiles."""
        export = self._receiver(), self._export_options()
        loan_progress.export_loan_progress(
            self._warehouse(), self._account_map(), *export
        )

    def load_deliveries(self) -> None:
        """Load extracted customer and funnel rows so that a delivery can be withdrawn later."""
        loan_withdrawal.load_deliveries(*self._feed_arguments())

    def withdraw_delivery(self) -> None:
        """Take back one loaded delivery, let in the rows that it kept out, and show what changed."""
        self._output(
            loan_withdrawal.withdraw_delivery(
                *self._feed_arguments(), self.args.sheet_id
            )
        )

    def erase_users(self) -> None:
        """Delete users from the snapshots, the customer stage and the final funnel of a catalog schema."""
        users = read_external(self.spark, self.args.users, schemas.USERS)
        self._output(erasure.erase_users(self._warehouse(), users))

    def loan_backfill(self) -> None:
        """Load the loan workbooks that are dated at or before the watermark, and show what that changed."""
        self._output(
            loan_backfill.backfill_late_workbooks(
                self._drop_folder(), self._warehouse()
            )
        )

    def watch_spend(self) -> None:
        """Keep the metrics per account and day current as transaction workbooks arrive."""
        self._watch(watch_txn_workbooks)

    def watch_loans(self) -> None:
        """Keep the stage tables and the final funnel current as loan workbooks arrive."""
        self._watch(watch_loan_workbooks)

    def adopt(self) -> None:
        """Start a table of the warehouse from a Parquet path or a catalog table."""
        self._table().adopt(self.args.source)

    def compact(self) -> None:
        """Write a folder table anew as one version, and print the folders that it then consists of."""
        table = self._table()
        if not isinstance(table, Table):
            raise SystemExit("a table in the catalog has no versions to compact")
        table.compact()
        print(*table.live_folders(), sep="\n")

    def show(self) -> None:
        """Show a table of the warehouse, or save it as plain Parquet."""
        self._output(self._table().read())

    def report(self) -> None:
        """Run a report on the tables of the warehouse."""
        compute, *inputs = REPORTS[self.args.name]
        tables = self._warehouse().tables
        self._output(compute(*[tables[name].read() for name in inputs]))

    def query(self) -> None:
        """Run one of the queries on a data set."""
        self._output(QUERIES[self.args.name](self.spark, self.args.data_set))

    def _warehouse(self) -> Warehouse:
        locations = dict(entry.split("=", 1) for entry in self.args.table)
        return Warehouse(self.spark, self.args.warehouse, self.args.schema, **locations)

    def _table(self) -> Table | CatalogTable:
        tables = self._warehouse().tables
        if self.args.name not in tables:
            raise SystemExit(f"no such table; choose from {', '.join(tables)}")
        return tables[self.args.name]

    def _drop_folder(self) -> DropFolder:
        return DropFolder(
            self.spark, self.args.drop, self.args.processed, self.args.recursive
        )

    def _account_map(self) -> DataFrame:
        return read_external(self.spark, self.args.account_map, schemas.ACCOUNT_MAP)

    def _spend_arguments(self) -> tuple[DropFolder, DataFrame, Warehouse, date]:
        return (
            self._drop_folder(),
            self._account_map(),
            self._warehouse(),
            self.args.run_date,
        )

    def _feed_arguments(self) -> tuple[DataFrame, DataFrame, Warehouse, date | None]:
        customers = read_external(self.spark, self.args.loan_rows, schemas.LOAN_ROWS)
        figures = read_external(self.spark, self.args.funnel_rows, schemas.FUNNEL_ROWS)
        return customers, figures, self._warehouse(), self.args.after

    def _receiver(self) -> Receiver:
        if self.args.to_folder:
            return FolderReceiver(Folder.at(self.spark, self.args.to_folder))
        if receiver := HttpReceiver.from_environment():
            return receiver
        raise SystemExit(
            f"give --to-folder, or set {URL_ENV_VAR} and {HEADERS_ENV_VAR}"
        )

    def _export_options(self) -> profile_export.ExportOptions:
        retry = RetryPolicy(wait_seconds=self.args.retry_wait)
        return profile_export.ExportOptions(
            self.args.prefix,
            retry=retry,
            max_senders=self.args.max_senders,
            scope=self.args.scope,
        )

    def _watch(self, watch: Callable) -> None:
        watch(
            self._drop_folder(),
            self._warehouse(),
            self.args.checkpoint,
            self.args.interval,
        ).awaitTermination()

    def _output(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    groups = (argparse.ArgumentParser(add_help=False) for _ in range(8))
    tables, drop, holders, spend, feeds, export, watch, output = groups
    tables.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    tables.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="keep a table elsewhere",
    )
    tables.add_argument(
        "--schema",
        help="keep the result tables in this schema of the catalog, such as lending",
    )
    drop.add_argument("--drop", required=True, help="the folder where workbooks arrive")
    drop.add_argument(
        "--processed", required=True, help="the folder that loaded workbooks move to"
    )
    drop.add_argument(
        "--recursive", action="store_true", help="also load the files in subfolders"
    )
    holders.add_argument(
        "--account-map",
        required=True,
        help="a Parquet path or catalog table of account_num, user_id",
    )
    spend.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="dates the file names",
    )
    spend.add_argument(
        "--max-bytes",
        type=int,
        default=MAX_TXN_WORKBOOK_BYTES,
        help="refuse larger workbooks",
    )
    feeds.add_argument(
        "--loan-rows",
        required=True,
        help="a Parquet path or catalog table of customer cells",
    )
    feeds.add_argument(
        "--funnel-rows",
        required=True,
        help="a Parquet path or catalog table of daily figures",
    )
    feeds.add_argument(
        "--after",
        type=date.fromisoformat,
        help="leave out customer rows up to this date",
    )
    export.add_argument(
        "--to-folder", help=f"deliver to this folder instead of to {URL_ENV_VAR}"
    )
    export.add_argument(
        "--scope",
        choices=list(profile_export.Scope),
        default="rows",
        help="which profiles to send",
    )
    export.add_argument("--prefix", default="", help="put before each property name")
    export.add_argument(
        "--max-senders", type=int, help="how many tasks may call the receiver at once"
    )
    export.add_argument(
        "--retry-wait",
        type=float,
        default=RetryPolicy.wait_seconds,
        help="seconds between tries",
    )
    watch.add_argument(
        "--checkpoint",
        required=True,
        help="the folder that keeps the stream's progress",
    )
    watch.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, load what is there and stop",
    )
    output.add_argument(
        "--output",
        help="write Parquet to this new folder instead of showing the first rows",
    )

    parser = argparse.ArgumentParser(prog="lendfeed")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Run], None], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=options, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    command(Run.spend_snapshot, drop, holders, spend, tables)
    command(Run.spend_backlog, drop, holders, spend, tables)
    command(Run.repair_history, tables)
    command(Run.export_profiles, tables, export).add_argument(
        "--resume", metavar="EXPORT_ID", help="send what is left"
    )
    command(Run.snapshot_and_export, drop, holders, spend, tables, export)
    funnel = command(Run.loan_funnel, drop, tables)
    funnel.add_argument(
        "--incremental",
        action="store_true",
        help="update the final funnel instead of rebuilding it",
    )
    funnel.add_argument(
        "--add-columns",
        action="store_true",
        help="add the sheets' new columns to the stage tables",
    )
    daily = command(Run.daily, drop, holders, spend, tables, export)
    daily.add_argument(
        "--loan-drop", required=True, help="the folder where loan workbooks arrive"
    )
    daily.add_argument(
        "--loan-processed",
        required=True,
        help="the folder that loaded loan workbooks move to",
    )
    command(Run.export_loan_progress, holders, tables, export)
    command(Run.load_deliveries, feeds, tables)
    command(Run.withdraw_delivery, feeds, tables, output).add_argument(
        "sheet_id", type=int
    )
    command(Run.erase_users, tables, output).add_argument(
        "users", help="a Parquet path or catalog table of user_id"
    )
    command(Run.loan_backfill, drop, tables, output)
    command(Run.watch_spend, drop, tables, watch)
    command(Run.watch_loans, drop, tables, watch)
    adopt = command(Run.adopt, tables)
    adopt.add_argument("name")
    adopt.add_argument("source", help="a Parquet path or catalog table")
    command(Run.compact, tables).add_argument("name")
    command(Run.show, tables, output).add_argument("name")
    command(Run.report, tables, output).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    query = command(Run.query, output)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query.add_argument("data_set")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if the day's workbook was refused or an export stopped at a failed batch."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendfeed").setLevel(logging.INFO)
    try:
        args.action(
            Run(SparkSession.getActiveSession() or build_session("lendfeed"), args)
        )
    except (spend_snapshot.WorkbookRefused, profile_export.ExportFailed) as failure:
        logger.error("%s", failure)
        return 1
    return 0
