"""Definitions of the warehouse tables maintained by the jobs."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from lendfeed import schemas
from lendfeed.sources.catalog import CatalogTable
from lendfeed.sources.control import ControlRecord
from lendfeed.sources.folder import Folder
from lendfeed.sources.tables import DatedTable, KeyedTable, Table

# Tables read by downstream consumers. All others hold logs or internal job state.
RESULT_TABLES = (
    "active_snapshot",
    "snapshot_history",
    "loan_stage",
    "funnel_stage",
    "final_funnel",
)


class FileLogs(NamedTuple):
    """A feed's ingestion logs: every checked file with its validation result, and the fully loaded files."""

    checked: Table
    loaded: Table


class Warehouse:
    """Registry of tables, each stored by name under ``root`` unless ``locations`` overrides its path.

    If ``schema`` is set, the result tables are catalog tables in that schema instead, such as
    ``lending.final_funnel``. Tables are created on first write and read as empty until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | None = None,
        **locations: str,
    ):
        self.spark = spark
        self.schema = schema
        self.tables: dict[str, Table | CatalogTable] = {}
        root_folder = Folder.at(spark, root)

        def resolve_folder(name: str) -> Folder:
            return (
                Folder.at(spark, locations.pop(name))
                if name in locations
                else root_folder / name
            )

        def define(table_cls, name, table_schema, **options):
            if schema and name in RESULT_TABLES:
                self.tables[name] = CatalogTable(
                    spark, f"{schema}.{name}", table_schema, **options
                )
            else:
                self.tables[name] = table_cls(
                    spark, resolve_folder(name), table_schema, **options
                )
            return self.tables[name]

        # Card spend.
        self.active_snapshot = define(Table, "active_snapshot", schemas.SNAPSHOT)
        self.snapshot_history = define(DatedTable, "snapshot_history", schemas.SNAPSHOT)
        self.account_days = define(DatedTable, "account_days", schemas.ACCOUNT_DAYS)
        self.account_sketches = define(
            KeyedTable, "account_sketches", schemas.ACCOUNT_SKETCHES, key="file_date"
        )
        self.live_profiles = define(
            KeyedTable, "live_profiles", schemas.LIVE_PROFILES, key="identity"
        )

        # Loans.
        self.loan_stage = define(DatedTable, "loan_stage", schemas.LOAN_STAGE)
        self.funnel_stage = define(DatedTable, "funnel_stage", schemas.FUNNEL_STAGE)
        self.final_funnel = define(
            KeyedTable, "final_funnel", schemas.FINAL_FUNNEL, key="loan_id"
        )
        self.latest_loan_reports = define(
            Table, "latest_loan_reports", schemas.LOAN_REPORTS
        )
        self.withdrawn_deliveries = define(
            Table, "withdrawn_deliveries", schemas.DELIVERIES
        )
        self.loan_control = ControlRecord(spark, resolve_folder("loan_control"))
        self.extra_cells = define(Table, "extra_cells", schemas.EXTRA_CELLS)
        self.bookings = define(
            DatedTable, "bookings", schemas.BOOKINGS, date_column="booking_date"
        )
        self.booking_hours = define(
            KeyedTable, "booking_hours", schemas.BOOKING_HOURS, key="window_start"
        )

        # Ingestion logs, rejected records and the export log.
        self.txn_files = FileLogs(
            define(Table, "checked_txn_files", schemas.FILE_LOG),
            define(Table, "loaded_txn_files", schemas.FILE_LOG),
        )
        self.loan_files = FileLogs(
            define(Table, "checked_loan_files", schemas.FILE_LOG),
            define(Table, "loaded_loan_files", schemas.FILE_LOG),
        )
        self.rejected_customer_lines = define(
            Table, "rejected_customer_lines", schemas.REJECTED_LINES
        )
        self.rejected_funnel_lines = define(
            Table, "rejected_funnel_lines", schemas.REJECTED_LINES
        )
        self.rejected_txn_rows = define(
            Table, "rejected_txn_rows", schemas.build_rejects_schema(schemas.TXN_ROWS)
        )
        self.rejected_loan_rows = define(
            Table, "rejected_loan_rows", schemas.build_rejects_schema(schemas.LOAN_ROWS)
        )
        self.rejected_funnel_rows = define(
            Table,
            "rejected_funnel_rows",
            schemas.build_rejects_schema(schemas.FUNNEL_ROWS),
        )
        self.export_log = define(Table, "export_log", schemas.EXPORT_LOG)

        if locations:
            raise ValueError(f"no such table: {', '.join(sorted(locations))}")
