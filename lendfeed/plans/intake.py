"""The first step of every workbook job: resolve file dates, validate the files, and read the valid ones."""

import logging
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    lit,
    when,
)

from lendfeed.functions.dates import to_utc_ntz
from lendfeed.operators.workbooks import FeedRules
from lendfeed.sources.drop_folder import DropFolder
from lendfeed.sources.scratch import ScratchFolder
from lendfeed.sources.tables import Table

logger = logging.getLogger(__name__)

OK = "ok"
UNREADABLE = "unreadable"
BAD_HEADERS = "bad_headers"

# Paths are at most about 1 KB each, so this many can safely be broadcast.
MAX_BROADCAST_PATHS = 50_000

# Spark decodes up to 4096 records per batch, and a block has thousands of cells. Small row groups limit memory use.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


class IntakeResult:
    """The result of file validation. ``verdicts`` has one row per file, as stored in the file log."""

    def __init__(self, verdicts: DataFrame, parsed: DataFrame):
        self.verdicts = verdicts
        self._parsed = parsed

    @property
    def accepted(self) -> DataFrame:
        """The files that passed validation."""
        return self.verdicts.filter(col("verdict") == OK)

    @property
    def dates(self) -> list[date]:
        """The sorted dates of the accepted files."""
        return sorted(
            day for row in self._totals if row.verdict == OK for day in row.dates
        )

    @property
    def data_rows(self) -> int:
        """The total number of data rows in the accepted files."""
        return sum(row.data_rows or 0 for row in self._totals if row.verdict == OK)

    @property
    def refusals(self) -> dict[str, int]:
        """The number of rejected files per verdict."""
        return {row.verdict: row.files for row in self._totals if row.verdict != OK}

    @cached_property
    def blocks(self) -> DataFrame:
        """The blocks of the accepted files. A single invalid sheet excludes the entire file."""
        sheet_blocks = self._parsed.filter(col("sheet_no").isNotNull())
        invalid_file_count = self.refusals.get(UNREADABLE, 0) + self.refusals.get(
            BAD_HEADERS, 0
        )
        if invalid_file_count == 0:
            return sheet_blocks
        invalid_paths = self.verdicts.filter(
            col("verdict").isin(UNREADABLE, BAD_HEADERS)
        ).select("path")
        if invalid_file_count <= MAX_BROADCAST_PATHS:
            invalid_paths = broadcast(invalid_paths)
        return sheet_blocks.join(invalid_paths, "path", "left_anti")

    @cached_property
    def _totals(self) -> list[Row]:
        """Totals per verdict. There are only a few verdicts, so these are safe to collect."""
        by_verdict = self.verdicts.groupBy("verdict").agg(
            count("*").alias("files"),
            F.sum("data_rows").alias("data_rows"),
            collect_set("file_date").alias("dates"),
        )
        totals = by_verdict.collect()
        logger.info("files by verdict: %s", {row.verdict: row.files for row in totals})
        return totals


def ingest_files(
    drop: DropFolder,
    files: DataFrame,
    rules: FeedRules,
    log: Table,
    scratch: ScratchFolder,
    label: str | None = None,
) -> IntakeResult:
    """Validate each listed file and append its verdict to ``log``. Workbooks are parsed once, into ``scratch``."""
    screened = rules.screen(files)
    blocks = drop.read_blocks(screened, wanted=col("verdict").isNull())
    parsed = scratch.keep(rules.describe(blocks), _ROW_GROUP_BYTES)
    per_file = parsed.groupBy(*screened.columns).agg(
        F.min("problem").alias("problem"),
        bool_or("bad_header").alias("bad_header"),
        F.sum(array_size("rows.row_no")).alias("data_rows"),
    )
    parse_verdict = (
        when(col("problem").isNotNull(), UNREADABLE)
        .when(col("bad_header"), BAD_HEADERS)
        .otherwise(OK)
    )
    verdicts = per_file.withColumns(
        {
            "verdict": coalesce("verdict", parse_verdict),
            "checked_at": to_utc_ntz(current_timestamp()),
            "micro_batch": lit(label),
        }
    )
    return IntakeResult(
        log.append(verdicts.drop("bad_header", "stored_bytes"), label), parsed
    )
