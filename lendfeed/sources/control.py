"""The loan job's control record, which stores the watermark: the latest date known to be loaded."""

import json
import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendfeed.functions.dates import parse_iso_date
from lendfeed.schemas import LOAN_CONTROL
from lendfeed.sources.dataset import create_empty_df
from lendfeed.sources.folder import Folder

logger = logging.getLogger(__name__)

_STARTING_WATERMARK_FILE = "starting_watermark.json"


class CorruptControlRecord(Exception):
    """The control record exists but is invalid. Continuing without it would reprocess old files."""


class ControlRecord:
    """A folder of JSON records, one per run that advanced the watermark. The latest date is the current watermark."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder

    def exists(self) -> bool:
        return any(not name.startswith(("_", ".")) for name in self.folder.names())

    def read(self) -> DataFrame:
        """Read all control records. Malformed JSON is read as a row of nulls."""
        if not self.exists():
            return create_empty_df(self.spark, LOAN_CONTROL)
        return self.spark.read.json(self.folder.uri, LOAN_CONTROL, mode="PERMISSIVE")

    def watermark(self) -> date | None:
        """Return the watermark, or None before the first run. A corrupt record raises instead of returning None."""
        return read_watermark(self.read(), required=True) if self.exists() else None

    def starting_watermark(self, checkpoint: str) -> date | None:
        """Return the watermark as of the first start of the stream with this checkpoint."""
        folder = Folder.at(self.spark, checkpoint)
        if not folder.has(_STARTING_WATERMARK_FILE):
            folder.write(
                _STARTING_WATERMARK_FILE,
                json.dumps(self.watermark(), default=str).encode(),
            )
        stored_watermark = folder.read_json(_STARTING_WATERMARK_FILE)
        return stored_watermark and date.fromisoformat(stored_watermark)

    def write(self, watermark: date, job: str) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        record = {
            "last_processed_date": watermark.isoformat(),
            "last_updated": now.isoformat(),
            "job": job,
        }
        self.folder.write(
            f"{watermark}_written_{now:%Y%m%dT%H%M%S%f}.json",
            json.dumps(record).encode(),
        )


def read_watermark(control_df: DataFrame, required: bool = False) -> date | None:
    """Return the latest valid control date. Without one, raise if ``required``, else return None (all dates are new)."""
    raw_date = col("last_processed_date")
    parsed_date = parse_iso_date(raw_date)
    watermark, num_rows, num_non_null, num_valid = control_df.agg(
        F.max(parsed_date), count("*"), count(raw_date), count(parsed_date)
    ).first()
    if num_non_null < num_rows or (required and num_valid == 0):
        raise CorruptControlRecord(
            "the control record has no valid last_processed_date"
        )
    if num_valid < num_rows:
        logger.warning(
            "ignoring %d control records whose last_processed_date is no date",
            num_rows - num_valid,
        )
    return watermark
